"""Readers for the landed tables and the side files."""

from rollcall.sources.tables import (
    ALIAS_LINES_SCHEMA, CHAT_FRAMES_SCHEMA, ROSTER_LINES_SCHEMA, Inputs,
    read_alias_lines, read_chat_frames, read_inputs, read_roster_lines, table_path,
)
from rollcall.sources.text_files import read_alias_file, read_roster_file
from rollcall.sources.messages import filter_map, inferred_fields, message_scan
