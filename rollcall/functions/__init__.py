"""Column helpers shared by batch and streaming plans."""

from rollcall.functions.text import (
    COMMIT_KEYWORDS, MERGE_WORDS, WS, author_of, clean_authors, is_merge,
    java_trim, keyword_gate, line_authors_all, split_lines,
)
from rollcall.functions.time import (
    DAY, WEEK, MONDAY_OFFSET, report_label, utc_date, window_start,
)
