"""Read what is left of notifications that are cut off or misshapen."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A string, possibly without its end, or a bracket.
TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+("?)|[\[\]{}]', re.S)
ESCAPE = re.compile(r"\\(u[0-9a-fA-F]{4}|.)", re.S)
#: What may be missing behind a cut: in a string, and between strings.
STRING_ENDS = [pad + end for pad in ("", "\\", "0", "00", "000", "0000") for end in ('"', '":null')]
VALUE_ENDS = ["", "null", ":null", '"":null', "0", "rue", "ue", "e", "alse", "lse", "se", "ull", "ll", "l"]


def _refuse(constant: str):
    raise ValueError(constant)


def _load(text: str):
    """The JSON value of ``text``, or an exception."""
    return json.loads(text, parse_int=float, parse_constant=_refuse)


def _first_valid(texts):
    for text in texts:
        try:
            return True, _load(text)
        except (ValueError, RecursionError):
            pass
    return False, None


def complete_part(raw: str):
    """The JSON value that ``raw`` is or begins with; None when no text beginning with ``raw`` is valid.

    What a cut leaves open is closed.  Of a string that the cut falls into, the
    lines stay whose line feed is still there.
    """
    valid, value = _first_valid([raw])
    if valid:
        return value
    opened, string_at = [], None
    for token in TOKEN.finditer(raw):
        if token[0][0] == '"':
            string_at = None if token[1] else token.start()
        elif token[0] in "[{":
            opened.append("]" if token[0] == "[" else "}")
        elif opened:
            opened.pop()
    closing = "".join(reversed(opened))
    if string_at is None:
        return _first_valid(raw + end + closing for end in VALUE_ENDS)[1]
    if not _first_valid(raw + end + closing for end in STRING_ENDS)[0]:
        return None
    feeds = [e.end() for e in ESCAPE.finditer(raw, string_at) if e[1] == "n" or e[1].lower() == "u000a"]
    lines = raw[:feeds[-1] if feeds else string_at + 1]
    return _first_valid(lines + end + closing for end in STRING_ENDS[:2])[1]


def recovered_texts(raw: str) -> list[str]:
    """The attachment texts of a notification, of a list of them, or of what is left before a cut.

    Attachments that are one object count as a list of it.
    """
    value = complete_part(raw)
    found = []
    for frame in value if isinstance(value, list) else [value]:
        attachments = frame.get("attachments") if isinstance(frame, dict) else None
        for item in attachments if isinstance(attachments, list) else [attachments]:
            if isinstance(item, dict) and isinstance(item.get("text"), str):
                # Half of a surrogate pair is no character.
                found.append(item["text"].encode("utf-8", "replace").decode())
    return found


@F.pandas_udf(T.ArrayType(T.StringType()))
def repaired_texts(raws: pd.Series) -> pd.Series:
    """:func:`recovered_texts` of a column; null gives no texts."""
    return raws.map(lambda raw: [] if raw is None else recovered_texts(raw))
