"""String and array column helpers for commit notifications.

All helpers return native Spark columns, so they stay inside whole-stage
code generation (array lambdas are evaluated in the JVM as well).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters U+0000 to U+0020: what a Java ``String.trim`` removes.  A
#: no-break space (U+00A0) is not among them.
WS = "".join(chr(c) for c in range(0x21))

#: The three case-sensitive substrings that mark a commit notification.
COMMIT_KEYWORDS = ("new commit", "attachments", "github")

#: Lines containing either spelling are merge commits and are not counted.
MERGE_WORDS = ("Merge", "merge")

#: The author follows the last occurrence of this delimiter on a line.
DELIMITER = "-"

#: Lines end at LF; one CR right before an LF belongs to the line end.
LINE_BREAK = "\n"
CR_LINE_BREAK = "\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c) -> Column:
    """Remove characters U+0000 to U+0020 at both ends."""
    return F.btrim(_col(c), F.lit(WS))


def keyword_gate(raw, keywords=COMMIT_KEYWORDS) -> Column:
    """True when ``raw`` is not null and contains every keyword."""
    raw = _col(raw)
    cond = raw.isNotNull()
    for word in keywords:
        cond = cond & raw.contains(word)
    return cond


def is_merge(line, words=MERGE_WORDS) -> Column:
    """True when the line contains any of the merge words."""
    line = _col(line)
    cond = F.lit(False)
    for word in words:
        cond = cond | line.contains(word)
    return cond


def split_lines(text) -> Column:
    """Split a text into lines at LF, dropping one CR before each LF.

    Splitting at a single character needs no regular expression.
    """
    return F.split(F.replace(_col(text), F.lit(CR_LINE_BREAK), F.lit(LINE_BREAK)), LINE_BREAK, -1)


def author_of(line, delimiter: str = DELIMITER) -> Column:
    """The trimmed text after the last delimiter of the line.

    Only meaningful for lines that contain the delimiter: without one,
    ``substring_index`` returns the whole line.
    """
    return java_trim(F.substring_index(_col(line), delimiter, -1))


def _kept_lines(text, words, delimiter) -> Column:
    return F.filter(split_lines(text),
                    lambda l: ~is_merge(l, words) & l.contains(delimiter))


def line_authors_all(text, words=MERGE_WORDS, delimiter: str = DELIMITER) -> Column:
    """Authors of every kept line of a text, repeats included, empty ones dropped."""
    authors = F.transform(_kept_lines(text, words, delimiter),
                          lambda l: author_of(l, delimiter))
    return F.array_remove(authors, "")


def clean_authors(text, words=MERGE_WORDS, delimiter: str = DELIMITER) -> Column:
    """Distinct authors of one attachment text; null for a null text."""
    return F.array_distinct(line_authors_all(text, words, delimiter))


def merge_authors(text, words=MERGE_WORDS, delimiter: str = DELIMITER) -> Column:
    """Distinct authors of the merge lines of a text, which :func:`clean_authors` leaves out."""
    merges = F.filter(split_lines(text), lambda l: is_merge(l, words) & l.contains(delimiter))
    return F.array_distinct(F.array_remove(F.transform(merges, lambda l: author_of(l, delimiter)), ""))
