"""From gated frames to commit authors.

Per row (next to the scan, no shuffle): keyword gate, JSON decode of gated
texts, attachment texts, lines, authors.  Then one shuffle on ``msg_id``
picks each frame's earliest arrival (see :mod:`rollcall.operators.frames`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.payload import (
    attachment_texts, failure_reason, parse, payload_shape, string_member,
)
from rollcall.functions.repair import repaired_texts
from rollcall.functions.text import (
    DELIMITER, MERGE_WORDS, author_of, clean_authors, is_merge, java_trim, keyword_gate,
    line_authors_all, split_lines,
)
from rollcall.functions.time import window_start
from rollcall.operators.frames import earliest_arrival


def decoded_rows(rows: DataFrame) -> DataFrame:
    """Every row with ``gated`` and, for gated rows, ``malformed``, ``reason``, ``texts``,
    ``head_text`` (the top-level ``text`` of the notification, when a string) and
    ``edited_texts`` (the texts of the notification that an edit encloses as ``message``).

    Rows that fail the gate keep null decode columns.  Each step is its own
    projection over the previous one's columns, so the text is parsed once
    and every derived value is computed once per row.
    """
    keep = list(rows.columns)
    gated = rows.select("*", keyword_gate("raw").alias("gated"))
    parsed = gated.select("*", F.when(F.col("gated"), parse("raw")).alias("_v"))
    shape = payload_shape("raw", "_v")
    shaped = parsed.select(*keep, "gated", "_v",
                           *[c.alias(f"_{k}") for k, c in shape.items()])
    reason = failure_reason("_valid", "_is_object", "_bad_attachments")
    head = F.when(F.col("_is_object"), string_member(F.col("_v"), "$[0].text"))
    edited = F.when(F.col("_is_object"), F.try_variant_get(F.col("_v"), "$[0].message.attachments", "array<variant>"))
    with_reason = shaped.select(*keep, "gated", "_as_array", edited.alias("_edited"),
                                F.when(F.col("gated"), reason).alias("reason"),
                                head.alias("head_text"))
    malformed = F.when(F.col("gated"), F.col("reason").isNotNull())
    texts = F.when(F.col("gated") & F.col("reason").isNull(), attachment_texts("_as_array"))
    return with_reason.select(*keep, "gated", malformed.alias("malformed"), "reason",
                              texts.alias("texts"), "head_text", attachment_texts("_edited").alias("edited_texts"))


def first_commit_arrivals(rows: DataFrame, payload) -> DataFrame:
    """Commit frames: the earliest arrival per ``msg_id``, kept when it passes the gate.

    ``rows`` are :func:`decoded_rows`; ``payload`` lists the columns (computed
    per row, before the shuffle) that each frame carries forward next to its ``ts``.
    Other frames only carry what decides which row came first.
    """
    carried = rows.select("msg_id", "received_at", F.col("raw").isNull().alias("raw_null"), "gated",
                          F.when(F.col("gated"), F.col("ts")).alias("ts"), *payload)
    first = [c for c in carried.columns if c not in ("msg_id", "received_at", "raw_null")]
    return earliest_arrival(carried, [F.col("raw_null")], payload=first).where("gated")


def json_decode(rows: DataFrame) -> DataFrame:
    """One row per commit frame: ``msg_id, ts, malformed, n_texts, texts``."""
    d = decoded_rows(rows)
    first = first_commit_arrivals(d, [F.col("malformed"), F.col("texts")])
    return first.select("msg_id", "ts", "malformed",
                        F.size("texts").cast("int").alias("n_texts"), "texts") \
        .withColumn("n_texts", F.when(F.col("texts").isNotNull(), F.col("n_texts")))


def malformed_frames(rows: DataFrame) -> DataFrame:
    """Commit frames that could not be decoded: ``msg_id, ts, reason, raw``."""
    d = decoded_rows(rows)
    first = first_commit_arrivals(d, [F.col("malformed"), F.col("reason"),
                             F.when(F.col("malformed"), F.col("raw")).alias("bad_raw")])
    return (first.where("malformed")
            .select("msg_id", "ts", "reason", F.col("bad_raw").alias("raw")))


def attachment_author_entries(texts) -> F.Column:
    """``array<struct<att_pos, author>>``: one entry per attachment and distinct author.

    An attachment with no author (null text, merges only, no hyphen) gives
    one entry with a null author.
    """
    indexed = F.transform(texts, lambda t, i: F.struct(i.alias("att_pos"), t.alias("text")))
    per_att = F.transform(indexed, lambda a: F.struct(
        a["att_pos"].alias("att_pos"), clean_authors(a["text"]).alias("authors")))
    return F.flatten(F.transform(per_att, lambda a: F.when(
        F.size(F.coalesce(a["authors"], F.array())) > 0,
        F.transform(a["authors"], lambda x: F.struct(a["att_pos"].cast("int").alias("att_pos"),
                                                     x.alias("author"))))
        .otherwise(F.array(F.struct(a["att_pos"].cast("int").alias("att_pos"),
                                    F.lit(None).cast("string").alias("author"))))))


def attachment_authors(rows: DataFrame) -> DataFrame:
    """Sightings: one row per frame, attachment and distinct author.

    Columns ``msg_id, ts, att_pos, author``; ``author`` is null for an
    attachment that names nobody.  Frames without attachment texts give no
    rows.
    """
    d = decoded_rows(rows)
    first = first_commit_arrivals(d, [attachment_author_entries(F.col("texts")).alias("sightings")])
    return (first.select("msg_id", "ts", F.explode("sightings").alias("s"))
            .select("msg_id", "ts", "s.att_pos", "s.author"))


def attachment_rows(rows: DataFrame) -> DataFrame:
    """One row per attachment of each commit frame: ``msg_id, ts, att_pos, text``."""
    decoded = json_decode(rows)
    return decoded.select("msg_id", "ts", F.posexplode("texts").alias("att_pos", "text"))


def commit_lines(rows: DataFrame) -> DataFrame:
    """One row per line of every attachment text: ``msg_id, ts, att_pos, line_pos, line``."""
    att = attachment_rows(rows)
    return att.select("msg_id", "ts", "att_pos",
                      F.posexplode(split_lines("text")).alias("line_pos", "line"))


def classify_lines(lines: DataFrame, words=MERGE_WORDS, delimiter: str = DELIMITER) -> DataFrame:
    """Add ``kind`` (merge, no_hyphen, empty_author, attributed) and ``author``."""
    line = F.col("line")
    author = author_of(line, delimiter)
    kind = (F.when(is_merge(line, words), "merge")
            .when(~line.contains(delimiter), "no_hyphen")
            .when(author == "", "empty_author")
            .otherwise("attributed"))
    return lines.select("*", kind.alias("kind"),
                        F.when(kind == "attributed", author).alias("author"))


def line_author_counts(rows: DataFrame) -> DataFrame:
    """Per frame and raw author, how many kept lines name it: ``msg_id, author, n``.

    Every occurrence counts, also repeats within one attachment.  The count is
    taken per row before the earliest-arrival shuffle, which then carries one
    small map per frame.
    """
    d = decoded_rows(rows)
    all_authors = F.flatten(F.transform(F.coalesce(F.col("texts"), F.array()),
                                        lambda t: F.coalesce(line_authors_all(t), F.array())))
    first = first_commit_arrivals(d, [all_authors.alias("authors")])
    return (first.select("msg_id", F.explode("authors").alias("author"))
            .groupBy("msg_id", "author").agg(F.count(F.lit(1)).alias("n")))


def line_kind_counts(rows: DataFrame) -> DataFrame:
    """Per commit frame: ``ts`` and counts of lines by kind.

    Computed with array aggregates per row, so no line ever becomes a row.
    """
    d = decoded_rows(rows)
    lines = F.flatten(F.transform(F.coalesce(F.col("texts"), F.array()),
                                  lambda t: F.coalesce(split_lines(t), F.array())))

    def count(pred):
        return F.size(F.filter(lines, pred))

    merge = count(lambda l: is_merge(l))
    no_hyphen = count(lambda l: ~is_merge(l) & ~l.contains(DELIMITER))
    empty = count(lambda l: ~is_merge(l) & l.contains(DELIMITER) & (author_of(l) == ""))
    counts = F.struct(F.size(lines).alias("n_lines"), merge.alias("n_merge"),
                      no_hyphen.alias("n_no_hyphen"), empty.alias("n_empty_author"))
    first = first_commit_arrivals(d, [counts.alias("c")])
    return first.select("msg_id", "ts", "c.*")


def repaired_authors(rows: DataFrame) -> DataFrame:
    """Authors recovered from commit frames that could not be decoded: ``msg_id, ts, author``.

    Only those few frames reach Python, which closes what is open; their texts
    are then read by the same rules as any other.
    """
    texts = malformed_frames(rows).select("msg_id", "ts", repaired_texts("raw").alias("texts"))
    authors = F.array_distinct(F.flatten(F.transform("texts", lambda t: F.coalesce(clean_authors(t), F.array().cast("array<string>")))))
    return texts.select("msg_id", "ts", F.explode(authors).alias("author"))


def author_frames(rows: DataFrame) -> DataFrame:
    """Frames per UTC day and author as written: ``window_start, author, n_frames``.

    A null author counts frames with an attachment that names nobody, a null day
    those without a timestamp.
    """
    authors = F.array_distinct(F.transform(attachment_author_entries(F.col("texts")), lambda s: s["author"]))
    first = first_commit_arrivals(decoded_rows(rows), [authors.alias("authors")])
    return (first.select(window_start("ts").alias("window_start"), F.explode("authors").alias("author"))
            .groupBy("window_start", "author").agg(F.count(F.lit(1)).alias("n_frames")))


#: A push headline starts with ``[repository:branch]`` or ``[repository]``.
REPO_PATTERN = r"^\[([^\]:]+):"


def repository_of(head_text) -> F.Column:
    """The repository named at the start of a push headline, or null."""
    repo = F.regexp_extract(head_text, REPO_PATTERN, 1)
    return F.when(repo != "", repo)


def repository_sightings(rows: DataFrame) -> DataFrame:
    """Sightings with the repository of their notification: ``msg_id, ts, repo, author``."""
    d = decoded_rows(rows)
    first = first_commit_arrivals(d, [repository_of(F.col("head_text")).alias("repo"),
                             attachment_author_entries(F.col("texts")).alias("sightings")])
    return (first.select("msg_id", "ts", "repo", F.explode("sightings").alias("s"))
            .select("msg_id", "ts", "repo", F.col("s.author").alias("author")))


def pusher_of(head_text) -> F.Column:
    """Who pushed, by the headline ``... new commits by <pusher>``; null when it names nobody."""
    pusher = java_trim(F.substring_index(head_text, " by ", -1))
    return F.when(head_text.contains(" by ") & (pusher != ""), pusher)


def pushed_authors(rows: DataFrame) -> DataFrame:
    """Frames per pusher and commit author, both as written: ``pusher, author, n_frames``."""
    d = decoded_rows(rows)
    authors = F.array_distinct(F.transform(attachment_author_entries(F.col("texts")), lambda s: s["author"]))
    first = first_commit_arrivals(d, [pusher_of(F.col("head_text")).alias("pusher"), authors.alias("authors")])
    return (first.where("pusher is not null").select("pusher", F.explode("authors").alias("author"))
            .where("author is not null").groupBy("pusher", "author").agg(F.count(F.lit(1)).alias("n_frames")))
