"""Signs in the feed that someone reported absent did commit.

The report can miss a commit for three reasons: it stands on a merge line, its
notification was edited and lies inside another one, or its author is spelled
unlike the name on the roster.  One pass over the feed gathers the authors seen
in each of these ways and those that the report counts; everything after it
works on distinct authors per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import clean_authors, java_trim, merge_authors
from rollcall.functions.time import window_start
from rollcall.operators import activity as act
from rollcall.operators.extract import attachment_author_entries, decoded_rows, first_commit_arrivals
from rollcall.operators.identity import fold_name, resolve

#: How an author was seen: as the report counts it, on a merge line, in an edited notification.
COUNTED, MERGE, EDITED = "counted", "merge", "edited"
#: The absent name is another spelling of a counted one.
SPELLING = "spelling"


def _seen(kind: str, authors: Column) -> Column:
    return F.transform(authors, lambda a: F.struct(F.lit(kind).alias("kind"), a.alias("author")))


def _all_texts(texts: str, authors_of) -> Column:
    return F.flatten(F.transform(F.coalesce(texts, F.array().cast("array<string>")), lambda t: F.coalesce(authors_of(t), F.array().cast("array<string>"))))


def author_signs(rows: DataFrame) -> DataFrame:
    """``window_start, kind, author, msg_id``: the first frame that shows an author in each way.

    A null author of kind ``counted`` marks a window whose attachments name nobody.
    Malformed notifications and those without a time show nothing.
    """
    counted = F.transform(F.coalesce(attachment_author_entries(F.col("texts")), F.array()), lambda s: s["author"])
    signs = F.array_distinct(F.concat(_seen(COUNTED, counted), _seen(MERGE, _all_texts("texts", merge_authors)),
                                      _seen(EDITED, _all_texts("edited_texts", clean_authors))))
    frames = first_commit_arrivals(decoded_rows(rows), [F.when(~F.col("malformed"), signs).alias("signs")])
    return (frames.where("ts is not null").select(window_start("ts").alias("window_start"), "msg_id", F.explode("signs").alias("s"))
            .groupBy("window_start", "s.kind", "s.author").agg(F.min("msg_id").alias("msg_id")))


def absence_evidence(signs: DataFrame, aliases: DataFrame, seed: DataFrame) -> DataFrame:
    """``window_start, name, reason, msg_id`` for every absence that a sign speaks against.

    ``signs`` (see :func:`author_signs`) is read several times and should be a
    written table.  It also holds the report's own activity, from which each
    person's absences follow, so signs are matched with people and the absences
    themselves never become rows.
    """
    named = resolve(signs, aliases)
    counted = named.where(F.col("kind") == COUNTED).select("window_start", "name").distinct()
    folks = act.with_windows(act.people(counted, seed), act.report_windows(counted)).select(
        F.col("name").alias("absent"), act.absent_windows().alias("absences"))
    seen = named.where("name is not null")
    exact = seen.where(F.col("kind") != COUNTED).join(folks, F.col("name") == F.col("absent"))
    folded = lambda name: fold_name(java_trim(name))
    alike = (seen.where(F.col("kind") == COUNTED).withColumn("fold", folded("name"))
             .join(folks.withColumn("fold", folded("absent")), "fold").where("name <> absent"))
    reason = F.when(F.col("kind") == COUNTED, SPELLING).otherwise(F.col("kind")).alias("reason")
    columns = ["window_start", F.col("absent").alias("name"), reason, "msg_id"]
    hits = [df.where(F.array_contains("absences", F.col("window_start"))).select(columns) for df in (exact, alike)]
    return hits[0].unionAll(hits[1]).groupBy("window_start", "name", "reason").agg(F.min("msg_id").alias("msg_id"))
