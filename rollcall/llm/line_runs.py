"""Drop lines that many documents share, using sorted runs of line hashes.

The hashes seen so far lie in runs: tables of (hash, number of documents, last
document), sorted by hash.  A new batch becomes a run of level 0.  When a level
holds ``FANOUT`` runs they are merged into one run of the next level, so a hash
is rewritten once per level and not once per batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.staging import staged

FANOUT = 3
MARGIN = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without the white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(MARGIN)), UPPER, LOWER)


class LineRuns:
    """The levelled runs of one job."""

    def __init__(self, fanout: int = FANOUT):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (hash, check, doc_id) rows, each line once per document.

        No document may be in two batches.
        """
        self._put(0, lines.groupBy("hash", "check").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")))

    def _put(self, level: int, run: DataFrame) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(staged(run.sortWithinPartitions("hash"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            merged, self.levels[level] = _merged(self.levels[level]), []
            self._put(level + 1, merged)

    def shared(self, min_docs: int) -> DataFrame | None:
        """The hashes found in at least ``min_docs`` documents."""
        runs = [run for level in self.levels for run in level]
        return _merged(runs).where(F.col("n_docs") >= min_docs) if runs else None


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionAll, runs).groupBy("hash", "check").agg(
        F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))


def drop_shared_lines(docs: DataFrame, min_docs: int = 5, min_length: int = 40, batches: int = 4) -> DataFrame:
    """``docs`` without their shared lines, plus ``n_lines`` (before) and ``n_dropped``.

    A line of at least ``min_length`` code points (see :func:`line_key`) that at
    least ``min_docs`` documents hold stays in the largest ``doc_id`` only, at
    every place it has there.  A null or empty text is one empty line.  Rows
    that repeat a ``doc_id`` count as one document, and each loses its own shared
    lines only; a null ``doc_id`` never keeps a shared line that another document
    holds.  An empty table gives an empty
    result.  The other columns of ``docs`` stay; those under the new names are
    replaced.

    Each batch's hashes are merged into the runs; then the lines of all
    documents are joined with the shared hashes.  Only hashes are shuffled for
    that, and each text moves once, to meet the places of its dropped lines.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    long_enough = lambda k: F.when(F.length(k) >= min_length, F.struct(
        F.xxhash64(k).alias("hash"), F.xxhash64(F.lit("line"), k).alias("check")))
    placed = staged(docs.select("doc_id", F.posexplode(lines).alias("place", "line"))
                    .where(F.length("line") >= min_length)
                    .select("doc_id", "place", long_enough(line_key(F.col("line"))).alias("key"))
                    .where("key is not null").select("doc_id", "place", "key.hash", "key.check"), "line-hashes")
    runs = LineRuns()
    each = placed.select("doc_id", "hash", "check")
    for batch in range(batches):
        runs.add(each.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch).distinct())
    shared = staged(runs.shared(min_docs), "shared-lines")
    dropped = (placed.join(shared, ["hash", "check"])
               .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
               .groupBy(F.col("doc_id").alias("_in_doc")).agg(F.collect_set(F.struct("place", "hash")).alias("_shared")))
    # Other rows with the same id may have other lines at these places.
    own_line = lambda s: s["hash"] == F.xxhash64(line_key(F.get("_lines", s["place"])))
    places = F.transform(F.filter("_shared", own_line), lambda s: s["place"])
    every = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.array_join(F.transform(F.array_except(every, "_places"), lambda i: F.get("_lines", i)), "\n")
    untouched = F.col("_shared").isNull()
    own = [F.col(f"`{c}`") if c != "text" else F.when(untouched, F.coalesce("text", F.lit(""))).otherwise(kept).alias("text")
           for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return (docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("_in_doc")), "left").withColumn("_lines", lines).withColumn("_places", places)
            .select(*own, F.size("_lines").cast("long").alias("n_lines"),
                    F.when(untouched, 0).otherwise(F.size("_places")).cast("long").alias("n_dropped")))
