"""Mix sources to target weights by entropy balancing.

Each document gets a rate, the number of times the mix should take it.  Of all
rates that meet every source's token target, the chosen ones stay closest to 1
in relative entropy, which makes them exp(tilt * size), up to the most copies
allowed.  Newton steps on the dual find one tilt per source.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.staging import staged

MOST_COPIES = 3
#: Documents rounded together; larger sources are split into groups of about this size.
ROUNDED_TOGETHER = 20_000
STEPS = 40
#: How far a source's rates may be from its target, as a part of it.
CLOSE = 1e-5


def text_size(text: Column) -> Column:
    """The number of runs of characters other than blanks, tabs and line ends."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, r"[\x20\x09-\x0D]++"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, n_docs, shortest, target) for (source, size, n) rows.

    Weights go to the sources by code point, null last, and repeat.  A source
    that would pass ``most`` times its size stops there, and the others share
    the rest by weight: with sources ordered by size per weight, those that stop
    are the first ones, and a running sum tells how many.
    """
    each = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("n_docs"), F.min(F.when(F.col("size") > 0, F.col("size"))).alias("shortest"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = each.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    limit = (F.col("source_size") * most).cast("double")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = F.sum("source_size").over(Window.partitionBy(F.lit(1)))
    level = (everything - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # The first source that stays below its limit fixes the level of all that follow.
    open_level = F.when(level * F.col("weight") <= limit, level)
    first_open = F.first(open_level, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (weighted.withColumn("target", F.least(limit, F.coalesce(first_open * F.col("weight"), limit)))
            .select("source", "source_size", "n_docs", "shortest", "target"))


def _solve_tilts(sizes: DataFrame, targets: DataFrame, most: int, steps: int) -> DataFrame:
    """Add each source's ``tilt``: Newton steps inside a shrinking interval.

    No tilt takes the whole source.  The tilt that gives the shortest document
    the average rate wanted takes too little of a source to be cut, and enough
    of one to be repeated, so the solution lies between the two whatever the
    lengths.  Sums are taken over whole numbers, so that reruns get the same
    tilts.  A source that stays off its target is an error.
    """
    # A little beyond, as logarithms are rounded.
    end = F.coalesce(1.01 * F.log(F.col("target") / F.nullif("source_size", F.lit(0))) / F.col("shortest"), F.lit(0.0))
    state = staged(targets.select(
        "source", "source_size", "n_docs", "target", F.when(F.col("target") >= F.col("source_size") * most, end).otherwise(0.0).alias("tilt"),
        F.least(end, F.lit(0.0)).alias("low"), F.greatest(end, F.lit(0.0)).alias("high")), "mix-tilts")
    for _ in range(steps):
        rate = F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("size")))
        whole = lambda c: F.sum(F.round(c * 2 ** 20).cast("decimal(38,0)")).cast("double") / 2 ** 20
        words = F.col("n") * F.col("size") * F.col("rate")
        sums = (sizes.alias("s").join(state.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
                .select("t.*", "size", "n", rate.alias("rate"))
                .groupBy("source", "source_size", "n_docs", "target", "tilt", "low", "high")
                .agg(whole(words).alias("taken"),
                     whole(F.when(F.col("rate") < most, words * F.col("size")).otherwise(0)).alias("slope")))
        over = F.col("taken") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        # On the logarithm of the sum the steps are long where the sum is far off.
        newton = F.col("tilt") + (F.log(F.col("target") / F.nullif("taken", F.lit(0.0)))
                                  * F.col("taken") / F.nullif("slope", F.lit(0.0)))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        off = F.abs(F.col("taken") - F.col("target")) / F.greatest("target", F.lit(1.0))
        state = staged(sums.withColumns({"off": off, "low": low, "high": high}).withColumn(
            "tilt", F.when(F.col("off") < CLOSE, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2))
            .select("source", "source_size", "n_docs", "target", "tilt", "low", "high", "off"), "mix-tilts")
        missed = state.where(F.col("off") >= CLOSE).drop("low", "high").head(1)
        if not missed:
            return state.drop("low", "high", "off")
    raise RuntimeError(f"no rates found that meet a source's target within {steps} steps: {missed[0]}")


def round_rates(sizes: np.ndarray, rates: np.ndarray, most: int = MOST_COPIES) -> np.ndarray:
    """Whole copies for documents in descending size, so that the tokens taken stay near those wanted."""
    copies, missing = np.zeros(len(sizes), np.int64), 0.0
    for i, (size, rate) in enumerate(zip(sizes.tolist(), rates.tolist())):
        low, high = int(rate), int(-(-rate // 1))
        wanted = rate + missing / size if size else rate
        copies[i] = min(max(round(wanted), low), high)
        missing += (rate - copies[i]) * size
    for i, size in enumerate(sizes.tolist()):  # what is still missing, from the longest that fits
        if size and abs(missing) >= size / 2:
            step = min(max(round(missing / size), -int(copies[i])), most - int(copies[i]))
            copies[i] += step
            missing -= step * size
    return copies


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), source: str = "source",
                text: str = "text", most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, copies).

    Sizes are words.  All sources together keep their size; see
    :func:`source_targets` for each one's share.  A null or empty text has size
    0 and one copy; a null source is a source of its own; repeated rows are
    rounded one by one.  An empty table gives an empty result.  Documents are
    rounded in groups of bounded size, dealt by a hash of their id, and reruns
    give the same copies.
    """
    measured = staged(docs.select("doc_id", F.col(source).cast("string").alias("source"), text_size(F.col(text)).alias("size")), "mix-sizes")
    sizes = staged(measured.groupBy("source", "size").agg(F.count("*").alias("n")), "mix-histogram")
    tilts = _solve_tilts(sizes, source_targets(sizes, weights, most), most, STEPS)
    rate = F.when(F.col("target") >= F.col("source_size") * most, F.lit(float(most))).otherwise(
        F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("size"))))
    rated = (measured.alias("m").join(tilts.alias("t"), F.col("m.source").eqNullSafe(F.col("t.source")))
             .select("doc_id", "m.source", "size", "source_size", "target", F.when(F.col("size") == 0, 1.0).otherwise(rate).alias("rate"),
                     F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n_docs") / ROUNDED_TOGETHER)).alias("part")))

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("doc_id", "ascending")])
        copies = round_rates(group["size"].to_numpy(), group["rate"].to_numpy(), most)
        return group.drop_columns(["rate", "part"]).append_column("copies", pa.array(copies))

    return rated.groupBy("source", "part").applyInArrow(
        run, "doc_id long, source string, size long, source_size long, target double, copies long")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    copies = mix_sources(docs, **options).groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.max("copies").alias("_copies"))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_mixed_id"))).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns))
