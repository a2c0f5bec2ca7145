"""Who is who: the alias file, the seed roster and alias resolution.

The alias file maps spellings to canonical names, one ``name -> canonical``
per line; the last valid line for a spelling wins and a lookup takes one
hop.  The seed roster lists the names known before any commit.  Aliases are
a two-column table joined on equality, never a driver-side map, so the plan
is free to broadcast them when they are small and to shuffle otherwise.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions.text import java_trim

ARROW = "->"


def current_copy(alias_lines: DataFrame) -> DataFrame:
    """The lines of the latest copy of the alias file (greatest ``taken_at``)."""
    latest = alias_lines.agg(F.max("taken_at")).scalar()
    return alias_lines.where(F.col("taken_at") == latest)


def parse_alias_line(line) -> Column:
    """Struct ``(alias, canonical, valid)`` for one alias file line.

    The line is split at every ``->``.  It is valid when some field after the
    first is non-empty before trimming; then the first two fields, trimmed
    of U+0000 to U+0020, are the alias and its canonical name.
    """
    parts = F.split(F.col(line) if isinstance(line, str) else line, ARROW, -1)
    valid = F.exists(F.slice(parts, 2, F.greatest(F.size(parts), F.lit(1))), lambda x: x != "")
    return F.struct(F.when(valid, java_trim(F.get(parts, 0))).alias("alias"),
                    F.when(valid, java_trim(F.get(parts, 1))).alias("canonical"),
                    valid.alias("valid"))


def alias_scan(lines: DataFrame) -> DataFrame:
    """Parse alias lines, keeping every input column plus ``alias, canonical, valid``."""
    return lines.select("*", parse_alias_line("line").alias("_p")).select(
        *lines.columns, "_p.alias", "_p.canonical", "_p.valid")


def latest_aliases(parsed: DataFrame, by=()) -> DataFrame:
    """The effective dictionary: per alias, the canonical of its last valid line.

    ``by`` adds grouping columns, e.g. ``taken_at`` to build one dictionary
    per copy of the file.
    """
    return (parsed.where("valid")
            .groupBy(*by, "alias").agg(F.max_by("canonical", "line_no").alias("canonical")))


def current_aliases(alias_lines: DataFrame) -> DataFrame:
    """``alias, canonical`` of the current alias file."""
    return latest_aliases(alias_scan(current_copy(alias_lines)))


def resolve(df: DataFrame, aliases: DataFrame, author: str = "author",
            name: str = "name", on=()) -> DataFrame:
    """Add ``name``: the canonical of the alias equal to ``author``, else the author.

    One lookup, never repeated.  A name that comes out empty is null (no
    author).  ``on`` lists extra equality keys shared by ``df`` and
    ``aliases`` (for dictionaries that differ per copy).
    """
    a = aliases.select(*on, F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    cond = F.col(author) == F.col("_alias")
    joined = df.join(a, [df[k] == a[k] for k in on] + [cond] if on else cond, "left")
    for k in on:
        joined = joined.drop(a[k])
    resolved = F.coalesce(F.col("_canonical"), F.col(author))
    return joined.withColumn(name, F.when(resolved != "", resolved)).drop("_alias", "_canonical")


def alias_intervals(alias_lines: DataFrame) -> DataFrame:
    """The alias file's history: ``alias, canonical, valid_from, valid_to``.

    One row per longest run of copies that give an alias the same canonical;
    ``valid_to`` is when the next copy was taken, null while the last one still
    holds it.  The table grows with the changes of the file, not with its copies.
    """
    order = Window.orderBy("taken_at")
    copies = alias_lines.select("taken_at").distinct().select(
        "taken_at", F.row_number().over(order).alias("copy"), F.lead("taken_at").over(order).alias("next_at"))
    maps = latest_aliases(alias_scan(alias_lines), by=["taken_at"]).join(copies, "taken_at")
    # Along a run, the copy's number and the row's number rise together.
    run = F.col("copy") - F.row_number().over(Window.partitionBy("alias", "canonical").orderBy("copy"))
    return (maps.withColumn("run", run).groupBy("alias", "canonical", "run")
            .agg(F.min("taken_at").alias("valid_from"), F.max_by("next_at", "copy").alias("valid_to")).drop("run"))


def intervals_of(changes: DataFrame) -> DataFrame:
    """Intervals as in :func:`alias_intervals` from a log of changes.

    ``changes`` has ``alias, canonical, gone, valid_from``; an interval ends where the
    alias's next change begins.
    """
    following = F.lead("valid_from").over(Window.partitionBy("alias").orderBy("valid_from"))
    return changes.withColumn("valid_to", following).where("not gone").select("alias", "canonical", "valid_from", "valid_to")


def alias_file_changes(copy: DataFrame, intervals: DataFrame) -> DataFrame:
    """What one more copy of the alias file changes: ``alias, canonical, gone, valid_from``.

    ``intervals`` is the history up to the copy before; only those still open count.
    """
    new = latest_aliases(alias_scan(copy)).withColumnRenamed("canonical", "now")
    old = intervals.where("valid_to is null").select("alias", F.col("canonical").alias("before"))
    taken_at = copy.agg(F.max("taken_at")).scalar()
    return (new.join(old, "alias", "full_outer").where(~F.col("now").eqNullSafe(F.col("before")))
            .select("alias", F.col("now").alias("canonical"), F.col("now").isNull().alias("gone"), taken_at.alias("valid_from")))


def resolve_as_of(df: DataFrame, intervals: DataFrame, at: str) -> DataFrame:
    """As :func:`resolve`, with the aliases in force at each row's time ``at``."""
    valid = (F.col("valid_from") <= F.col(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(at)))
    joined = df.join(intervals, (F.col("author") == F.col("alias")) & valid, "left")
    name = F.coalesce("canonical", "author")
    return joined.select(*df.columns, F.when(name != "", name).alias("name"))


def seed_names(roster_lines: DataFrame) -> DataFrame:
    """Distinct non-blank roster lines, untrimmed, as ``name``."""
    return (roster_lines.where(java_trim("line") != "")
            .select(F.col("line").alias("name")).distinct())


def roster_line_issues(roster_lines: DataFrame) -> DataFrame:
    """Roster lines that are blank, padded or repeated, with their counts."""
    counted = roster_lines.groupBy("line").agg(F.count(F.lit(1)).alias("n_lines"))
    trimmed = java_trim("line")
    blank = trimmed == ""
    padded = ~blank & (trimmed != F.col("line"))
    repeated = F.col("n_lines") > 1
    return (counted.select("line", "n_lines", blank.alias("blank"), padded.alias("padded"),
                           repeated.alias("repeated"))
            .where(F.col("blank") | F.col("padded") | F.col("repeated")))


def alias_conflicts(parsed: DataFrame) -> DataFrame:
    """Aliases whose valid lines name two or more canonicals."""
    valid = parsed.where("valid")
    return (valid.groupBy("alias").agg(
        F.max_by("canonical", "line_no").alias("winner"),
        F.array_sort(F.collect_set("canonical")).alias("_all"),
        F.count(F.lit(1)).alias("n_lines"))
        .where(F.size("_all") >= 2)
        .select("alias", "winner",
                F.filter("_all", lambda c: c != F.col("winner")).alias("others"), "n_lines"))


def snapshot_changes(alias_lines: DataFrame) -> DataFrame:
    """What each copy of the alias file changed against the previous copy.

    Copies are ordered by ``taken_at``; each later copy's last-wins map is
    compared with the previous one on ``alias``.
    """
    maps = latest_aliases(alias_scan(alias_lines), by=["taken_at"])
    copies = alias_lines.select("taken_at").distinct()
    times = copies.agg(F.array_sort(F.collect_list("taken_at"))).scalar()
    # Pair every copy with the one before it; the list of copies is short.
    pairs = copies.withColumn("_times", times).select(
        F.col("taken_at"),
        F.try_element_at(F.filter("_times", lambda t: t < F.col("taken_at")), F.lit(-1))
        .alias("prev_at"))
    pairs = pairs.where(F.col("prev_at").isNotNull())
    new = maps.join(pairs, "taken_at").select("taken_at", "prev_at", "alias",
                                              F.col("canonical").alias("new_canonical"))
    old = maps.join(pairs.withColumnRenamed("taken_at", "next_at")
                    .withColumnRenamed("prev_at", "taken_at"), "taken_at") \
        .select(F.col("next_at").alias("taken_at"), "alias",
                F.col("canonical").alias("old_canonical"))
    both = new.drop("prev_at").join(old, ["taken_at", "alias"], "full_outer")
    change = (F.when(F.col("old_canonical").isNull() & F.col("new_canonical").isNotNull(), "added")
              .when(F.col("new_canonical").isNull() & F.col("old_canonical").isNotNull(), "removed")
              .when(F.col("old_canonical") != F.col("new_canonical"), "changed"))
    return (both.select("taken_at", "alias", change.alias("change"), "old_canonical",
                        "new_canonical").where(F.col("change").isNotNull()))


def alias_chains(aliases: DataFrame) -> DataFrame:
    """Follow every alias through the dictionary to its end.

    Iterative: each round joins the current end of every open walk with the
    dictionary (one equi-join per round, no driver-side data).  A walk stops
    at a name that is not an alias or maps to itself; a walk that would
    revisit a name is a cycle.  The number of rounds is the longest chain
    plus one, bounded by the number of aliases.
    """
    edges = aliases.where(F.col("alias") != F.col("canonical")).select(
        F.col("alias").alias("_from"), F.col("canonical").alias("_to"))
    selfmaps = aliases.where(F.col("alias") == F.col("canonical")).select("alias")
    done = selfmaps.select("alias", F.col("alias").alias("final_name"),
                           F.lit(0).alias("hops"), F.lit(False).alias("cyclic"))
    walks = edges.select(F.col("_from").alias("alias"), F.col("_to").alias("cur"),
                         F.array("_from", "_to").alias("path"), F.lit(1).alias("hops"))
    results = [done]
    while True:
        step = walks.join(edges, walks["cur"] == edges["_from"], "left")
        stopped = step.where(F.col("_to").isNull()).select(
            "alias", F.col("cur").alias("final_name"), "hops", F.lit(False).alias("cyclic"))
        going = step.where(F.col("_to").isNotNull())
        cyclic = going.where(F.array_contains("path", F.col("_to"))).select(
            "alias", F.lit(None).cast("string").alias("final_name"),
            F.lit(None).cast("int").alias("hops"), F.lit(True).alias("cyclic"))
        walks = going.where(~F.array_contains("path", F.col("_to"))).select(
            "alias", F.col("_to").alias("cur"), F.concat("path", F.array("_to")).alias("path"),
            (F.col("hops") + 1).alias("hops"))
        walks = walks.checkpoint(eager=True)
        results += [stopped.checkpoint(eager=True), cyclic.checkpoint(eager=True)]
        if walks.isEmpty():
            break
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("alias", "final_name", F.col("hops").cast("int").alias("hops"), "cyclic")


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """NFC-normalize and lower-case names (full Unicode case mapping)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower())


def alias_suggestions(pushed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Spellings without an alias, with the person in whose pushes they appear most.

    ``pushed`` counts frames per ``pusher`` and ``author``.  Most commits of a push
    are the pusher's own, so the best pusher is who the spelling probably means;
    of equal ones the smaller name is taken.  Spellings that already are their
    best pusher's name need no alias and give no row.
    """
    pairs = (resolve(pushed, aliases, author="pusher", name="canonical").where("canonical is not null")
             .groupBy("author", "canonical").agg(F.sum("n_frames").alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("rank"), "canonical"))
    matched = pairs.groupBy("author").agg(best.alias("best"), F.sum("n").alias("n_frames"))
    return (matched.where("author <> best.canonical")
            .join(aliases.select(F.col("alias").alias("author")), "author", "left_anti")
            .select("author", "best.canonical", "n_frames", (-F.col("best.rank")).alias("n_shared")))
