"""People behind spellings: which names in the feed, the alias file and the roster are one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import java_trim
from rollcall.operators import activity as act
from rollcall.operators.identity import fold_name


def linked_groups(links: DataFrame) -> DataFrame:
    """``key, leader`` of every key in ``links`` (``a, b``): the smallest key of those it is linked with by any chain.

    In each round a key takes the smallest leader among its own and its neighbours',
    then that leader's leader, so long chains shrink by more than one link a round.
    Rounds are checkpointed, and no group is ever gathered in one task.
    """
    both = links.select(F.col("a").alias("key"), F.col("b").alias("other"))
    both = both.union(both.select("other", "key")).distinct().checkpoint(eager=True)
    leaders = both.groupBy("key").agg(F.least("key", F.min("other")).alias("leader")).checkpoint(eager=True)
    while True:
        offered = both.join(leaders.select(F.col("key").alias("other"), "leader"), "other").select("key", "leader")
        nearest = offered.union(leaders).groupBy("key").agg(F.min("leader").alias("near"))
        onward = leaders.select(F.col("key").alias("near"), F.col("leader").alias("far"))
        following = nearest.join(onward, "near").select("key", F.least("near", "far").alias("leader")).checkpoint(eager=True)
        if following.exceptAll(leaders).isEmpty():
            return leaders
        leaders = following


def persons(authors: DataFrame, aliases: DataFrame, seed: DataFrame) -> DataFrame:
    """``spelling, name``: every trimmed spelling and the name its person goes by.

    Spellings that differ in letter case or Unicode composition only are one
    person, and so are those that aliases link, whatever the links' direction or
    number.  A person goes by the spelling found in most frames, the smallest of
    equally frequent ones.  ``authors`` has ``author, n_frames``.
    """
    pairs = aliases.select(java_trim("alias").alias("alias"), java_trim("canonical").alias("canonical"))
    unseen = [seed.select(java_trim("name").alias("spelling")), pairs.select("alias"), pairs.select("canonical")]
    spellings = reduce(DataFrame.union, [s.select("*", F.lit(0).cast("long")) for s in unseen],
                       authors.select(F.col("author").alias("spelling"), "n_frames"))
    known = (spellings.where("spelling <> ''").groupBy("spelling").agg(F.sum("n_frames").alias("n_frames"))
             .withColumn("key", fold_name("spelling")))
    links = pairs.where("alias <> '' and canonical <> ''").select(fold_name("alias").alias("a"), fold_name("canonical").alias("b"))
    grouped = known.join(linked_groups(links), "key", "left").withColumn("person", F.coalesce("leader", "key")).checkpoint(eager=True)
    names = grouped.groupBy("person").agg(F.min_by("spelling", F.struct(-F.col("n_frames"), "spelling")).alias("name"))
    return grouped.join(names, "person").select("spelling", "name")


def person_absences(sightings: DataFrame, aliases: DataFrame, seed: DataFrame) -> DataFrame:
    """``window_start, name`` for every report day and person known before it who made no commit on it.

    ``sightings`` has ``window_start, author, n_frames``; a null author marks a day
    whose notifications name nobody, a null day frames without a timestamp.
    """
    of = persons(sightings.where("author is not null").groupBy("author").agg(F.sum("n_frames").alias("n_frames")),
                 aliases, seed).checkpoint(eager=True)
    named = (sightings.where("window_start is not null").join(of, F.col("author") == F.col("spelling"), "left")
             .select("window_start", "name").distinct())
    on_seed = seed.select(java_trim("name").alias("spelling")).join(of, "spelling").select("name").distinct()
    return act.absences(act.people(named, on_seed), act.report_windows(named))
