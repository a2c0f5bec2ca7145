"""Find licence notices in texts with ordered signature rules."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.license_rules import BASE_PHRASES, Rule, license_rules

#: What separates words: ASCII characters other than letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What most signatures, and all of ``BASE_PHRASES``, hold.
COMMON_CUE = "licen"
OPEN, CLOSE = "\x01", "\x02"


def _rule_table(rules: list[Rule]) -> Column:
    base = [Rule(label, 0, 0.8, phrase.split()[0], phrase) for label, phrase in BASE_PHRASES.items()]
    return F.array(*[
        F.struct(F.lit(r.label).alias("label"), F.lit(r.priority).alias("priority"),
                 F.lit(r.confidence).alias("confidence"), F.lit(r.keyword).alias("keyword"),
                 F.lit(f"(?<= )(?:{r.pattern})(?= )").alias("pattern"), F.lit(i < len(base)).alias("base"))
        for i, r in enumerate([*base, *rules])])


def _cue(rule: Rule) -> str:
    """What every notice of a rule holds: the common cue if the pattern cannot do without it, else the keyword."""
    certain, groups = rule.pattern, 1
    while groups:
        certain, groups = re.subn(r"\([^()]*\)", ".", certain)
    certain = re.sub(r"\[[^]]*\]|.[?*{]", ".", certain)
    return COMMON_CUE if COMMON_CUE in certain and "|" not in certain else rule.keyword


def _has_cue(lower: Column, rules: list[Rule]) -> Column:
    """False for a text that no rule can match; only its words are counted.

    The text is searched as it stands, so between the words of a cue any gap counts.
    """
    def holds(cue: str) -> Column:
        first, *more = cue.split()
        found = F.contains(lower, F.lit(first))
        return found & F.rlike(lower, F.lit(GAP.join([first, *more]))) if more else found

    cues = {_cue(r) for r in rules} - {COMMON_CUE}
    return reduce(lambda a, b: a | b, map(holds, [COMMON_CUE, *sorted(cues, key=lambda c: (" " in c, c))]))


def _word_count(text: Column) -> Column:
    inner = F.btrim(text, F.lit("".join(chr(c) for c in range(128) if not chr(c).isalnum())))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, GAP))).cast("long")


def _places(words: Column, rule: Column) -> Column:
    """Where a rule's pattern stands, as word positions from 0; ``stop`` is the last word."""
    marked = F.split(F.trim(F.regexp_replace(words, rule["pattern"], F.lit(f"{OPEN}$0{CLOSE}"))), " ")
    positions = lambda test: F.filter(F.transform(marked, lambda w, i: F.when(test(w), i)), lambda i: i.isNotNull())
    spans = F.arrays_zip(positions(lambda w: w.startswith(OPEN)).alias("start"),
                         positions(lambda w: w.endswith(CLOSE)).alias("stop"))
    return F.transform(spans, lambda s: F.struct(
        s["start"].cast("long").alias("start"), (-s["stop"]).cast("long").alias("neg_stop"), rule["priority"].alias("priority"),
        rule["label"].alias("label"), rule["confidence"].alias("confidence"), rule["base"].alias("base")))


def _length(d: Column) -> Column:
    return -d["neg_stop"] - d["start"]


def _reach(found: str) -> Column:
    """How many places apart, in a list sorted by start, detections that share a word can stand.

    The first number is taken that holds for the whole text, else the list's length.
    """
    longest = F.array_max(F.transform(found, _length))

    def holds(reach: int) -> Column:
        beyond = F.transform(found, lambda d, i: F.get(found, i + reach)["start"] - d["start"])
        return F.coalesce(F.array_min(beyond) > longest, F.lit(True))

    return F.when(holds(4), 4).when(holds(32), 32).when(holds(256), 256).otherwise(F.size(found))


def _without_outranked(found: str, reach: str) -> Column:
    """Drop each detection that shares a word with a higher-ranked one.

    The lower priority number ranks higher, of equal ones the longer detection, then the earlier.
    """
    rank = lambda d: F.struct(d["priority"], -_length(d), d["start"], d["label"])

    def stays(d: Column, i: Column) -> Column:
        near = F.slice(found, F.greatest(i + 1 - F.col(reach), F.lit(1)), 2 * F.col(reach) + 1)
        return ~F.exists(near, lambda e: (e["start"] <= -d["neg_stop"]) & (d["start"] <= -e["neg_stop"]) & (rank(e) < rank(d)))

    return F.filter(found, stays)


def find_licenses(docs: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Add ``n_words``, ``base_places`` and ``detections`` to every row of ``docs``.

    ``base_places`` holds every place of the phrases in ``BASE_PHRASES``.
    ``detections`` holds the places of all other signatures that share no word with
    a higher-ranked one.  Both are arrays of (start, neg_stop,
    priority, label, confidence, base), positions in words from 0.

    A null text counts as empty: no words, no detections.  Rows are handled one
    by one, so repeated rows get equal results and an empty table an empty one.
    Columns of ``docs`` under the three names are replaced.  Everything stays in
    one projection over the scan: there is no shuffle.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rules = license_rules() if rules is None else rules
    words = F.when(_has_cue(F.col("_lower"), rules), F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(value, UPPER, LOWER), GAP, " ")), F.lit(" ")))
    table = _rule_table(rules)
    hits = lambda w: F.filter(table, lambda r: F.contains(w, r["keyword"]) & F.rlike(w, r["pattern"]))
    found = F.when(F.col("_words").isNotNull(),
                   F.array_sort(F.flatten(F.transform(hits(F.col("_words")), lambda r: _places(F.col("_words"), r)))))
    any_found = F.size("_found") > 0
    new = ("n_words", "base_places", "detections", "_lower", "_words", "_found", "_other", "_reach")
    kept = [c for c in docs.columns if c.lower() not in new]
    own = docs.select("*" if len(kept) == len(docs.columns) else kept)
    return (own.withColumns({"n_words": _word_count(value), "_lower": F.lower(value)})
            .withColumn("_words", words)
            .withColumn("_found", found)
            .withColumn("_other", F.when(any_found, F.filter("_found", lambda d: ~d["base"])))
            .withColumn("_reach", F.when(F.size("_other") > 1, _reach("_other")))
            .withColumns({"base_places": F.coalesce(F.when(any_found, F.filter("_found", lambda d: d["base"])), F.array()),
                          "detections": F.coalesce(F.when(F.col("_reach").isNull(), F.col("_other"))
                                                   .otherwise(_without_outranked("_other", "_reach")), F.array())})
            .drop("_lower", "_words", "_found", "_other", "_reach"))


def license_summary(docs: DataFrame) -> DataFrame:
    """One row per document: its words, base phrases, labels and a confidence from 0 to 1."""
    found = find_licenses(docs.select("doc_id", "text"))
    labels = lambda c: F.transform(c, lambda d: d["label"])
    joined = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    starts = F.transform("base_places", lambda d: d["start"])
    return found.select(
        "doc_id", "n_words", F.size("base_places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(labels("base_places")).alias("base_labels"),
        joined(F.concat(labels("base_places"), labels("detections"))).alias("labels"),
        F.coalesce(F.array_max(F.transform(F.concat("base_places", "detections"), lambda d: d["confidence"])),
                   F.lit(0.0)).alias("score"))
