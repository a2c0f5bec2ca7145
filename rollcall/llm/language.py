"""Tell the language of web pages by combining several kinds of evidence.

The text's own likelihood is fused with what the page declares and with how
often its host, its address suffix and the whole web use each language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.rowwise import with_text_columns
from rollcall.llm.staging import staged

BUCKETS = 1 << 15
#: Neighbouring trigrams depend on each other, so each counts as a part of one observation.
TRIGRAM_WEIGHT = 0.2
#: Pages of its parent that a host's or suffix's own prior starts with.
PRIOR_PAGES = 10.0
OPENING = re.compile(r"<(?:(script|style)\b|(!--))?", re.I)
#: What ends each kind of markup; a plain tag ends at the next bracket.
CLOSING = {"script": re.compile(r"</script\s*>", re.I), "style": re.compile(r"</style\s*>", re.I), "!--": re.compile("-->"), "": re.compile(">")}


def without_markup(html: str) -> str:
    """A page's text, with a blank for every tag, comment, script and style sheet.

    A script, style sheet or comment that never ends loses its opening tag only.
    The last end of each kind is looked up first, so no search runs to the end of
    the page in vain and time follows the page's length.
    """
    last = {kind: max((m.start() for m in ends.finditer(html)), default=-1) for kind, ends in CLOSING.items()}
    parts, at = [], 0
    while m := OPENING.search(html, at):
        kind = next((k for k in ((m[1] or m[2] or "").lower(), "") if last[k] >= m.end()), None)
        if kind is None:
            break
        parts.append(html[at:m.start()])
        at = CLOSING[kind].search(html, m.end()).end()
    return " ".join([*parts, html[at:]])


def trigrams(text: str) -> np.ndarray:
    """Hash buckets of a text's letter trigrams."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
    return ((mixed ^ (mixed >> np.uint32(15))) % BUCKETS).astype(np.int64)


def learn_languages(labelled: DataFrame, most_rows: int = 5_000) -> tuple[list[str], np.ndarray]:
    """Languages, and each trigram bucket's log-probability in each, from (doc_id, text, lang) rows.

    At most about ``most_rows`` rows, chosen by a hash of their id, are used.
    """
    labelled = labelled.where("text is not null and lang is not null")
    share = min(1.0, most_rows / max(labelled.count(), 1))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[lang] = sums.get(lang, 0) + np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, n in sums.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(n[used])], ["lang", "bucket", "n"])

    counted = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    np.add.at(table, (counted["bucket"].to_numpy(np.int64), counted["lang"].map(languages.index).to_numpy(np.int64)), counted["n"].to_numpy())
    return languages, np.log(table / table.sum(axis=0))


def _each(n: int, value) -> Column:
    return F.array(*[value(i) for i in range(n)])


def _host() -> Column:
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")))


def _declared() -> Column:
    """The language that a page's first tag names."""
    return F.lower(F.coalesce(F.regexp_extract("html", r"(?i)<html\b[^<>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", 1), F.lit("")))


def identify_languages(pages: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """The language of every page: (page_id, language, probability, text_language, declared, host).

    ``pages`` has (page_id, url, html).  A null or empty page has no text
    evidence and follows its declaration and its host; a page with neither
    follows all pages.  Null and odd addresses share one host.  Repeated rows
    get equal results, and an empty table an empty one.  If no language was learned,
    every page's language is null.  Priors come from
    grouped sums over all pages; a host with many pages is summed in parts first.
    """
    n = len(languages)
    if not n:
        nothing = [F.lit(None).cast(kind).alias(c) for c, kind in (("language", "string"), ("probability", "double"), ("text_language", "string"))]
        return pages.select("page_id", *nothing, _declared().alias("declared"), _host().alias("host"))

    def start():
        def run(htmls: list[str]) -> tuple[list[np.ndarray]]:
            out = []
            for html in htmls:
                found = table[trigrams(" ".join(without_markup(html).split()))].sum(axis=0) * TRIGRAM_WEIGHT
                p = np.exp(found - found.max())
                out.append(p / p.sum())
            return (out,)
        return run

    read = pages.select("page_id", _host().alias("host"), _declared().alias("declared"), "html")
    scored = staged(with_text_columns(read, "html", {"by_text": "array<double>"}, start).drop("html")
                    .withColumn("suffix", F.substring_index("host", ".", -1)), "page-languages")
    sums = lambda c: _each(n, lambda i: F.sum(F.get(c, F.lit(i)))).alias("sums")
    total = lambda c: F.aggregate(c, F.lit(0.0), lambda a, b: a + b)

    def smoothed(own: str, parent: str) -> Column:
        return _each(n, lambda i: (F.get(own, F.lit(i)) + PRIOR_PAGES * F.get(parent, F.lit(i))) / (total(F.col(own)) + PRIOR_PAGES))

    by_host = staged(scored.groupBy("host", "suffix").agg(sums("by_text")), "host-languages")
    overall = by_host.agg(sums("sums")).first()["sums"]
    overall = [((x or 0.0) + 1) / (sum(y or 0.0 for y in overall) + n) for x in overall]
    everywhere = F.array(*map(F.lit, overall))
    by_suffix = by_host.groupBy("suffix").agg(sums("sums")).withColumn("web", everywhere).select(
        "suffix", smoothed("sums", "web").alias("suffix_prior"))
    hosts = by_host.join(by_suffix, "suffix").select("host", smoothed("sums", "suffix_prior").alias("host_prior"))
    declarations = scored.groupBy("declared").agg(sums("by_text")).withColumn("web", everywhere).select(
        "declared", F.when(F.col("declared") == "", F.col("web")).otherwise(smoothed("sums", "web")).alias("given_declared"))
    joint = _each(n, lambda i: F.get("by_text", F.lit(i)) * F.get("host_prior", F.lit(i)) * F.get("given_declared", F.lit(i)) / overall[i])
    names = F.array(*map(F.lit, languages))
    best = lambda c: F.get(names, (F.array_position(c, F.array_max(c)) - 1).cast("int"))
    return (scored.join(hosts, "host").join(declarations, "declared").withColumn("joint", joint)
            .select("page_id", best(F.col("joint")).alias("language"), (F.array_max("joint") / total(F.col("joint"))).alias("probability"),
                    best(F.col("by_text")).alias("text_language"), "declared", "host"))
