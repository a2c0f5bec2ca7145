"""Join documents whose sets of word n-grams overlap, and group them.

1. Every text becomes a set of hashed n-grams; equal sets are joined at once.
2. A set's *sketch* is its smallest hashes.  Sets that overlap enough share many
   sketch entries, so a set with too few entries known from elsewhere has no
   partner.  The others meet where a rare entry is shared, and form families.
3. Within a family the whole sets are put into a trie, most frequent n-gram
   first, and joined exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.components import connected_components
from rollcall.llm.rowwise import with_text_columns
from rollcall.llm.staging import beside_texts, staged

SKETCH = 64
#: n-grams of the sets that one task compares, about; larger families are split.
NGRAMS_TOGETHER = 2_000_000


class Shingler:
    """Sets of word n-grams as sorted 64-bit hashes."""

    def __init__(self, n: int):
        self.n = n
        self.words: dict[bytes, int] = {}

    def __call__(self, text: str) -> np.ndarray:
        # On bytes, lower() and split() know exactly A-Z and the six ASCII white-space characters.
        words = text.encode("utf-8", "surrogatepass").lower().split()
        if len(self.words) > 400_000:
            self.words = {}
        known = self.words
        for word in words:
            if word not in known:
                known[word] = xxhash.xxh64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        count = min(len(words), max(1, len(words) - self.n + 1))
        mixed = np.full(count, len(words) if len(words) < self.n else self.n, np.uint64)
        for k in range(min(self.n, len(words))):
            mixed = (mixed ^ hashes[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed * np.uint64(0xD6E8FEB86659FD93) ^ (mixed >> np.uint64(29)))


def fewest_shared(size: int, similarity: float) -> int:
    """Entries that a sketch of ``size`` shares with that of any overlapping set, at least.

    A set of up to ``similarity * SKETCH`` n-grams only overlaps with sets that
    fit into a sketch, too, so the number is exact.  Otherwise the smallest
    hashes of two sets' union are a random sample of it, and each is shared with
    probability ``similarity`` or more.  By Chernoff's bound, which also holds
    for samples without replacement, fewer are shared by one pair in exp(35).
    """
    if size <= similarity * SKETCH:
        return max(1, math.ceil(similarity * size - 1e-9))
    p = min(similarity, 1 - 1e-9)

    def divergence(share: float) -> float:
        return (share * math.log(share / p) if share else 0.0) + (1 - share) * math.log((1 - share) / (1 - p))

    unlikely = [n for n in range(math.floor(p * SKETCH)) if SKETCH * divergence(n / SKETCH) >= 35]
    return max(unlikely, default=0) + 1


def trie_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest linked member (an index) of each set's group, by exact overlap.

    Sets are sequences in one global order, most frequent n-gram first, and are
    sorted, which is a depth-first walk of their trie.  A branch's overlap with
    every set is counted once and passed on to all sets below it.  A subtree is
    left out when no set can still reach the similarity with what remains, or
    when it is joined with all of those already.
    """
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    codes, owners = rank[codes], np.repeat(np.arange(m), sizes)
    order = np.argsort(codes, kind="stable")
    holders, starts = owners[order], np.concatenate([[0], np.cumsum(np.sort(counts)[::-1])])
    ends = np.cumsum(sizes)
    paths = [np.sort(codes[e - n:e]) for e, n in zip(ends, sizes)]
    walk = sorted(range(m), key=lambda i: paths[i].astype(">i8").tobytes())
    group = np.arange(m)

    def add(overlap: np.ndarray, path: np.ndarray) -> np.ndarray:
        """Count ``path``'s n-grams for every set that holds them."""
        lengths = starts[path + 1] - starts[path]
        at = np.repeat(starts[path] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        return overlap + np.bincount(holders[at], minlength=m)

    # Overlaps of the branch points on the way to the current set: (depth, overlap with every set).
    stack = [(0, np.zeros(m, np.int64))]
    for at, i in enumerate(walk):
        path = paths[i]
        following = paths[walk[at + 1]] if at + 1 < m else path[:0]
        common = min(len(path), len(following))
        differs = np.flatnonzero(path[:common] != following[:common])
        branch = int(differs[0]) if len(differs) else common
        depth, overlap = stack[-1]
        if branch > depth:
            overlap = add(overlap, path[depth:branch])
            stack.append((branch, overlap))
            depth = branch
        needed = -(-percent * (sizes + sizes[i]) // (100 + percent))
        able = (overlap + np.minimum(len(path) - depth, sizes) >= needed) & (group != group[i])
        if able.any():
            whole = add(overlap, path[depth:]) if depth < len(path) else overlap
            joined = np.unique(group[(whole >= needed) & able])
            if len(joined):
                joined = np.append(joined, group[i])
                group[np.isin(group, joined)] = joined.min()
        while stack[-1][0] > branch:
            stack.pop()
    return group


def _families(sets: DataFrame, similarity: float) -> DataFrame:
    """(node, component) of the sets that may have a partner."""
    entries = sets.select("doc_id", F.size("sketch").alias("size"), F.explode("sketch").alias("entry"))
    known = entries.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1")
    limits = F.array(*[F.lit(fewest_shared(size, similarity)) for size in range(SKETCH + 1)])
    least = F.element_at(limits, F.col("size") + 1)
    by_rarity = Window.partitionBy("doc_id").orderBy("n", "entry")
    shared = entries.join(known, "entry").withColumn("n_known", F.count("*").over(Window.partitionBy("doc_id")))
    # Two sketches that share `least` entries also share one of the rarest size - least + 1,
    # of which those known from nowhere else come first.
    meeting = staged(shared.where(F.col("n_known") >= least).withColumn("place", F.row_number().over(by_rarity))
                     .where(F.col("place") <= F.col("n_known") - least + 1).select("doc_id", "entry"), "ngram-entries")
    first = meeting.groupBy("entry").agg(F.min("doc_id").alias("first_doc"))
    return connected_components(meeting.join(first, "entry").select(F.col("doc_id").alias("a"), F.col("first_doc").alias("b")))


def ngram_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by n-gram similarity: (doc_id, n_shingles, component_id).

    Two documents link when their sets of distinct word n-grams have a Jaccard
    similarity of at least ``percent`` %; a component is named by its smallest
    ``doc_id``.  A text of fewer than n words is one n-gram.  A null, empty or
    blank text has no n-grams and is alone; so is a row with a null ``doc_id``.
    Equal texts always link, in repeated rows too.  An empty table gives an
    empty result.
    """
    own = docs.select("doc_id", "text")

    def sketches():
        shingle = Shingler(n)

        def run(texts: list[str]) -> tuple:
            sets = [shingle(t) for t in texts]
            return ([len(s) for s in sets], [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    [s[:SKETCH].view(np.int64) for s in sets])
        return run

    sketched = staged(with_text_columns(own, "text", {"n_shingles": "bigint", "set_key": "binary", "sketch": "array<bigint>"},
                                        sketches).drop("text"), "ngram-sketches")
    # Equal sets have equal sketches; the copy with the smallest id stands for all.
    distinct = staged(sketched.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "ngram-distinct")
    families = staged(_families(distinct, percent / 100), "ngram-families").select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"))
    # A large family is cut into parts, and a task compares two parts.
    sized = families.join(distinct.select("doc_id", "n_shingles"), "doc_id")
    parts = F.greatest(F.lit(1), F.ceil(F.sum("n_shingles") * 2 / NGRAMS_TOGETHER)).cast("int")
    members = staged(families.join(sized.groupBy("family").agg(parts.alias("parts")), "family"), "ngram-members")

    def whole_sets():
        shingle = Shingler(n)
        return lambda texts: ([shingle(t).view(np.int64) for t in texts],)

    texts = own.join(beside_texts(members), "doc_id").dropDuplicates(["doc_id"])
    sets = with_text_columns(texts, "text", {"ngrams": "array<bigint>"}, whole_sets).drop("text")
    part, other = F.col("part"), F.col("other")
    compared = (sets.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                .where((F.col("parts") == 1) | (part != other))
                .select("family", F.least(part, other).alias("low"), F.greatest(part, other).alias("high"), "doc_id", "ngrams"))

    def join(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        column = group["ngrams"].combine_chunks()
        values, ends = np.asarray(column.flatten()), np.cumsum(np.asarray(column.value_lengths(), np.int64))
        linked = trie_links(np.split(values, ends[:-1]), percent)
        away = linked != np.arange(len(ids))
        return pa.table({"a": ids[away], "b": ids[linked[away]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    links = compared.groupBy("family", "low", "high").applyInArrow(join, "a long, b long")
    components = connected_components(links)
    first = distinct.join(components, F.col("doc_id") == F.col("node"), "left").select(
        F.col("set_key").alias("of_key"), F.coalesce("component", "doc_id").alias("of_first"))
    return sketched.join(first, F.col("set_key") == F.col("of_key"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("of_first", "doc_id")).alias("component_id"))
