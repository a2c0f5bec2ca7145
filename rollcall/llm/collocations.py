"""Find word collocations by joining sorted relations of phrase occurrences.

The occurrences of a phrase length are a relation of (position, phrase), kept in
blocks sorted by position.  The end of a piece takes a position of its own, so
two occurrences at adjacent positions lie in one piece.  Each length takes four
steps: join the relation with itself at adjacent positions, count the phrases
that come out over all blocks, keep the frequent ones, and go on to the next
length with their occurrences only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.staging import staged

#: Words that a task gathers before it closes its blocks.
BLOCK_WORDS = 4_000_000
#: Groups that words are numbered in; a word's number is below 2^31 for some two billion frequent words.
NUMBER_GROUPS = 1024
PIECE_ENDS = b".,;:!?\n\x0b\f\r"
END = b"."
_ENDS_ALIKE = bytes.maketrans(PIECE_ENDS, END * len(PIECE_ENDS))


def _words(text: str) -> list[bytes]:
    """The words of a text, A-Z in lower case, with an ``END`` after each piece."""
    marked = text.encode("utf-8").lower().translate(_ENDS_ALIKE).replace(END, b" . ")
    return [*marked.split(), END]


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed byte by byte: most are small."""
    return pa.compress(numbers.astype("<i4").view("u1").reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * n, "zstd", asbytes=True), "u1")
    return planes.reshape(4, -1).T.copy().view("<i4").ravel().astype(np.int64)


class _Block:
    """Word occurrences of one language, numbered by first appearance; 0 ends a piece."""

    def __init__(self):
        self.codes = defaultdict(count().__next__, {})
        self.codes[END]
        self.parts: list[np.ndarray] = []

    def add(self, words: list[bytes]) -> None:
        self.parts.append(np.fromiter(map(self.codes.__getitem__, words), np.int32, len(words)))

    def row(self) -> tuple[int, bytes, list[bytes], np.ndarray]:
        codes = np.concatenate(self.parts)
        return len(codes), _pack(codes), list(self.codes), np.bincount(codes, minlength=len(self.codes))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of word occurrences from (lang, text)."""
    numbers = count(TaskContext.get().partitionId() << 32)
    blocks, size = defaultdict(_Block), 0

    def closed():
        for lang, block in blocks.items():
            n, codes, words, counts = block.row()
            yield pa.RecordBatch.from_arrays(
                [pa.array([next(numbers)], pa.int64()), pa.array([lang]), pa.array([n], pa.int64()), pa.array([codes]),
                 pa.array([words], pa.list_(pa.string())), pa.array([counts], pa.list_(pa.int64()))],
                ["block", "lang", "length", "codes", "words", "counts"])

    for batch in batches:
        for lang, text in zip(*(batch.column(i) for i in range(2))):
            words = _words(text.as_py() or "")
            blocks[lang.as_py()].add(words)
            size += len(words)
            if size >= BLOCK_WORDS:
                yield from closed()
                blocks, size = defaultdict(_Block), 0
    yield from closed()


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the frequent words' numbers in place of a block's own codes; 0 is any other word or an end."""
    for batch in batches:
        for row in range(batch.num_rows):
            block, length, codes, frequent = (column[row] for column in batch.columns)
            own, numbers = (frequent.values.field(i).to_numpy() for i in range(2))
            codes = _unpack(codes.as_py(), length.as_py())
            table = np.zeros(max(codes.max(), own.max()) + 1, np.int64)
            table[own] = numbers
            yield pa.RecordBatch.from_arrays([pa.array([block.as_py()], pa.int64()), pa.array([length.as_py()], pa.int64()),
                                              pa.array([_pack(table[codes])])], ["block", "length", "words"])


def _pairs_at(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions, ascending, where two frequent words are adjacent, and the pairs found there."""
    at = np.flatnonzero(words)
    at = at[:-1][np.diff(at) == 1]
    return at, words[at] << 32 | words[at + 1]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pairs of adjacent words in each block."""
    for batch in batches:
        for block, length, words in zip(*(column.to_pylist() for column in batch.columns)):
            pairs, n = np.unique(_pairs_at(_unpack(words, length))[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs), pa.array(n)], ["block", "pair", "n"])


def _triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the frequent pairs that begin at adjacent positions: three words in a row."""
    for batch in batches:
        for row in range(batch.num_rows):
            length, words, frequent = (column[row] for column in batch.columns)
            at, pairs = _pairs_at(_unpack(words.as_py(), length.as_py()))
            kept = np.isin(pairs, frequent.values.to_numpy())
            at, pairs = at[kept], pairs[kept]
            joined = np.flatnonzero(np.diff(at) == 1)
            triples, n = np.unique(np.stack([pairs[joined], pairs[joined + 1]]), axis=1, return_counts=True) if len(joined) else (
                np.empty((2, 0), np.int64), np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(triples[0]), pa.array(triples[1]), pa.array(n)], ["head", "tail", "n"])


def _strength(whole: str, left: str, right: str) -> Column:
    """How much oftener a phrase occurs than its parts suggest, in millionths, rounded down."""
    exact = [f"cast({c} as decimal(19, 0))" for c in (whole, left, right)]
    return F.expr("cast(1000000 as decimal(7, 0)) * {0} * {0} div ({1} * {2})".format(*exact))


def collocations(docs: DataFrame, min_count: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, by how firmly their words belong together.

    Texts (``text``, ``lang``) are cut into pieces at punctuation and line ends and into
    words at blanks and tabs; phrases lie within a piece.  A phrase found at least
    ``min_count`` times scores ``n * n / (n_left * n_right)`` in millionths, for the
    cut into two parts that gives the least.  A pair goes if a frequent phrase of
    three words holds it and occurs in at least ``covered`` percent of its places.

    Returns ``lang, rank, phrase, n, n_left, n_right, n_words, score``; ``n_words``
    counts all words of the language.  Texts without a language count as ``und``;
    null and empty texts hold no words; repeated rows count each time; equal
    scores rank by ``n``, then by phrase.  An empty table gives an empty result.

    Only counts and frequent phrases are shuffled by phrase, one row per block at
    most, so a very common phrase is no hot key.  The blocks move twice, to meet
    their own frequent words and pairs.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    blocks = staged(texts.mapInArrow(_blocks, "block long, lang string, length long, codes binary, words array<string>, counts array<long>"),
                    "word-occurrences")
    found = (blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "w"))
             .where("code > 0").select("block", "lang", "code", F.col("w.words").alias("word"), F.col("w.counts").alias("n")))
    words = found.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    group = F.pmod(F.xxhash64("lang", "word"), F.lit(NUMBER_GROUPS))
    rank = F.row_number().over(Window.partitionBy("group").orderBy("lang", "word")).cast("long")
    words = staged(words.withColumn("group", group).select("lang", "word", "n", (rank * NUMBER_GROUPS + F.col("group")).alias("id")), "frequent-words")

    own = (found.join(words.select("lang", "word", "id"), ["lang", "word"])
           .groupBy("block").agg(F.collect_list(F.struct(F.col("code").cast("long"), "id")).alias("frequent")))
    numbered = staged(blocks.select("block", "length", "codes").join(own, "block")
                      .mapInArrow(_numbered, "block long, length long, words binary"), "frequent-occurrences")

    total = F.sum("n").over(Window.partitionBy("pair"))
    pairs = staged(numbered.mapInArrow(_pairs, "block long, pair long, n long").select("block", "pair", total.alias("n"))
                   .where(F.col("n") >= min_count), "frequent-pairs")
    own = pairs.groupBy("block").agg(F.collect_list("pair").alias("frequent"))
    triples = staged(numbered.join(own, "block").select("length", "words", "frequent").mapInArrow(_triples, "head long, tail long, n long")
                     .groupBy("head", "tail").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "frequent-triples")
    return _ranked(blocks, words, pairs.select("pair", "n").distinct(), triples, covered, top)


def _ranked(blocks: DataFrame, words: DataFrame, pairs: DataFrame, triples: DataFrame, covered: int, top: int) -> DataFrame:
    def part(table: DataFrame, key: str, name: str) -> DataFrame:
        return table.select(F.col(key).alias(name), *[F.col(c).alias(f"{c}_{name}") for c in table.columns if c != key])

    first, second = (F.shiftright("pair", 32).alias("first"), F.col("pair").bitwiseAND(0x7FFFFFFF).alias("second"))
    pairs = staged(pairs.select("pair", "n", first, second).join(part(words, "id", "first"), "first")
                   .join(part(words.drop("lang"), "id", "second"), "second")
                   .select("pair", "n", F.col("lang_first").alias("lang"), "word_first", "word_second", "n_first", "n_second"), "pairs")
    longest = (triples.select(F.explode(F.array("head", "tail")).alias("pair"), "n")
               .groupBy("pair").agg(F.max("n").alias("n_longer")))
    two = (pairs.join(longest, "pair", "left").where(f"n_longer is null or 100 * n_longer < {covered} * n")
           .select("lang", F.concat_ws(" ", "word_first", "word_second").alias("phrase"), "n",
                   F.struct(_strength("n", "n_first", "n_second").alias("score"), F.lit(1).alias("cut"),
                            F.col("n_first").alias("n_left"), F.col("n_second").alias("n_right")).alias("best")))
    three = (triples.join(part(pairs, "pair", "head"), "head")
             .join(part(pairs.select("pair", "n", "word_second", "n_second"), "pair", "tail"), "tail"))
    cuts = [F.struct(_strength("n", left, right).alias("score"), F.lit(cut).alias("cut"), F.col(left).alias("n_left"), F.col(right).alias("n_right"))
            for cut, left, right in ((1, "n_first_head", "n_tail"), (2, "n_head", "n_second_tail"))]
    three = three.select(F.col("lang_head").alias("lang"), F.concat_ws(" ", "word_first_head", "word_second_head", "word_second_tail").alias("phrase"),
                         "n", F.least(*cuts).alias("best"))
    # Ends of pieces, number 0 in every block, are no words.
    sizes = blocks.groupBy("lang").agg(F.sum(F.col("length") - F.get("counts", F.lit(0))).alias("n_words"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    best = (two.unionAll(three).select("lang", "phrase", "n", "best.n_left", "best.n_right", "best.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "n", "n_left", "n_right", "n_words", "score")
