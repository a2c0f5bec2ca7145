"""Score texts with a weighted lexicon.

The lexicon holds beginnings of words.  Texts are folded first, so that look-alike
letters and digits read as the letters they stand for, and one Aho-Corasick
automaton finds all entries.  Weights and the effect of a text's length are
learned from labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.rowwise import with_text_columns

#: Insults that count without any labels.
INSULTS = ("bastard", "bitch", "clown", "disgusting", "dumbass", "idiot", "imbecile", "loser", "moron",
           "pathetic", "scum", "stupid", "trash", "worthless")
#: Phrases in which an entry means no harm, also in the plural.
EXCEPTIONS = ("bastard file", "bastard sword", "circus clown", "class clown", "clown fish", "clown loach", "clown nose",
              "clownfish", "idiot light", "losers bracket", "net loser", "pathetic fallacy", "pond scum", "rodeo clown", "soap scum",
              "trash bag", "trash bin", "trash can", "trash collection", "trash collector", "trash compactor", "trash heap",
              "trash pickup", "trash truck", "winners and loser", "worthless check")
#: Letters and digits -> the Latin letters that they are used for.
LOOKALIKES = str.maketrans("аеорсухкмтніјѕοαενικτυρ013457$@", "aeopcyxkmthijsoaeviktupoieastsa")
SEPARATORS = {c: " " for c in range(128) if not chr(c).isalpha() and chr(c) not in "013457$@"}
FOLD = SEPARATORS | LOOKALIKES
STEM_LENGTHS = range(4, 11)
SEED_WEIGHT = 4.0


class Model(NamedTuple):
    """Entry -> weight, and the logistic curve over (1, log hits, log words)."""
    lexicon: dict[str, float]
    curve: tuple[float, float, float]


def fold(text: str) -> str:
    """Lower-case letters with look-alikes replaced, other ASCII characters as blanks."""
    return f" {text.lower().translate(FOLD)} "


def _hits(lexicon: dict[str, float]):
    """A function from texts to (summed weight, number of words)."""
    found = ahocorasick.Automaton()
    for stem, weight in lexicon.items():
        found.add_word(f" {stem}", (len(stem), weight))
    for phrase in EXCEPTIONS:
        for ending in ("", "s"):
            found.add_word(f" {phrase}{ending} ", (len(phrase + ending) + 2, None))
    found.make_automaton()

    def measure(texts: list[str]) -> tuple[list[float], list[int]]:
        sums, words = [], []
        for text in map(fold, texts):
            weights: dict[int, float] = {}
            for last, (width, weight) in found.iter(text):
                if weight is None:
                    # The phrase ends after every entry in it, so these have all been found.
                    for start in range(last - width + 1, last):
                        weights.pop(start, None)
                else:
                    start = last - width
                    weights[start] = max(weight, weights.get(start, weight))
            sums.append(float(sum(weights.values())))
            words.append(len(text.split()))
        return sums, words
    return measure


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts hold each word beginning."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[toxic].update({w[:n] for w in {*fold(text or "").split()} for n in STEM_LENGTHS if len(w) >= n})
        for toxic, found in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array([toxic] * len(found), pa.int32()), pa.array(found.values(), pa.int64())],
                ["stem", "toxic", "n"])


def learn(labelled: DataFrame, most_rows: int = 10_000) -> Model:
    """Learn a model from (doc_id, text, toxic) rows; ``toxic`` is 0 or 1.

    At most about ``most_rows`` rows, chosen by a hash of their id, are used.  An
    entry needs more evidence than chance gives any of the many beginnings
    tried.  Without toxic or without other rows the built-in insults and a fixed
    curve are used.
    """
    labelled = labelled.where("text is not null and toxic in (0, 1)")
    n = labelled.count()
    share = min(1.0, most_rows / max(n, 1))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text", F.col("toxic").cast("int"))
    of_class = dict(sample.groupBy("toxic").count().collect())
    lexicon, toxic, other = dict.fromkeys(INSULTS, SEED_WEIGHT), of_class.get(1, 0), of_class.get(0, 0)
    if not toxic or not other:
        return Model(lexicon, (-4.0, 4.0, -0.5))
    t, o, base = F.col("toxic_docs"), F.col("other_docs"), toxic / (toxic + other)
    rate = t / (t + o)
    gain = t * F.log(rate / base) + F.when(o > 0, o * F.log((1 - rate) / (1 - base))).otherwise(0.0)
    stems = (sample.mapInArrow(_stem_counts, "stem string, toxic int, n long").groupBy("stem")
             .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic_docs"),
                  F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("other_docs"))
             .where((rate > 0.5) & (gain > 12))
             .select("stem", F.log((t + 0.5) / (toxic + 1)) - F.log((o + 0.5) / (other + 1))).collect())
    for stem, weight in sorted(stems, key=lambda s: (len(s[0]), s[0])):
        if all(lexicon.get(stem[:k], -9.0) < weight - 0.7 for k in range(4, len(stem))):
            lexicon[stem] = weight
    measured = with_text_columns(sample, "text", {"hits": "double", "words": "bigint"}, lambda: _hits(lexicon)).select("hits", "words", "toxic").toPandas()
    return Model(lexicon, _fit(measured["hits"].to_numpy(), measured["words"].to_numpy(), measured["toxic"].to_numpy()))


def _features(hits: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(hits)), np.log1p(hits), np.log1p(words) * (hits > 0)], axis=1)


def _fit(hits: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a small penalty on the weights."""
    x, w = _features(hits, words), np.zeros(3)
    penalty = np.diag([1e-3, 0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (toxic - p) - penalty @ w)
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row of ``docs``.

    The score rises with the summed weight of the entries found and falls with
    the text's length.  A null or empty text gets the score of a text without
    any entry.  Rows are handled one by one, so repeated rows get equal scores
    and an empty table an empty result; a column named ``toxicity`` is replaced.
    """
    def start():
        measure = _hits(model.lexicon)

        def run(texts: list[str]) -> tuple[np.ndarray]:
            hits, words = map(np.array, measure(texts))
            return (1 / (1 + np.exp(-np.clip(_features(hits, words) @ np.array(model.curve), -30, 30))),)
        return run

    return with_text_columns(docs, text, {"toxicity": "double"}, start)
