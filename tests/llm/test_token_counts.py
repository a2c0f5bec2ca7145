"""Token counts against the library, which encodes whole texts."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from rollcall.llm.token_counts import TokenCounter, count_tokens
from tests.llm.rows import SCHEMA, corpus, documents


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts() -> list[str]:
    rng = random.Random(8)
    letters = ["the ", "ing", "a", "b", " ", "   ", "\n", "é", "漢字", "😀", "▁", "<s>", "</s>", "<unk>", "<0x41>", "\x00", "0", "==", "ﬁ", "é"]
    mixed = ["".join(rng.choices(letters, k=rng.randint(1, 900))) for _ in range(150)]
    return [*mixed, "", " ", "a" * 5000, " " * 5001, "ab" * 3000, "=" * 4003, "😀" * 1500, "漢" * 2000, "aaaaab" * 900]


@pytest.mark.parametrize(("chunk", "overlap"), [(40, 1), (97, 2), (1000, 16)])
def test_chunks_give_the_count_of_the_whole(model_file, chunk, overlap):
    library = SentencePieceProcessor(model_file=model_file)
    with open(model_file, "rb") as f:
        counter = TokenCounter(f.read(), chunk, overlap)
    for text in _texts():
        assert counter.count([text]) == [len(library.encode(text))], text[:80]


def test_an_overlap_without_a_common_token_is_widened(model_file):
    with open(model_file, "rb") as f:
        counter = TokenCounter(f.read(), 30, 1)
    counter.count(_texts())
    assert counter.widened > 0


def test_every_document(spark, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    rows = [*corpus(), (90, "word " * 400_000, "a"), (1, "again", "a"), (None, "x", None)]
    got = count_tokens(documents(spark, rows), model_file).collect()
    assert sorted((r.n_tokens, r.text or "") for r in got) == sorted((len(library.encode(t or "")), t or "") for _, t, _ in rows)
    assert count_tokens(spark.createDataFrame([], SCHEMA), model_file).collect() == []
