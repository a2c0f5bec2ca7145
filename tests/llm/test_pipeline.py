"""The whole corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

import corpus_pipeline
from rollcall.llm.queries import VOCABULARY
from tests.llm.rows import LONG, words

#: Made-up abuse; the last word is one that the built-in lexicon knows.
ABUSE = "you worthless idiot and pathetic moron"


def test_raw_documents_become_token_ids(spark, scratch):
    clean = [" ".join(words(i, 80)) for i in range(30)]
    docs = [(i, f"{text}\n{LONG}" if i < 8 else text, "en", "ab"[i % 2]) for i, text in enumerate(clean)]
    docs += [(100, clean[20] + " end", "en", "a"), (101, ABUSE, "en", "a"), (102, None, "en", None), (103, "", None, "b")]
    spark.createDataFrame([(*d, len(d[1] or "")) for d in docs], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))

    seen, stages = {}, corpus_pipeline.STAGES
    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    for name, stage in stages[:-1]:
        after = stage(spark, docs, scratch)
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), after.schema)
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    assert seen["toxicity"].keys() == {*range(30), 100, 102, 103}
    assert [i for i, text in seen["line dedup"].items() if LONG in (text or "")] == [7]
    assert seen["near duplicates"].keys() == {*range(30), 102, 103}
    assert seen["source mix"].keys() <= seen["near duplicates"].keys()

    rows = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in rows} == seen["source mix"].keys()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    for r in rows:
        ids = library.encode(seen["source mix"][r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids) and r.decoded == library.decode(ids, skip_special_tokens=False)
