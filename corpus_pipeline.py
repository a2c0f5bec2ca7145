"""Turn raw documents into token ids for training.

Toxic documents go, lines that many documents share stay in one of them, one
document of each group of near-duplicates is kept, sources are mixed to their
weights, and what is left is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.bpe import encode_and_decode
from rollcall.llm.line_runs import drop_shared_lines
from rollcall.llm.mixing import mixed_documents
from rollcall.llm.ngram_join import ngram_components
from rollcall.llm.queries import VOCABULARY
from rollcall.llm.staging import beside_texts, staged
from rollcall.llm.toxicity import learn, score_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below one half by a model learned from all labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = learn(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with each shared line left in one of them."""
    return drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    others = staged(ngram_components(docs).where("doc_id <> component_id").select("doc_id"), "ngram-others")
    return docs.join(beside_texts(others), "doc_id", "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have the weights 1, 2, 3, ..."""
    return mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode_and_decode(docs.select("doc_id", "lang", "source", "text"), file).drop("text").withColumn(
        "n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_shared_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
