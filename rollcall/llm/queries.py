"""Ready-to-run corpus jobs: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.bpe import encode_and_decode
from rollcall.llm.coded_search import approximate_top_k
from rollcall.llm.collocations import collocations
from rollcall.llm.exact_search import exact_top_k
from rollcall.llm.language import identify_languages, learn_languages
from rollcall.llm.licenses import license_summary
from rollcall.llm.line_runs import drop_shared_lines
from rollcall.llm.mixing import mix_sources
from rollcall.llm.ngram_join import ngram_components
from rollcall.llm.personal_data import personal_data_summary
from rollcall.llm.token_counts import count_tokens
from rollcall.llm.toxicity import learn, score_toxicity

#: The vocabulary file that texts are encoded with, in the folder named by TOKENIZER_DIR.
VOCABULARY = "word_bpe_49k.json"
#: The piece model that tokens are counted with, in the same folder.
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return license_summary(_table(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of their decoded text."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_summary(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3, ... takes."""
    return mix_sources(_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def exact_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best integer inner products of every twentieth vector."""
    return exact_top_k(_table(spark, root, "embeddings"), F.col("id") % 20 == 0)


def approximate_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return approximate_top_k(_table(spark, root, "embeddings"), F.col("id") % 20 == 0)


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's line counts and the digest of what is left without shared lines."""
    return drop_shared_lines(_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return ngram_components(_table(spark, root, "documents"))


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    """Documents with a toxicity label, without the fifth that is held out."""
    labels = _table(spark, root, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return _table(spark, root, "documents").select("doc_id", "text").join(labels, "doc_id")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are for testing only."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels that are not held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return score_toxicity(docs, learn(_labelled(spark, root))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page, with letter statistics learned from the documents."""
    model = learn_languages(_table(spark, root, "documents").select("doc_id", "text", "lang"))
    return identify_languages(_table(spark, root, "pages"), *model)


def token_counts(spark: SparkSession, root: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than ``limit``."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)).select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 firmest phrases of each language."""
    return collocations(_table(spark, root, "documents")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), F.col("n_left").alias("l"),
        F.col("n_right").alias("r"), F.col("n_words").alias("n"), "score")
