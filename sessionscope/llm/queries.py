"""The corpus operators applied to stored tables.

Each function takes a session and the folder of the tables (one
``<name>.parquet`` each), reads its whole table and returns one row per record.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import byte_bpe, chats, exact_copies, filter_audit, languages, mixture, near_texts, near_vectors, quality, ranked_search, secrets, toxicity
from . import personal_data as personal


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixture.words_taken(_documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of five-word shingles are at least 75% alike."""
    return near_texts.near_copies(_documents(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact_copies.exact_copies(_documents(spark, folder))


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(rank_file())
    tokens = _documents(spark, folder).select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, those in encoded layers among them."""
    found = _documents(spark, folder).select("doc_id", secrets.secret_spans(F.col("text")).alias("all"))
    found = found.withColumn("open", F.filter("all", lambda s: ~s["decoded"]))
    counts = [_count(F.col("open"), kind).alias(f"n_{kind}") for kind in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("open")).cast("binary"), 256).alias("base_sha256"), _joined(F.col("all")).alias("spans"))


def vector_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of at least 0.95 to others, and their components."""
    return near_vectors.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How unfit for training each document looks, and whether it is kept."""
    return quality.quality_scores(_documents(spark, folder))


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is; a quarter of all ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.toxicity_scores(_documents(spark, folder), labels, held_out)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that isn't the beginning of another, rendered for training."""
    return chats.chat_texts(spark.read.parquet(f"{folder}/conversations.parquet"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses and numbers in each document, and the words that would give them away."""
    documents = _documents(spark, folder)
    found = documents.select("doc_id").join(personal.personal_spans(documents), "doc_id", "left")
    found = found.withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    counts = [_count(F.col("spans"), kind).alias(f"n_{kind}") for kind in personal.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test questions."""
    return ranked_search.ranked_search(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a third of all ids is held out from learning."""
    documents = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = languages.languages(documents, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "accepted")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language, in every order."""
    return filter_audit.filter_audit(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
