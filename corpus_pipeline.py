"""From raw documents to token ids for training.

Texts that look unfit go, then exact and near copies; the rest is mixed to
source weights and encoded.  Every stage reads what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscope.llm import byte_bpe, exact_copies, mixture, near_texts, quality
from sessionscope.llm.queries import rank_file
from sessionscope.llm.staging import staged


def keep_fit(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality scorer finds unfit."""
    return quality.fit_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_texts.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source to its target weight; small ones come in several passes."""
    return mixture.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document of the mix, and whether they decode to its text."""
    ranks = byte_bpe.read_ranks(rank_file())
    tokens = docs.select("doc_id", "source", "text", byte_bpe.encode(F.col("text"), ranks).alias("token_ids"))
    same = byte_bpe.decode(F.col("token_ids"), ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.select("doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids", same.alias("decodes"))


STAGES = [
    ("quality", keep_fit),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
