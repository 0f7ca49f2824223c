"""From raw documents to the token ids of a training mix.

The stages run in the order of ``STAGES``. Each takes (spark, docs, base_dir), works on all
documents that the stage before kept, and returns a DataFrame; all but the last return the
columns of ``documents``. Every stage's result is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm import bpe, language, mixing, near_duplicates, secrets
from fleetwatch.llm.tables import read_table, written


def identified(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language; those without any letter go, null and empty ones too.

    The classifier learns from the documents' own language labels. Without a single label
    there is nothing to decide by, and every document stays.
    """
    net = language.train(docs)
    if net is None:
        return docs
    names = ("predicted language", "predicted language score")
    return (
        language.identify(docs, net, names=names).where(F.col(names[0]) != language.UNDETERMINED).select(*docs.columns)
    )


def deduplicated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one of smallest doc_id."""
    return near_duplicates.without_copies(docs)


def redacted(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with secrets masked in their text and ``n_chars`` counted again."""
    return secrets.redact(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents of the source mix, each as often as the mix takes it."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``doc_id``, ``token_ids`` (little-endian unsigned 32-bit) and ``n_tokens`` of every document."""
    return bpe.encode(docs).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", identified),
    ("near_duplicates", deduplicated),
    ("secrets", redacted),
    ("source_mix", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), f"pipeline-{name}")
    return docs
