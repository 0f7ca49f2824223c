"""The corpus operators applied to the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm import bpe, html_text, language, mixing, near_duplicates, near_vectors, personal_data, quality, secrets, sharding
from fleetwatch.llm.tables import read_table, written


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document: see ``sharding.shards``."""
    return sharding.shards(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes: see ``mixing.mix``."""
    docs = read_table(spark, base_dir, "documents")
    sizes = written(docs.select("doc_id", "source", mixing.word_count(docs["text"]).alias("size")), "mix-sizes")
    return mixing.mix(sizes).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to: see ``bpe``."""
    tokens = bpe.decode(bpe.encode(read_table(spark, base_dir, "documents"), tokenizer_path), tokenizer_path)
    return tokens.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside fold 2 of 4."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold(docs["doc_id"], 4) == 2
    net = language.train(docs.where(~held_out))
    return language.identify(docs.withColumn("held_out", held_out), net, ["doc_id", "held_out"])


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, learned from labels outside fold 1 of 3."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").select("doc_id", "quality")
    model = quality.train(docs.join(labels.where(fold(labels["doc_id"], 3) != 1), "doc_id"))
    return quality.score(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets in every document, with the weak parts that others complete: see ``secrets``."""
    found = secrets.scan(read_table(spark, base_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(F.encode(secrets.listed(F.col("base")), "UTF-8"), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """The personal data in every document, with the words that reveal it: see ``personal_data``."""
    found = personal_data.scan(read_table(spark, base_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(F.encode(secrets.listed(F.col("base")), "UTF-8"), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page: see ``html_text``."""
    return html_text.extract(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates of every document, by shingles of two words."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=2)


def vector_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates of every vector: see ``near_vectors``."""
    return near_vectors.near_vectors(read_table(spark, base_dir, "embeddings"))
