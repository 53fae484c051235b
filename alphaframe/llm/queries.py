"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` and returns one result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import read_table
from .benchmark_overlap import find_benchmark_items
from .centroid_clusters import cluster_vectors
from .embedding_dups import embedding_links
from .encoding import round_trip
from .language_crf import detect_language, fit_languages
from .license_scan import find_licenses
from .line_dedup import drop_shared_lines
from .ngram_join import ngram_components
from .token_counts import token_count
from .toxicity import learn_lexicon, toxicity
from .training_order import read_training_order, write_training_order
from .warc_archive import read_warc, write_warc

TOXIC_FROM = 0.7
TOKEN_LIMIT = 512


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of the id, that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       detect_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token shards in training order and lists the sequences as read back."""
    target = scratch_path(spark, "training_order")
    layout = write_training_order(read_table(spark, folder, "documents"), target)
    return read_training_order(spark, target, layout).select(
        "slot", "shard", "offset", F.col("first_doc").alias("doc_id"), F.xxhash64("tokens").alias("tokens_hash"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(read_table(spark, folder, "documents"))


def toxic_lexicon(spark: SparkSession, folder: str):
    """The lexicon learned from the labels of two thirds of the documents."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    texts = read_table(spark, folder, "documents").select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return learn_lexicon(texts.join(labels, "doc_id").select("text", "toxic", "text_hash"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    score = toxicity(F.col("text"), toxic_lexicon(spark, folder))
    return (read_table(spark, folder, "documents")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word sequences agree to 85 %."""
    return ngram_components(read_table(spark, folder, "documents"), n=4, percent=85)


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What line deduplication leaves of every document."""
    return drop_shared_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal vectors within each label."""
    return embedding_links(read_table(spark, folder, "embeddings"), threshold=0.93)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every document in bytes and tokens."""
    return read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text")).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = read_table(spark, folder, "documents").select("doc_id", round_trip(spark, F.col("text")).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("coded.text", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as WARC files and lists the records as read back."""
    target = scratch_path(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), target)
    return read_warc(spark, target, payloads=False).drop("payload")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with a digest of the cluster's final centroid."""
    return cluster_vectors(read_table(spark, folder, "embeddings")).withColumn(
        "centroid_sha256", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)).drop("centroid")
