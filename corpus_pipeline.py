"""Cleans a document corpus for language-model training, stage by stage, and encodes what is left.

Each stage is a function of ``(spark, docs, folder)``. Its result is stored as Parquet and read again, so
that a lost executor costs one stage at most, and the next stage works on what was kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaframe.llm.benchmark_overlap import find_benchmark_items
from alphaframe.llm.encoding import round_trip
from alphaframe.llm.line_dedup import drop_shared_lines
from alphaframe.llm.ngram_join import ngram_components
from alphaframe.llm.queries import TOXIC_FROM, toxic_lexicon
from alphaframe.llm.toxicity import toxicity
from alphaframe.session import scratch_path
from alphaframe.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the learned lexicon finds toxic."""
    return docs.where(toxicity(F.col("text"), toxic_lexicon(spark, folder)) < TOXIC_FROM)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves lines that several documents share in one of them; n_chars follows the text."""
    columns = docs.columns
    return (drop_shared_lines(docs)
            .withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")))
            .select(columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    copies = ngram_components(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that contain a benchmark item."""
    leaks = find_benchmark_items(docs, read_table(spark, folder, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    coded = docs.select("doc_id", "lang", "source", "text", round_trip(spark, F.col("text")).alias("coded"))
    return coded.select("doc_id", "lang", "source", F.col("coded.ids").alias("token_ids"),
                        F.size("coded.ids").alias("n_tokens"),
                        (F.col("coded.text") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs, target = read_table(spark, folder, "documents"), scratch_path(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
