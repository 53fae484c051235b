"""Token sequences in training order, as shards of fixed-size records.

Texts are encoded, joined with an end-of-text token between them and cut into sequences of equal length.
A keyed Feistel permutation gives each sequence its slot in the global order; values beyond the number of
sequences are permuted again until they fall inside it. Slot s lies in shard s // ``per_shard``, at byte
(s % ``per_shard``) * stride, so a reader goes through files front to back and can resume at any slot.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_bpe import Vocabulary, broadcast_vocabulary
from .encoding import transducer

ROUNDS = 6
MIX = np.uint64(0x9E3779B97F4A7C15)


def permute(index: np.ndarray, total: int, key: int) -> np.ndarray:
    """A permutation of 0 to total - 1 that depends on ``key`` alone."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        left, right = value[outside] >> half, value[outside] & mask
        for turn in range(ROUNDS):
            mixed = (right + np.uint64((key * ROUNDS + turn) % (1 << 63))) * MIX
            mixed = (mixed ^ mixed >> np.uint64(29)) * MIX
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        value[outside] = left << half | right
        outside = value >= total
    return value.astype(np.int64)


@dataclass(frozen=True)
class Layout:
    """What a reader must know: tokens in a sequence, bytes in a token, sequences in a shard and in all."""

    length: int
    token_bytes: int
    per_shard: int
    total: int

    @property
    def stride(self) -> int:
        """The first text's doc_id, the tokens, and a line feed that ends the record."""
        return 8 + self.length * self.token_bytes + 1


def sequences(docs: DataFrame, length: int, vocabulary_path: str | None = None) -> tuple[DataFrame, int]:
    """``(part, at, record)``: numbered sequences of each input partition, and the bytes that a token takes."""
    shared = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    vocabulary = Vocabulary(shared.value)
    kind = np.dtype("<u2" if max(vocabulary.token_bytes) < 1 << 16 else "<u4")
    end = np.array([max(vocabulary.special.values(), default=0)], kind)

    def cut(batches):
        part, at, rest, first, coder = TaskContext.get().partitionId(), 0, np.zeros(0, kind), 0, transducer(shared)
        for batch in batches:
            records = []
            encoded = coder.encode_all(text.as_py() or "" for text in batch["text"])
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoded):
                first = first if len(rest) else doc or 0
                ids = np.frombuffer(ids, np.int32)
                rest = np.concatenate([rest, ids.astype(kind), end])
                while len(rest) >= length:
                    records.append(np.int64(first).tobytes() + rest[:length].tobytes())
                    rest, first = rest[length:], doc or 0
            yield pa.RecordBatch.from_pydict({"part": np.full(len(records), part), "at": np.arange(at, at + len(records)),
                                              "record": pa.array(records, pa.binary())})
            at += len(records)
        if len(rest):
            rest = np.concatenate([rest, np.repeat(end, length - len(rest))])
            yield pa.RecordBatch.from_pydict({"part": [part], "at": [at], "record": [np.int64(first).tobytes() + rest.tobytes()]})

    return docs.select("doc_id", "text").mapInArrow(cut, "part long, at long, record binary"), kind.itemsize


def write_training_order(docs: DataFrame, folder: str, length: int = 1024, per_shard: int = 8192, key: int = 0,
                         vocabulary_path: str | None = None) -> Layout:
    """Writes the sequences of ``docs (doc_id, text)`` below ``folder`` in the order that ``key`` gives.

    ``folder`` must be new and shared by all executors. The numbered sequences are stored in it first: the
    permutation needs their number, and a task that is repeated must find the same ones. Null and empty
    texts are an end-of-text token. No documents give no shards.
    """
    spark = docs.sparkSession
    rows, token_bytes = sequences(docs, length, vocabulary_path)
    rows.write.option("compression", "zstd").parquet(f"{folder}/numbered")
    rows = spark.read.parquet(f"{folder}/numbered")
    sizes = sorted((row["part"], row["n"]) for row in rows.groupBy("part").agg(F.count("*").alias("n")).collect())
    starts = dict(zip([part for part, _ in sizes], np.cumsum([0, *(n for _, n in sizes)]).tolist()))
    layout = Layout(length, token_bytes, per_shard, sum(n for _, n in sizes))
    if not layout.total:
        return layout

    def slots(part: pa.Array, at: pa.Array) -> pa.Array:
        first = np.fromiter(map(starts.__getitem__, part.to_pylist()), np.int64, len(part))
        return pa.array(permute(first + at.to_numpy(), layout.total, key))

    shard = F.col("slot").cast("long") / per_shard
    (rows.select(F.arrow_udf(slots, "long")("part", "at").alias("slot"), F.col("record").cast("string").alias("value"))
     .withColumn("shard", shard.cast("int"))
     .repartitionById(-(-layout.total // per_shard), F.col("shard")).sortWithinPartitions("shard", "slot")
     .select("shard", "value").write.partitionBy("shard").text(f"{folder}/shards"))
    return layout


def read_training_order(spark: SparkSession, folder: str, layout: Layout, from_slot: int = 0) -> DataFrame:
    """``(slot, shard, offset, first_doc, tokens)`` of all sequences from ``from_slot`` on."""
    schema = "slot long, shard int, offset long, first_doc long, tokens array<int>"
    if not layout.total:
        return spark.createDataFrame([], schema)
    record = np.dtype([("doc", "<i8"), ("tokens", f"<u{layout.token_bytes}", layout.length), ("end", "u1")])

    def parse(batches):
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                rows = np.frombuffer(content.as_buffer(), record)
                slot = shard * layout.per_shard + np.arange(len(rows))
                rows, slot = rows[slot >= from_slot], slot[slot >= from_slot]
                tokens = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * layout.length, pa.int32()),
                                                  pa.array(rows["tokens"].astype(np.int32).ravel()))
                yield pa.RecordBatch.from_pydict({
                    "slot": slot, "shard": np.full(len(rows), shard, np.int32),
                    "offset": slot % layout.per_shard * layout.stride, "first_doc": rows["doc"], "tokens": tokens})

    files = spark.read.format("binaryFile").load(f"{folder}/shards")
    return files.where(F.col("shard") >= from_slot // layout.per_shard).select(
        F.col("shard").cast("int").alias("shard"), "content").mapInArrow(parse, schema)
