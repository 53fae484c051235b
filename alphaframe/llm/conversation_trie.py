"""The prefixes that conversations share, as the nodes of a trie, and the tokens that a shared cache saves.

Equal conversations are collapsed into one weighted sequence first. A sequence that goes on in another is found
by an anti-join, and each distinct sequence then adds its weight to all of its prefixes at once, so the work
grows with the number of turns, whatever the number of copies. Prefixes are known by a running hash of their
turns; texts are read once and never travel.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .storage import stored

WORD = r"[^\x20\x09-\x0D]+"
KEY_BYTES = 16
PREFIXES = "array<struct<key: binary, words: bigint>>"


def gather_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` of the rows ``(conv_id, turn, role, text)``; turns hold role and text, ordered by turn.

    A null turn comes first, equal ones are ordered by role and text, and a null role or text is empty. Rows
    without a conv_id belong to no conversation.
    """
    said = F.struct("turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    return (conversations.where("conv_id is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(said)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda x: F.struct(x["role"], x["text"])).alias("turns")))


def _prefixes(digests: pa.Array, words: pa.Array) -> pa.Array:
    """For each conversation the running hash and the running number of words, from no turn to all turns."""
    rows = []
    for turns, counts in zip(digests.to_pylist(), words.to_pylist()):
        key, total = bytes(KEY_BYTES), 0
        rows.append([{"key": key, "words": total}])
        for turn, count in zip(turns, counts):
            key, total = hashlib.blake2b(key + turn, digest_size=KEY_BYTES).digest(), total + count
            rows[-1].append({"key": key, "words": total})
    return pa.array(rows, pa.list_(pa.struct([("key", pa.binary()), ("words", pa.int64())])))


def conversation_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie of ``conversations (conv_id, turns)``, where turns are structs of role and text, and where each ends.

    The first table has a row for each distinct sequence of first turns, from the root without turns on:
    ``(node, parent, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens)``. ``conv_id`` is
    the smallest conversation that starts with it, ``n_convs`` their number, ``n_leaves`` counts the sequences below
    (or at) it that go no further, and ``saved_tokens`` adds up, over all nodes below and the node itself, the words
    of its last text that all but the first of its conversations need not compute again. The second table is
    ``(node, conv_id)``, the node at which each conversation ends.

    Null turns are none, a null role or text is empty, rows without a conv_id are left out, and repeated rows count
    each. No conversations give no nodes.
    """
    ship_package(conversations.sparkSession)
    turns = F.coalesce("turns", F.array().cast("array<struct<role: string, text: string>>"))
    role, text = (lambda x, name=name: F.coalesce(x[name], F.lit("")) for name in ("role", "text"))
    digests = F.transform(turns, lambda x: F.unhex(F.sha2(
        F.concat(F.octet_length(role(x)).cast("string"), F.lit(":"), role(x), text(x)), 256)))
    words = F.transform(turns, lambda x: F.regexp_count(text(x), F.lit(WORD)).cast("long"))
    rows = stored(conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.arrow_udf(_prefixes, PREFIXES)(digests, words).alias("path"))
        .withColumn("end", F.element_at("path", -1)["key"]), "conversation_paths")

    sequences = stored(rows.groupBy("end").agg(
        F.min("conv_id").alias("first"), F.count("*").alias("weight"), F.any_value("path").alias("path")), "sequences")
    depth_of = F.transform("path", lambda x, i: F.struct(x["key"].alias("node"), i.alias("depth")))
    # A node belongs to the sequence of its smallest conversation, as do all nodes that follow it in that sequence.
    owners = stored(
        sequences.select("first", F.size("path").alias("n"), F.explode(depth_of).alias("at"))
        .groupBy("at.node").agg(F.min("first").alias("owner"), F.max(F.col("at.depth") < F.col("n") - 1).alias("goes_on")),
        "prefix_owners")
    owned = owners.groupBy(F.col("owner").alias("first")).agg(F.count("*").alias("owned"))
    leaves = sequences.join(owners.where("goes_on").select(F.col("node").alias("end")), "end", "left_anti")
    weighted = (sequences.join(owned, "first", "left")
                .join(leaves.select("end", F.lit(1).alias("leaf")), "end", "left"))

    total = F.element_at("path", -1)["words"]
    own_from = F.size("path") - F.coalesce("owned", F.lit(0)).cast("int")

    def before(depth):
        return F.coalesce(F.get("path", depth - 1)["words"], F.lit(0))

    steps = F.transform("path", lambda x, i: F.struct(
        x["key"].alias("node"), F.get("path", i - 1)["key"].alias("parent"), i.alias("depth"),
        (F.col("weight") * (total - before(i)) - (total - before(F.greatest(i, own_from)))).alias("saved")))
    nodes = (weighted.select("first", "weight", "leaf", F.explode(steps).alias("at")).groupBy("at.node").agg(
        F.any_value("at.parent").alias("parent"), F.min("first").alias("conv_id"),
        F.any_value("at.depth").cast("long").alias("depth"), F.sum("weight").alias("n_convs"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.sum("at.saved").alias("saved_tokens")))
    nodes = stored(nodes, "trie_nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = owners.select(F.col("node").alias("parent"), F.col("owner").alias("parent_conv_id"))
    trie = nodes.join(parents, "parent", "left").join(children, "node", "left").select(
        "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens")
    return trie, rows.select(F.col("end").alias("node"), "conv_id")


def end_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: SHA-256 of the comma-joined conv_ids that end at each node, in ascending order.

    The sorted ids run through one hash each, so the conversations of a node are never held together.
    """
    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for at, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
                if at == node:
                    state.update(b",%d" % conv_id)
                else:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = at, hashlib.sha256(b"%d" % conv_id)
            yield as_batch(done)
        if state:
            yield as_batch([(node, state.hexdigest())])

    def as_batch(done):
        return pa.RecordBatch.from_arrays([pa.array([row[0] for row in done], pa.binary()),
                                           pa.array([row[1] for row in done], pa.string())], ["node", "ends_sha256"])

    return (ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(digest, "node binary, ends_sha256 string"))
