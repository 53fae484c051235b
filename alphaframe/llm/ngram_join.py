"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

A document is the set of its n-gram hashes in one global order: n-grams that many documents share come
last, by frequency class, and the hash decides within a class. Two similar sets must then share one of
their first few n-grams, and those are rare ones.

Equal sets count as one class. A class goes on only if it shares a due part of its first n-grams with others, which
few do by chance. Classes of similar size that share a first n-gram then form a group, named after the smallest of
them, and each group is searched with prefix trees of ordered sets: a walk shares the overlap with
common beginnings, leaves a subtree when the n-grams that remain can't reach the similarity, and passes by sets
that are known to be connected already. The sets of a large group are dealt into blocks. All blocks are searched
for the sets of the first one; what that leaves apart from the rest is then searched for in the other blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .components import connected_components
from .storage import stored

#: An n-gram that a batch of documents shows in at least this share of them is common there. One in that
#: share of all documents has a place in the global order, of which there are at most the mean set size
#: divided by the share.
COMMON = 0.001
HASH_BITS = 58
BLOCK = 256
WORDS_KEPT = 250_000
#: Beginnings of sets are longer by so many hundredths of the set than it takes to share one n-gram with every similar
#: set, so that about as many must be shared.
EXTRA = 5
#: Rows of an n-gram that is common are spread over so many keys.
SALTS = 64
#: So many rows that name a text and its block are sent to every task; a longer list is joined by a shuffle of the texts.
SHORT_LIST = 200_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


_hashes = _WordHashes()


def ngram_hashes(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct n-word sequences; of a shorter text, the hash of all its words.

    Words are what stands between spaces, tabs and line breaks, with A to Z in lower case.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.int64)
    code = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    n = min(n, len(words))
    value = np.full(len(words) - n + 1, len(words) if n == len(words) else n, np.uint64)
    for i in range(n):
        value = (value ^ code[i:len(code) - n + 1 + i]) * MIX
        value ^= value >> np.uint64(31)
    return np.unique((value >> np.uint64(64 - HASH_BITS)).astype(np.int64))


def common_ngrams(texts: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams in at least ``COMMON`` of all texts, sorted, each with its place in the order.

    Counts leave out batches where an n-gram is rare, which can lower its place but not its meaning.
    """
    def counts(batches):
        for batch in batches:
            sets = [ngram_hashes(x.as_py(), n) for x in batch["text"]]
            found, count = np.unique(np.concatenate(sets or [np.zeros(0, np.int64)]), return_counts=True)
            often = count >= max(2, COMMON * len(sets))
            yield pa.RecordBatch.from_pydict({"ngram": found[often], "docs": count[often].astype(np.int64)})

    least = max(2, COMMON * texts.count())
    rows = (texts.select("text").mapInArrow(counts, "ngram long, docs long").groupBy("ngram")
            .agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).orderBy("ngram").toPandas())
    return rows["ngram"].to_numpy(np.int64), 1 + np.log2(rows["docs"].to_numpy(np.int64) / least).astype(np.int64)


def ordered_set(text: str | None, n: int, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The text's n-grams as numbers whose size is their place in the global order."""
    ngrams, (known, place) = ngram_hashes(text, n), common
    if len(known):
        at = np.minimum(np.searchsorted(known, ngrams), len(known) - 1)
        ngrams = np.sort(ngrams | np.where(known[at] == ngrams, np.minimum(place[at], 31), 0) << HASH_BITS)
    return ngrams


def _describe(texts: pa.Array, n: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    """Of each text: set size, 128-bit name of the set, and the first n-grams (see ``_due``)."""
    rows = []
    for text in texts:
        ngrams = ordered_set(text.as_py(), n, common)
        size = len(ngrams)
        first = ngrams[:size - -(-percent * size // 100) + max(1, size * EXTRA // 100)] if size else ngrams
        rows.append({"size": size, "name": hashlib.blake2b(ngrams.tobytes(), digest_size=16).digest(), "first": first})
    return pa.array(rows, pa.struct({"size": pa.int64(), "name": pa.binary(), "first": pa.list_(pa.int64())}))


class PrefixTree:
    """Ordered sets that share their beginnings. A node is (n-grams on the way to it, where its sets start in
    ``ids``, where those that go on start, where its sets end, smallest and largest size, children)."""

    def __init__(self, sets: list[tuple[int, np.ndarray]]):
        sets = sorted(sets, key=lambda x: x[1].astype(">i8").tobytes())
        self.ids = np.array([i for i, _ in sets], np.int64)
        self.root = self._node([x for _, x in sets], 0, len(sets), 0)

    def _node(self, sets: list[np.ndarray], start: int, stop: int, depth: int) -> tuple:
        low, high = sets[start], sets[stop - 1]  # in order, so what these two share is shared by all
        same = min(len(low), len(high))
        differ = np.flatnonzero(low[depth:same] != high[depth:same])
        end = depth + int(differ[0]) if len(differ) else same
        sizes, children, longer = [len(x) for x in sets[start:stop]], [], start
        while longer < stop and len(sets[longer]) == end:
            longer += 1
        i = longer
        while i < stop:
            j = i
            while j < stop and sets[j][end] == sets[i][end]:
                j += 1
            children.append(self._node(sets, i, j, end))
            i = j
        return low[depth:end], start, longer, stop, min(sizes), max(sizes), children

    def linked(self, probe: np.ndarray, percent: int, settled: Callable[[np.ndarray], bool] = lambda ids: False) -> Iterator[int]:
        """Sets whose Jaccard similarity to ``probe`` is at least ``percent`` hundredths.

        A subtree is left out where ``settled`` says so of the ids of all its sets.
        """
        waiting = [(self.root, 0, 0)]
        while waiting:
            (way, start, longer, stop, least, most, children), depth, shared = waiting.pop()
            if settled(self.ids[start:stop]):
                continue
            at = np.searchsorted(probe, way)
            shared += int((probe[np.minimum(at, len(probe) - 1)] == way).sum())
            depth += len(way)
            rest = len(probe) - (int(np.searchsorted(probe, way[-1], "right")) if len(way) else 0)
            # With r more n-grams in common at best, the union has size + len(probe) - shared - r.
            can = shared + min(rest, most - depth)
            if (100 + percent) * can < percent * (max(least, can) + len(probe)):
                continue
            if (100 + percent) * shared >= percent * (depth + len(probe)):
                yield from self.ids[start:longer].tolist()
            waiting += [(child, depth, shared) for child in children]


def _block_links(rows: pa.Table, n: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """Links between the ``root`` of a block's members and probes, as few as connect what is similar."""
    sets = [ordered_set(x.as_py(), n, common) for x in rows["text"]]
    names, part = np.unique(np.array(rows["root"]), return_inverse=True)
    root, done = part.copy(), np.zeros(len(sets), bool)
    members, probes = (np.flatnonzero(np.array(rows[c]) & np.array([len(x) > 0 for x in sets])) for c in ("member", "probe"))
    if len(members):
        tree = PrefixTree([(i, sets[i]) for i in members])
        for i in probes:
            for j in tree.linked(sets[i], percent, lambda ids: bool((done[ids] | (root[ids] == root[i])).all())):
                root[root == max(root[i], root[j])] = min(root[i], root[j])
            done[i] = True
    moved = root != part
    return pa.table({"a": names[root[moved]], "b": names[part[moved]]})


def ngram_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of each row: its set size and its group of near-duplicates.

    Documents link when their sets of n-word sequences have a Jaccard similarity of at least ``percent``
    hundredths; ``component_id`` is the smallest doc_id reached over links. Null and empty texts, texts
    without words and rows without a doc_id link with nothing. doc_id names a text: where rows repeat one
    with different texts, each text may bring its links.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    common = docs.sparkSession.sparkContext.broadcast(common_ngrams(texts, n))
    describe = F.arrow_udf(lambda column: _describe(column, n, percent, common.value),
                           "struct<size: long, name: binary, first: array<long>>")
    rows = stored(texts.select("doc_id", describe("text").alias("set")).select("doc_id", "set.*"), "ngram_sets")
    classes = rows.where("size > 0 and doc_id is not null").groupBy("name").agg(
        F.min("doc_id").alias("node"), F.first("size").alias("size"), F.first("first").alias("first"))
    sharing = stored(_sharing(classes, percent), "ngram_beginnings")
    groups = stored(_in_blocks(_groups(sharing, percent)), "ngram_groups")

    def search(blocks: DataFrame) -> DataFrame:
        blocks = stored(blocks, "ngram_blocks")
        blocks = F.broadcast(blocks) if blocks.count() <= SHORT_LIST else blocks
        found = (texts.join(blocks, F.col("doc_id") == F.col("node")).groupBy("centre", "block", "probes")
                 .applyInArrow(lambda rows: _block_links(rows, n, percent, common.value), "a long, b long"))
        return stored(found.distinct(), "ngram_links")

    links = search(_first_block_and_others(groups))
    parts = connected_components(links)
    large = groups.where("blocks > 1")
    if not large.isEmpty():
        more = search(_apart_and_others(large, parts))
        parts = parts if more.isEmpty() else connected_components(links.union(more))
    names = rows.where("size > 0 and doc_id is not null").groupBy("name").agg(F.min("doc_id").alias("node"))
    names = names.join(parts, "node", "left").select("name", F.coalesce("component", "node").alias("component"))
    return rows.join(names, "name", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def _due(size: Column, percent: int) -> Column:
    """How many of its first n-grams a set has in common with those of any similar set, at least.

    Of the n-grams that two similar sets share, each beginning leaves out only as many as come after it, and the
    smaller set has at least ``percent`` hundredths of the larger one's size.
    """
    return F.greatest(F.lit(1), F.floor(F.floor(size * percent / 100) * EXTRA / 100))


def _sharing(classes: DataFrame, percent: int) -> DataFrame:
    """``(node, size, ngrams)`` of the sets that share enough of their first n-grams with others.

    Counting an n-gram's sets and finding them again take one shuffle. A common n-gram counts as shared.
    """
    common = F.col("ngram") >= 1 << HASH_BITS
    first = classes.select("node", "size", F.explode("first").alias("ngram")).withColumn(
        "salt", F.when(common, F.pmod(F.xxhash64("node"), F.lit(SALTS))).otherwise(0)).repartition("ngram", "salt")
    ends = [end(F.struct("node", "size")).alias(name) for end, name in ((F.min, "low"), (F.max, "high"))]
    shared = first.groupBy("ngram", "salt").agg(*ends).where((F.col("low") < F.col("high")) | common)
    return (first.join(shared.select("ngram", "salt"), ["ngram", "salt"])
            .groupBy("node").agg(F.first("size").alias("size"), F.collect_list("ngram").alias("ngrams"))
            .where(F.size("ngrams") >= _due(F.col("size"), percent)))


def _groups(sharing: DataFrame, percent: int) -> DataFrame:
    """``(centre, node)``: sets that share due many of their first n-grams and may be similar by size have a centre in
    common.

    On the logarithmic scale of sizes, similar sets are at most one step apart, so they share one of two bands. A long
    set meets many centres by a single n-gram. It leaves those that it shares fewest n-grams with, as long as they make
    less than half of the due ones: of what two similar sets share, one n-gram at least then keeps its centre in both.
    """
    scale = F.floor(F.log("size") / math.log(100 / percent) + 1e-9).cast("int")
    spare = F.floor((_due(F.col("size"), percent) - 1) / 2)
    first = sharing.select("node", F.explode("ngrams").alias("ngram"), scale.alias("scale"), spare.alias("spare")).select(
        "ngram", "node", "spare", F.explode(F.array("scale", F.col("scale") + 1)).alias("band"))
    centres = first.groupBy("ngram", "band").agg(F.min("node").alias("centre"), F.max("node").alias("last"))
    met = (first.join(centres.where("centre < last"), ["ngram", "band"])
           .groupBy("node", "band", "centre").agg(F.count("*").alias("shared"), F.first("spare").alias("spare")))
    fewest = Window.partitionBy("node", "band").orderBy("shared", "centre")
    return (met.withColumn("upto", F.sum("shared").over(fewest)).where("upto > spare")
            .select("centre", "node").distinct())


def _dealt(count: Column) -> Column:
    return F.pmod(F.xxhash64("node"), count)


def _in_blocks(groups: DataFrame) -> DataFrame:
    """Adds the number of ``blocks`` of each group and each node's own one. A node alone is no group."""
    sizes = (groups.groupBy("centre").agg(F.count("*").alias("nodes")).where("nodes > 1")
             .select("centre", F.ceil(F.col("nodes") / BLOCK).alias("blocks")))
    return groups.join(sizes, "centre").withColumn("own", _dealt(F.col("blocks")))


def _first_block_and_others(groups: DataFrame) -> DataFrame:
    """Blocks in which the nodes of each block meet those of the group's first one."""
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    return groups.select(
        "centre", "node", F.col("node").alias("root"), (F.col("own") == 0).alias("member"), "own", F.lit(0).alias("probes"),
        F.explode(F.when(F.col("own") == 0, everywhere).otherwise(F.array("own"))).alias("block"),
    ).withColumn("probe", F.col("own") == F.col("block")).drop("own")


def _apart_and_others(groups: DataFrame, parts: DataFrame) -> DataFrame:
    """Blocks in which nodes outside their group's largest component meet all nodes but those of the first block."""
    known = groups.join(parts, "node", "left").withColumn("root", F.coalesce("component", "node")).drop("component")
    largest = (known.groupBy("centre", "root").agg(F.count("*").alias("n"))
               .groupBy("centre").agg(F.max_by("root", F.struct("n", "root")).alias("largest")))
    known = known.where("own > 0").join(largest, "centre")
    apart = known.where("root != largest")
    known = known.join(apart.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).alias("parts")), "centre")
    zero, columns = F.lit(0).cast("long"), ["centre", "node", "root"]
    members = known.select(*columns, F.lit(True).alias("member"), F.lit(False).alias("probe"), F.col("own").alias("block"),
                           F.explode(F.sequence(zero, F.col("parts") - 1)).alias("probes"))
    return members.union(known.where("root != largest").select(
        *columns, F.lit(False), F.lit(True), F.explode(F.sequence(zero + 1, F.col("blocks") - 1)), _dealt(F.col("parts"))))
