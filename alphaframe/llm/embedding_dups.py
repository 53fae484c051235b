"""Near-duplicate embeddings, compared in tiles along their principal axes.

Vectors are scaled to length one and turned so that the leading coordinates carry most of the variance.
Tiles of vectors with the same label are multiplied a few coordinates at a time; the lengths of what is
left bound the rest of each product, and a tile, row or pair stops as soon as it can't reach the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components

TILE = 512
STEP = 16
TILES_TOGETHER = 16
LINKS = "node long, links long, root long"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _units(vectors: pa.Array) -> pa.Array:
    """Vectors in double precision at length one; the largest value goes first, so that no square overflows."""
    rows = [np.array(x.values, np.float64) for x in vectors]
    rows = [x / np.abs(x).max() for x in rows]
    return pa.array([x / np.linalg.norm(x) for x in rows], pa.list_(pa.float64()))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the axes by falling variance, from sums of products over all vectors."""
    def products(batches):
        for batch in batches:
            size = np.array(batch["size"])
            for n in np.unique(size):
                x = _matrix(batch["unit"].filter(pa.array(size == n)))
                yield pa.RecordBatch.from_pydict({"size": [int(n)], "products": [(x.T @ x).ravel().tolist()]})

    sums = (vectors.select("size", "unit").mapInArrow(products, "size long, products array<double>")
            .select("size", F.posexplode("products").alias("at", "value"))
            .groupBy("size", "at").agg(F.sum("value").alias("value"))
            .groupBy("size").agg(F.sort_array(F.collect_list(F.struct("at", "value")))["value"].alias("value")))
    return {row["size"]: np.linalg.eigh(np.reshape(row["value"], (row["size"], -1)))[1][:, ::-1]
            for row in sums.collect()}


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose product is at least ``threshold``; leading coordinates come first."""
    rest_a, rest_b = (np.sqrt(np.maximum(np.cumsum((x**2)[:, ::-1], 1)[:, ::-1], 0)) for x in (a, b))
    rows, columns = np.arange(len(a)), np.arange(len(b))
    total = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], STEP):
        total += a[rows, at:at + STEP] @ b[columns, at:at + STEP].T
        if at + STEP >= a.shape[1]:
            break
        open_ = total + np.outer(rest_a[rows, at + STEP], rest_b[columns, at + STEP]) >= threshold - 1e-9
        keep_a, keep_b = open_.any(1), open_.any(0)
        if open_.sum() < open_.size / 50:  # few pairs are left: finish them one by one
            i, j = np.nonzero(open_)
            value = total[i, j] + np.einsum("ij,ij->i", a[rows[i], at + STEP:], b[columns[j], at + STEP:])
            return rows[i[value >= threshold]], columns[j[value >= threshold]]
        rows, columns, total = rows[keep_a], columns[keep_b], total[np.ix_(keep_a, keep_b)]
    i, j = np.nonzero(total >= threshold)
    return rows[i], columns[j]


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest node that each of n nodes reaches over the edges."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def embedding_links(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``(vec_id, embedding, label)``.

    Vectors of equal label and length link when their cosine is at least ``threshold``. ``n_links`` counts
    the other vectors linked to one, ``component_id`` is the smallest vec_id reached over links, and ``kept``
    marks the vector that has it. Vectors that are null, zero or hold null or non-finite values, and those
    without a label or vec_id, link with nothing. Equal vectors are compared as one and counted as many.
    """
    top = F.array_max(F.transform("embedding", F.abs)).cast("double")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(
        usable & (top > 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False)).alias("usable"),
        F.struct(F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")).alias("same"))
    unique = materialize(rows.where("usable").groupBy("label", "same").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .select("label", "same", "node", "copies", F.size("embedding").alias("size"),
                F.arrow_udf(_units, "array<double>")("embedding").alias("unit")))
    axes = vectors.sparkSession.sparkContext.broadcast(principal_axes(unique))

    def turn(units: pa.Array) -> pa.Array:
        return pa.array([axes.value[len(x)].T @ np.array(x.values) for x in units], pa.list_(pa.float64()))

    tiles = unique.groupBy("label", "size").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tiles = (unique.join(tiles, ["label", "size"])
             .select("label", "size", F.pmod(F.xxhash64("node"), "tiles").alias("tile"),
                     F.struct("node", "copies", F.arrow_udf(turn, "array<double>")("unit").alias("turned")).alias("row"))
             .groupBy("label", "size", "tile").agg(F.collect_list("row").alias("rows"))
             .select("label", "size", "tile", F.col("rows.node").alias("node"), F.col("rows.copies").alias("copies"),
                     F.flatten("rows.turned").alias("turned")))
    tiles = materialize(tiles)
    group = (F.col("tile") / TILES_TOGETHER).cast("long")
    left = tiles.select("label", "size", group.alias("group"), *(F.col(c).alias(f"a_{c}") for c in ("tile", "node", "copies", "turned")))
    right = tiles.select("label", "size", F.explode(F.sequence(F.lit(0).cast("long"), group)).alias("group"),
                         *(F.col(c).alias(f"b_{c}") for c in ("tile", "node", "copies", "turned")))

    def compare(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                at = {c: batch[c][row] for c in batch.schema.names}
                same = at["a_tile"].as_py() == at["b_tile"].as_py()
                n = at["size"].as_py()
                ids = [np.array(at[f"{x}_node"].values) for x in "ab"]
                many = [np.array(at[f"{x}_copies"].values) for x in "ab"]
                i, j = close_pairs(*(np.array(at[f"{x}_turned"].values).reshape(-1, n) for x in "ab"), threshold)
                if same:
                    i, j = i[i < j], j[i < j]
                if not len(i):
                    continue
                j = j + (0 if same else len(ids[0]))
                node, copies = (ids[0], many[0]) if same else (np.concatenate(ids), np.concatenate(many))
                links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
                order = np.argsort(node)
                place = np.argsort(order)
                root = node[order][_roots(len(node), place[i], place[j])][place]
                some = links > 0
                yield pa.RecordBatch.from_pydict({"node": node[some], "links": links[some].astype(np.int64), "root": root[some]})

    links = materialize(left.join(right, ["label", "size", "group"]).where("a_tile <= b_tile").mapInArrow(compare, LINKS))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = (unique.select("label", "same", "node", "copies").join(counts, "node", "left").join(parts, "node", "left")
             .select("label", "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "node").alias("component")))
    return (rows.select("vec_id", "usable", F.when(F.col("usable"), F.col("label")).alias("label"), "same")
            .join(nodes, ["label", "same"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").cast("long").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
