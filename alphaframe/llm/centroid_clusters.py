"""Clusters of integer vectors around moving centroids, with most distances ruled out by fixed pivots.

The distance of every vector to a few pivots is stored once. In each round the difference between a vector's
and a centroid's distance to a pivot is a lower bound of the distance between the two (the triangle
inequality), so only centroids that might still be nearest get their exact integer distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .storage import stored

#: Components beyond this would give squared distances that no long holds.
LARGEST = 1 << 27
SLACK = 1e-9
FOUND = "cluster int, distance long, compared int"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def _squares(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    away = rows - point
    return np.einsum("ij,ij->i", away, away)


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each point the nearest centroid, the squared distance to it, and how many were computed exactly.

    Of equally near centroids the first is taken.
    """
    between = np.sqrt([_squares(centroids, pivot) for pivot in pivots])
    bound = np.zeros((len(points), len(centroids)))
    for pivot, there in enumerate(between):
        here = to_pivots[:, pivot, None]
        np.maximum(bound, np.abs(here - there) - SLACK * (here + there), out=bound)
    bound *= bound
    cluster = bound.argmin(1)
    away = points - centroids[cluster]
    distance, compared = np.einsum("ij,ij->i", away, away), np.ones(len(points), np.int32)
    guess = cluster.copy()
    for number, centroid in enumerate(centroids):
        open_ = np.flatnonzero((bound[:, number] <= distance) & (guess != number))
        found = _squares(points[open_], centroid)
        nearer = (found < distance[open_]) | (found == distance[open_]) & (number < cluster[open_])
        cluster[open_[nearer]], distance[open_[nearer]] = number, found[nearer]
        compared[open_] += 1
    return cluster, distance, compared


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
                    seed: int = 1) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid, compared)`` for ``(vec_id, embedding)``.

    Components x become the integers floor(``scale`` * x). Left out are vectors that are null, have another number
    of components than ``dimensions``, or hold null, non-finite or huge values (``LARGEST`` after scaling). The
    first centroids are the ``k`` vectors with the smallest SHA-256 of "``seed``:vec_id", fewer if there are
    fewer; vectors without a vec_id start none, and repeated vec_ids are ordered by their components. Every
    round assigns all vectors to the nearest centroid, the first of equally near ones, and moves each centroid to
    the floor of its vectors' mean; those without vectors stay. ``distance`` is squared, the inertias are its sums
    over the cluster and over all, and ``compared`` counts the centroids whose distance was computed.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    points = vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", scaled.cast("array<long>").alias("point"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = [row["point"] for row in points.where("vec_id is not null").orderBy(order, "point").limit(k).collect()]
    pivots = np.array(starts, np.int64).reshape(-1, dimensions)

    def to_pivots(column: pa.Array) -> pa.Array:
        found = np.sqrt([_squares(_matrix(column, dimensions), pivot) for pivot in pivots]).T
        return pa.array(list(found), pa.list_(pa.float64()))

    def assign(table: DataFrame, centroids: np.ndarray) -> DataFrame:
        def find(point: pa.Array, known: pa.Array) -> pa.Array:
            found = nearest(_matrix(point, dimensions), _matrix(known, len(pivots)), centroids, pivots)
            return pa.StructArray.from_arrays([pa.array(found[0], pa.int32()), pa.array(found[1]), pa.array(found[2])],
                                              ["cluster", "distance", "compared"])
        return table.withColumn("found", F.arrow_udf(find, FOUND)("point", "to_pivots")).select("*", "found.*")

    if not starts:
        return points.where(F.lit(False)).select("vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid", "array<long>"), ("compared", "int"))))
    table = stored(points.select("*", F.arrow_udf(to_pivots, "array<double>")("point").alias("to_pivots")), "pivot_table")
    centroids = pivots.copy()
    for _ in range(rounds):
        sums = assign(table, centroids).groupBy("cluster").agg(
            F.count("*").alias("n"), *(F.sum(F.get("point", F.lit(i))).alias(f"s{i}") for i in range(dimensions)))
        for row in sums.collect():
            centroids[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(dimensions)]
    final = stored(assign(table, centroids).select("vec_id", "cluster", "distance", "compared"), "clusters")
    inertia = {row["cluster"]: row["sum"] for row in final.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    clusters = spark.createDataFrame(
        [(number, value, sum(inertia.values()), centroids[number].tolist()) for number, value in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return final.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid", "compared")
