"""Fold-batched linear models: scaling statistics, ridge and least squares per walk-forward fold.

The panel is never multiplied by its folds. The rows (1, x, y) of each block of trading days are reduced to
the triangular factor of their QR decomposition, where a block is the greatest common divisor of the window
lengths and the step, so every window is a whole number of blocks. Stacked factors have the factor of all
their rows, so each fold adds up its blocks: a (fold, block) join on calendar-sized tables. Factors are as
precise as the rows themselves, where sums of products would square their condition number. The solves run
per fold on executors; only validation and test rows are scored, against broadcast coefficient rows (one per
fold and penalty, bounded by the calendar).
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from ..functions.columns import finite_or_null
from ..operators.folds import SplitSpec
from ..session import ship_package
from .store import SCORERS, FoldModel

RIDGE_ALPHAS = [1e-4, 1e-3, 1e-2, 0.1, 1.0]
MERGED_AT_ONCE = 64
#: Directions in which the features vary less than this share of their largest variation count as dependent.
RANK_TOLERANCE = 1e-12


def block_length(spec: SplitSpec) -> int:
    return reduce(math.gcd, [spec.train, spec.val, spec.purge or spec.step, spec.test, spec.step])


def feature_shift(rows: DataFrame, p: int) -> list[float]:
    """Per-feature constants (the global means, p numbers) that keep feature levels out of the factors."""
    row = rows.agg(*[F.avg(F.col("x")[i]).alias(f"c{i}") for i in range(p)]).first()
    return [float(v) if v is not None else 0.0 for v in row]


def triangle(rows: np.ndarray) -> np.ndarray:
    """At most as many rows as columns, with the same products between columns as ``rows``."""
    return np.linalg.qr(rows, mode="r") if len(rows) > 1 else rows


def _merge_factors(width: int):
    """For a group of factors of one block: the factor of them all."""
    def merge(factors: pa.Table) -> pa.Table:
        rows = np.concatenate([np.array(x.values) for x in factors["factor"]]).reshape(-1, width)
        return pa.table({"block": factors["block"][:1], "factor": pa.array([triangle(rows).ravel()], pa.list_(pa.float64()))})
    return merge


def block_factors(rows: DataFrame, calendar: DataFrame, shift: list[float], block: int, p: int) -> DataFrame:
    """``(block, factor)``: the factor of the rows (1, x - shift, y) with a known target, per block of days."""
    return group_factors(rows.join(F.broadcast(calendar), "trade_date").withColumn("block", (F.col("t") / block).cast("int")), shift, p)


def group_factors(rows: DataFrame, shift: list[float], p: int) -> DataFrame:
    """``(block, factor)``: the factor of the rows (1, x - shift, y) with a known target, for each value of ``block``.

    Each partition reduces its rows to one factor per block before the shuffle; these merge in two steps, so
    that no task receives a factor from every partition.
    """
    width = p + 2

    def factors(batches):
        waiting: dict[int, list[np.ndarray]] = defaultdict(list)
        for batch in batches:
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, p)
            data = np.column_stack([np.ones(len(x)), x - np.array(shift), np.array(batch["y"])])
            of_block = np.array(batch["block"])
            for b in np.unique(of_block).tolist():
                waiting[b].append(data[of_block == b])
                if sum(map(len, waiting[b])) > 4 * width:
                    waiting[b] = [triangle(np.concatenate(waiting[b]))]
        for b, parts in waiting.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([b], pa.int32()), pa.array([triangle(np.concatenate(parts)).ravel()], pa.list_(pa.float64()))],
                ["block", "factor"])

    ship_package(rows.sparkSession)
    schema = "block int, factor array<double>"
    fit = rows.where(finite_or_null("y").isNotNull()).select("block", "x", "y")
    some = fit.mapInArrow(factors, schema).withColumn("some", F.spark_partition_id() % MERGED_AT_ONCE)
    return (some.groupBy("block", "some").applyInArrow(_merge_factors(width), schema)
            .groupBy("block").applyInArrow(_merge_factors(width), schema))


def fold_blocks(calendar: DataFrame, spec: SplitSpec, block: int) -> DataFrame:
    """(fold, role, block) for the train and validation windows of every fold."""
    n_blocks = calendar.agg((F.max("t") + 1).alias("d"))
    offsets = spec.offsets()
    rows = []
    for role in ("train", "val"):
        lo, hi = offsets[role]
        rows.append(F.struct(F.lit(role).alias("role"), F.lit(lo // block).alias("lo"),
                             F.lit(hi // block).alias("hi")))
    folds = n_blocks.select(F.explode(F.sequence(
        F.lit(0), (F.floor((F.col("d") - spec.length) / spec.step)).cast("int"))).alias("k"))
    folds = folds.where(F.col("k") >= 0)
    per_role = folds.select("k", F.explode(F.array(*rows)).alias("r"))
    return per_role.select(
        (F.col("k") + 1).cast("int").alias("fold"), F.col("r.role").alias("role"),
        F.explode(F.sequence(F.col("k") * (spec.step // block) + F.col("r.lo"),
                             F.col("k") * (spec.step // block) + F.col("r.hi"))).alias("block"))


def centred_system(factor: np.ndarray):
    """From the factor of (1, x, y): the row count, the means of x and y, and the factors of centred x and y.

    The first column's factor is the root of the row count, so the first row holds the means.
    """
    root, p = factor[0, 0], factor.shape[1] - 2
    means = factor[0, 1:] / root
    return int(round(root * root)), means[:p], means[p], factor[1:, 1:-1], factor[1:, -1]


def spread(n: int, mx: np.ndarray, r_x: np.ndarray) -> np.ndarray:
    """Population std of each feature; one that varies by rounding alone is constant and has 0."""
    std = np.sqrt((r_x * r_x).sum(axis=0) / n)
    return np.where(std > 1e-13 * np.abs(mx), std, 0.0)


def ridge_solution(r_x: np.ndarray, r_y: np.ndarray, alpha: float, scale=None) -> np.ndarray:
    """Slopes minimising SSE + alpha * |beta|^2 on (optionally) scaled features, in x units.

    Without a penalty and with dependent features, the slopes of least norm.
    """
    p = r_x.shape[1]
    d = np.ones(p) if scale is None else scale
    a = np.vstack([r_x / d, math.sqrt(alpha) * np.eye(p)])
    return np.linalg.lstsq(a, np.concatenate([r_y, np.zeros(p)]), rcond=RANK_TOLERANCE)[0] / d


COEF_SCHEMA = StructType([
    StructField("fold", IntegerType()), StructField("alpha", DoubleType()),
    StructField("stage", StringType()), StructField("n_fit", LongType()),
    StructField("c0", DoubleType()), StructField("w", ArrayType(DoubleType())),
    StructField("mean", ArrayType(DoubleType())), StructField("std", ArrayType(DoubleType())),
])


def fold_factors(blocks: DataFrame, factors: DataFrame) -> DataFrame:
    """(fold, role, factor) rows ready for the per-fold solve (calendar-sized)."""
    return blocks.join(factors, "block").select("fold", "role", "factor")


def _role_factor(pdf: pd.DataFrame, roles: tuple[str, ...], p: int) -> np.ndarray:
    parts = [np.reshape(x, (-1, p + 2)) for x in pdf[pdf["role"].isin(roles)]["factor"]]
    return triangle(np.concatenate(parts)) if parts else np.zeros((0, p + 2))


def _row_count(factor: np.ndarray) -> int:
    return int(round(factor[0, 0] ** 2)) if len(factor) else 0


def ridge_coefficients(fm: DataFrame, shift: list[float], alphas: list[float], p: int,
                       standardize: bool, stages: tuple[str, ...] = ("tune", "refit"), min_rows: int = 2) -> DataFrame:
    """Per fold and penalty, the intercept-and-slope rows ``c0 + x . w`` for each stage.

    ``tune`` fits train rows; ``refit`` fits train plus validation rows (train alone when the
    validation window has under 2 rows with a target). With ``standardize`` the penalty applies
    to z-scored features (train mean and population std, a zero std counting as 1). Folds with
    under ``min_rows`` fitting rows get no coefficient row.
    """
    alphas = [float(a) for a in alphas]
    shift_vec = np.asarray(shift, dtype=float)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        fold = int(pdf["fold"].iloc[0])
        out = []
        for stage in stages:
            use_val = stage == "refit" and _row_count(_role_factor(pdf, ("val",), p)) >= 2
            factor = _role_factor(pdf, ("train", "val") if use_val else ("train",), p)
            if _row_count(factor) < min_rows:
                continue
            n, mx, my, r_x, r_y = centred_system(factor)
            std = spread(n, mx, r_x)
            scale = np.where(std > 0, std, 1.0) if standardize else None
            for alpha in alphas:
                w = ridge_solution(r_x, r_y, alpha, scale)
                # score = my + (x - shift - mx) . w = c0 + x . w
                c0 = float(my - (mx + shift_vec) @ w)
                out.append((fold, alpha, stage, int(n), c0, w.tolist(),
                            (mx + shift_vec).tolist(), std.tolist()))
        return pd.DataFrame(out, columns=[f.name for f in COEF_SCHEMA.fields])

    ship_package(fm.sparkSession)
    return fm.groupBy("fold").applyInPandas(solve, COEF_SCHEMA)


SCALING_SCHEMA = StructType([
    StructField("fold", IntegerType()), StructField("feature", StringType()),
    StructField("mean", DoubleType()), StructField("std", DoubleType()),
    StructField("scale", DoubleType()),
])


def scaling_stats(fm: DataFrame, shift: list[float], features: list[str]) -> DataFrame:
    """Train mean and population std of every feature per fold (std 0 scales by 1)."""
    p = len(features)
    shift_vec = np.asarray(shift, dtype=float)

    def stats(pdf: pd.DataFrame) -> pd.DataFrame:
        fold = int(pdf["fold"].iloc[0])
        factor = _role_factor(pdf, ("train",), p)
        if not len(factor):
            return pd.DataFrame([], columns=[f.name for f in SCALING_SCHEMA.fields])
        n, mx, _, r_x, _ = centred_system(factor)
        std = spread(n, mx, r_x)
        return pd.DataFrame({"fold": fold, "feature": features, "mean": mx + shift_vec,
                             "std": std, "scale": np.where(std > 0, std, 1.0)})

    ship_package(fm.sparkSession)
    return fm.groupBy("fold").applyInPandas(stats, SCALING_SCHEMA)


def score(rows: DataFrame, coefs: DataFrame) -> DataFrame:
    """c0 + x . w for each row against its fold's coefficient rows."""
    dot = F.aggregate(F.zip_with("x", "w", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return rows.join(F.broadcast(coefs), "fold").withColumn("score", F.col("c0") + dot)


def _stored_scores(arrays: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    return arrays["c0"] + x @ arrays["w"]


SCORERS["ridge"] = _stored_scores


def stored_model(fold: int, found) -> FoldModel:
    """A row of ``ridge_coefficients`` as a stored model; None stands for a fold without fitting rows."""
    if found is None:
        return FoldModel(fold, "ridge", notes={"n_fit": 0})
    return FoldModel(fold, "ridge", {"c0": np.array(found["c0"]), "w": np.array(found["w"])}, {"n_fit": found["n_fit"]})
