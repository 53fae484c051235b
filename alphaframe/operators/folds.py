"""Purged walk-forward folds over a trading calendar.

Folds are a small table of boundary dates; membership of a panel row depends only on its date,
so rows are tagged by joining a (date, fold, role) table built on the calendar (one row per
trading day and covering fold) instead of expanding the panel inside the fold logic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("train", "val", "test")


@dataclass(frozen=True)
class SplitSpec:
    """Window lengths in trading days: train, validation, purge, test, and the step between folds."""

    train: int = 1134
    val: int = 126
    purge: int = 21
    test: int = 21
    step: int = 21

    def __post_init__(self):
        if min(self.train, self.val, self.test, self.step) <= 0 or self.purge < 0:
            raise ValueError("window lengths and step must be positive (purge may be 0)")

    @property
    def length(self) -> int:
        return self.train + self.val + self.purge + self.test

    def offsets(self) -> dict[str, tuple[int, int]]:
        """First and last ordinal of each window, relative to the fold start."""
        t, v, p, s = self.train, self.val, self.purge, self.test
        return {"train": (0, t - 1), "val": (t, t + v - 1), "purge": (t + v, t + v + p - 1),
                "test": (t + v + p, t + v + p + s - 1)}


def ordinal_calendar(dates: DataFrame) -> DataFrame:
    """(trade_date, t): distinct dates with a 0-based ordinal (one window over the calendar)."""
    d = dates.select("trade_date").distinct()
    return d.select("trade_date", (F.row_number().over(Window.orderBy("trade_date")) - 1).alias("t"))


def walk_forward_splits(calendar: DataFrame, spec: SplitSpec = SplitSpec()) -> DataFrame:
    """One row per fold with the first and last date of each window.

    Fold f starts at ordinal (f - 1) * step and exists while start + length <= D.
    """
    n_dates = F.max("t").over(Window.partitionBy(F.lit(1))) + 1
    by_t = Window.orderBy("t")
    cal = calendar.withColumn("_d", n_dates)
    cols = []
    for role, (lo, hi) in spec.offsets().items():
        if role == "purge" and spec.purge == 0:
            cols += [F.lit(None).cast("date").alias("purge_start"),
                     F.lit(None).cast("date").alias("purge_end")]
            continue
        cols += [F.lead("trade_date", lo).over(by_t).alias(f"{role}_start") if lo else
                 F.col("trade_date").alias(f"{role}_start"),
                 F.lead("trade_date", hi).over(by_t).alias(f"{role}_end") if hi else
                 F.col("trade_date").alias(f"{role}_end")]
    starts = cal.select("t", "_d", *cols)
    folds = starts.where((F.col("t") % spec.step == 0) & (F.col("t") + spec.length <= F.col("_d")))
    return folds.select((F.col("t") / spec.step + 1).cast("int").alias("fold"),
                        "train_start", "train_end", "val_start", "val_end",
                        "purge_start", "purge_end", "test_start", "test_end")


def fold_roles(calendar: DataFrame, spec: SplitSpec = SplitSpec()) -> DataFrame:
    """(trade_date, fold, role) for every fold whose train, val or test window covers a date.

    Each date is expanded only to the folds that can cover it (at most length / step + 1).
    """
    n_dates = F.max("t").over(Window.partitionBy(F.lit(1))) + 1
    cal = calendar.withColumn("_d", n_dates)
    last_fold = F.floor((F.col("_d") - spec.length) / spec.step)
    lo = F.greatest(F.lit(0), F.ceil((F.col("t") - spec.length + 1) / spec.step))
    hi = F.least(F.floor(F.col("t") / spec.step), last_fold)
    cand = cal.where(hi >= lo).select(
        "trade_date", "t", F.explode(F.sequence(lo.cast("int"), hi.cast("int"))).alias("_k"))
    off = F.col("t") - F.col("_k") * spec.step
    o = spec.offsets()
    role = (F.when(off <= o["train"][1], "train").when(off <= o["val"][1], "val")
            .when(off <= o["purge"][1], None).otherwise("test"))
    return cand.select("trade_date", (F.col("_k") + 1).cast("int").alias("fold"),
                       role.alias("role")).where(F.col("role").isNotNull())


def assign_folds(panel: DataFrame, roles: DataFrame) -> DataFrame:
    """Tag each panel row with its role in every fold covering its date."""
    return panel.select("universe", "trade_date", "portfolio").join(roles, "trade_date").select(
        "fold", "role", "universe", "trade_date", "portfolio")


def fold_audit(assigned: DataFrame) -> DataFrame:
    """Distinct days and first/last date per role of each fold, and whether they are in order.

    Works on the per-date role table, so panel rows are not re-counted.
    """
    dates = assigned.select("fold", "role", "trade_date").distinct()
    aggs = []
    for r in ROLES:
        is_r = F.col("role") == r
        aggs += [F.count(F.when(is_r, 1)).alias(f"{r}_days"),
                 F.min(F.when(is_r, F.col("trade_date"))).alias(f"{r}_first"),
                 F.max(F.when(is_r, F.col("trade_date"))).alias(f"{r}_last")]
    out = dates.groupBy("fold").agg(*aggs)
    ordered = F.coalesce((F.col("train_last") < F.col("val_first"))
                         & (F.col("val_last") < F.col("test_first")), F.lit(False))
    return out.select("fold", *[F.col(f"{r}_days").cast("long").alias(f"{r}_days") if k == 0 else
                                F.col(f"{r}_{s}")
                                for r in ROLES for k, s in enumerate(["days", "first", "last"])],
                      ordered.alias("ordered"))
