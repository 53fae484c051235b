"""Walk-forward design rows: the feature panel with its target and trading-day ordinal.

Fold membership depends only on a row's date, and each fold's train, validation and test
windows are contiguous ordinal ranges of the trading calendar. So the design rows are computed
and stored once, and a fold's rows are a range filter on the ordinal ``t`` instead of a join
that multiplies the panel by its folds. Only the fold bounds (a few integers per fold) reach
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import finite_or_null
from ..operators import folds as fl
from ..operators.features import FEATURES
from ..plans import inputs
from ..session import materialize
from ..sources.roles import infer_roles, resolve_target
from ..sources.schemas import PANEL_KEY
from ..sources.tables import read_table

DEFAULT_TARGET = "excess_return_t+21"


@dataclass(frozen=True)
class FoldBounds:
    fold: int
    train: tuple[int, int]
    val: tuple[int, int]
    test: tuple[int, int]

    def window(self, role: str) -> tuple[int, int]:
        return {"train": self.train, "val": self.val, "test": self.test,
                "refit": (self.train[0], self.val[1])}[role]


@dataclass
class FoldDesign:
    rows: DataFrame            # (universe, trade_date, portfolio, t, x, y)
    folds: list[FoldBounds]
    features: list[str]
    spec: fl.SplitSpec = fl.SplitSpec()
    first_date: date | None = None

    def role_rows(self, fold: FoldBounds, role: str, known_target: bool = True) -> DataFrame:
        """The fold's rows of one role (``refit`` is train plus validation); training and
        validation rows drop a NULL target, test rows keep it."""
        lo, hi = fold.window(role)
        out = self.rows.where(F.col("t").between(lo, hi))
        if known_target and role != "test":
            out = out.where(finite_or_null("y").isNotNull())
        return out


def fold_bounds(n_dates: int, spec: fl.SplitSpec) -> list[FoldBounds]:
    """The folds of a calendar of ``n_dates`` trading days, numbered from 1."""
    if n_dates < spec.length:
        return []
    o = spec.offsets()
    out = []
    for k in range((n_dates - spec.length) // spec.step + 1):
        s = k * spec.step
        out.append(FoldBounds(k + 1, (s + o["train"][0], s + o["train"][1]),
                              (s + o["val"][0], s + o["val"][1]),
                              (s + o["test"][0], s + o["test"][1])))
    return out


def _stored_design(rows: DataFrame, spec: fl.SplitSpec, features: list[str]) -> FoldDesign:
    rows = materialize(rows)  # the calendar comes from the stored rows, so the panel is computed once
    cal = materialize(fl.ordinal_calendar(rows.select("trade_date")))
    rows = rows.join(F.broadcast(cal), "trade_date").select("universe", "trade_date", "portfolio", "t", "x", "y")
    last, first_date = rows.agg(F.max("t"), F.min("trade_date")).first()
    return FoldDesign(rows, fold_bounds(0 if last is None else int(last) + 1, spec), list(features), spec, first_date)


def finished_panel_design(panel: DataFrame, spec: fl.SplitSpec, target: str = DEFAULT_TARGET) -> FoldDesign:
    """The design of a finished feature panel. Features are all columns but keys, returns and targets; a target that
    the panel lacks is computed from its own returns."""
    rows = resolve_target(panel, target)
    roles = infer_roles(rows, target)
    x = F.array(*[F.col(f"`{name}`").cast("double") for name in roles.features])
    return _stored_design(rows.select(*roles.keys, x.alias("x"), F.col(f"`{target}`").cast("double").alias("y")), spec, roles.features)


def fold_design(spark: SparkSession, root: str, spec: fl.SplitSpec = fl.SplitSpec(), panel: str | None = None) -> FoldDesign:
    """The walk-forward design of the data folder ``root``: the feature panel built from its raw deliveries and the
    21-day target, or the finished panel stored there as the table ``panel``."""
    if panel is not None:
        return finished_panel_design(read_table(spark, root, panel), spec)
    rows = inputs.panel_with_target(spark, root)
    return _stored_design(rows.select(*PANEL_KEY, F.array(*FEATURES).alias("x"), F.col("target").alias("y")), spec, FEATURES)


def expand_role(design: FoldDesign, role: str, folds: list[int] | None = None) -> DataFrame:
    """Rows of every fold's ``role`` window, tagged with ``fold``.

    A row at ordinal t lies in the window of fold k + 1 when k * step + lo <= t <= k * step + hi,
    so its folds are a short integer range computed per row and exploded: no join against the
    fold table and at most (hi - lo) / step + 1 copies per row. ``refit`` is train plus
    validation. Training and validation rows drop a NULL target.
    """
    spec = design.spec
    n_folds = len(design.folds)
    lo, hi = design.folds[0].window(role) if design.folds else (0, -1)
    t = F.col("t")
    k_lo = F.greatest(F.lit(0), F.ceil((t - F.lit(hi)) / F.lit(spec.step)))
    k_hi = F.least(F.lit(n_folds - 1), F.floor((t - F.lit(lo)) / F.lit(spec.step)))
    rows = design.rows
    if role != "test":
        rows = rows.where(F.col("y").isNotNull())
    out = rows.where(k_hi >= k_lo).select(
        "*", F.explode(F.sequence(k_lo.cast("int"), k_hi.cast("int"))).alias("_k"))
    out = out.withColumn("fold", (F.col("_k") + 1).cast("int")).drop("_k")
    if folds is not None:
        out = out.where(F.col("fold").isin(folds))
    return out
