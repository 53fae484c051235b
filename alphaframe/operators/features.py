"""Causal features of the panel and the forward-return target.

Asset features are windows over each asset's own clean rows (bounded by the number of trading
days, however many assets there are). Factor features are computed once per date on the factor
table, unpivoted so that each factor is its own window partition, and only then joined to the
asset rows (a calendar-sized table, so the join is a broadcast once its size is known).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import ASSET_KEY, FACTOR_COLUMNS, PANEL_KEY
from .windows import (forward_compound_excess, lags, trailing_compound, trailing_mean,
                      trailing_mean_std)

LAGS = [21, 63, 126, 252]
ROLL = 252
MA = 21
MOM_SKIP, MOM_LEN = 21, 252

ASSET_FEATURES = ([f"pf_ret_lag{k}" for k in LAGS]
                  + ["pf_ret_roll252_mean", "pf_ret_roll252_std", "pf_mom_252_21"])


def factor_feature_names(factor: str) -> list[str]:
    return ([factor, f"{factor}_ma21"] + [f"{factor}_lag{k}" for k in LAGS]
            + [f"{factor}_roll252_mean", f"{factor}_roll252_std"])


FACTOR_FEATURES = [name for f in FACTOR_COLUMNS for name in factor_feature_names(f)]
FEATURES = ["rf"] + FACTOR_FEATURES + ASSET_FEATURES
PANEL_COLUMNS = PANEL_KEY + ["ret"] + FEATURES


def momentum(clean: DataFrame, value: str = "ret", out_col: str = "pf_mom_252_21") -> DataFrame:
    """12-1 month momentum: prod(1 + ret) - 1 over the asset's rows t-272 to t-21."""
    return trailing_compound(clean, ASSET_KEY, "trade_date", value, MOM_SKIP, MOM_LEN, out_col)


def asset_features(clean: DataFrame) -> DataFrame:
    """Per asset-day lags, trailing 252-row mean and sample std, and 12-1 momentum of ``ret``."""
    df = lags(clean, ASSET_KEY, "trade_date", "ret", LAGS, "pf_ret_lag{}")
    df = trailing_mean_std(df, ASSET_KEY, "trade_date", "ret", ROLL,
                           "pf_ret_roll252_mean", "pf_ret_roll252_std")
    return momentum(df)


def factor_features(factors: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Date-level factor features on the factor rows (restricted to ``dates`` when given).

    The six factor columns are unpivoted to (factor, trade_date, value) so each factor is one
    window partition, then pivoted back to one row per date.
    """
    if dates is not None:
        factors = factors.join(dates, "trade_date", "left_semi")
    long = factors.unpivot("trade_date", FACTOR_COLUMNS, "factor", "value")
    long = trailing_mean(long, ["factor"], "trade_date", "value", MA, "ma21")
    long = lags(long, ["factor"], "trade_date", "value", LAGS, "lag{}")
    long = trailing_mean_std(long, ["factor"], "trade_date", "value", ROLL,
                             "roll252_mean", "roll252_std")
    stats = ["value", "ma21"] + [f"lag{k}" for k in LAGS] + ["roll252_mean", "roll252_std"]
    wide = (long.groupBy("trade_date").pivot("factor", FACTOR_COLUMNS)
            .agg(*[F.first(s).alias(s) for s in stats]))
    out = [F.col("trade_date")]
    for f in FACTOR_COLUMNS:
        for s, name in zip(stats, factor_feature_names(f)):
            out.append(F.col(f"{f}_{s}").alias(name))
    return wide.select(*out)


def forward_target(clean: DataFrame, factors: DataFrame, horizon: int = 21,
                   out_col: str = "target") -> DataFrame:
    """Forward excess return over each asset's next ``horizon`` clean rows, with the rf of each
    of those rows' dates: prod(1 + ret + rf) / prod(1 + rf) - 1."""
    rf = factors.select("trade_date", "rf")
    joined = clean.select(*PANEL_KEY, "ret").join(rf, "trade_date", "left")
    return forward_compound_excess(joined, ASSET_KEY, "trade_date", "ret", "rf", horizon,
                                   out_col).select(*PANEL_KEY, out_col)


def _complete_rows(assets: DataFrame, factors: DataFrame, dates: DataFrame, more: list[str]) -> DataFrame:
    ff = factor_features(factors, dates)
    rf = factors.select("trade_date", "rf")
    panel = assets.join(ff.join(rf, "trade_date", "inner"), "trade_date", "inner")
    return panel.select(*PANEL_COLUMNS, *more).na.drop("any", subset=PANEL_COLUMNS)


def feature_panel(clean: DataFrame, factors: DataFrame) -> DataFrame:
    """The complete causal feature panel: one row per clean row without any NULL column."""
    return _complete_rows(asset_features(clean.select(*PANEL_KEY, "ret")), factors, clean.select("trade_date").distinct(), [])


def panel_with_target(clean: DataFrame, factors: DataFrame, dates: DataFrame, horizon: int = 21) -> DataFrame:
    """The feature panel and each row's ``forward_target``, NULL where that is unknown.

    Both are windows over an asset's clean rows, so one shuffle serves both and no join is needed. ``dates`` are the
    distinct dates of ``clean``.
    """
    rf = factors.select("trade_date", F.col("rf").alias("_rf"))
    rows = clean.select(*PANEL_KEY, "ret").join(rf, "trade_date", "left")
    rows = forward_compound_excess(rows, ASSET_KEY, "trade_date", "ret", "_rf", horizon, "target").drop("_rf")
    return _complete_rows(asset_features(rows), factors, dates, ["target"])
