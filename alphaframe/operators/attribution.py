"""Regressions of return series on common factors: how much of a return is factor exposure."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ..session import ship_package


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Coefficients, their classical t-statistics and R-squared of ``y`` on the columns of ``x``.

    All are NaN without a unique solution that leaves at least one degree of freedom. R-squared is NaN
    for a constant ``y``, and the t-statistics are NaN when the fit is exact.
    """
    n, p = x.shape
    unknown = np.full(p, np.nan)
    size = np.sqrt((x * x).sum(axis=0))
    if n <= p or not size.all():
        return unknown, unknown, np.nan
    q, r = np.linalg.qr(x / size)
    spread, rounding = np.linalg.svd(r, compute_uv=False), n * np.finfo(float).eps
    if spread[-1] <= rounding * spread[0]:
        return unknown, unknown, np.nan
    inverse = np.linalg.inv(r)
    coef = inverse @ (q.T @ y) / size
    errors = y - x @ coef
    sse, constant = errors @ errors, y.min() == y.max()
    exact = constant or sse <= rounding ** 2 * (y @ y)
    std_error = np.sqrt(sse / (n - p) * (inverse ** 2).sum(axis=1)) / size
    r2 = np.nan if constant else 1 - sse / ((y - y.mean()) ** 2).sum()
    return coef, unknown if exact else coef / std_error, r2


def factor_regressions(returns: DataFrame, value: str, factors: list[str]) -> DataFrame:
    """``(model, term, coef, tstat, r2, n_days)``: each model's daily ``value`` regressed on the factors.

    ``alpha`` is the intercept. Days with a factor that is NULL or infinite are left out. A model has one
    row per trading day, so its series is bounded by the calendar and is fitted in one task.
    """
    terms = ["alpha", *factors]

    def fit(days: pd.DataFrame) -> pd.DataFrame:
        known = days[np.isfinite(days[factors].to_numpy(float)).all(axis=1)].sort_values("trade_date")
        x = np.column_stack([np.ones(len(known)), known[factors].to_numpy(float)])
        coef, tstat, r2 = least_squares(x, known[value].to_numpy(float))
        return pd.DataFrame({"model": days["model"].iloc[0], "term": terms, "coef": coef, "tstat": tstat,
                             "r2": r2, "n_days": len(known)})

    ship_package(returns.sparkSession)
    return returns.select("model", "trade_date", value, *factors).groupBy("model").applyInPandas(
        fit, "model string, term string, coef double, tstat double, r2 double, n_days long")
