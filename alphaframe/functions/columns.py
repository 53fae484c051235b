"""Column expressions shared by the operators. All run inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(c: Column | str) -> Column:
    """NaN, +inf and -inf become NULL; other values pass through unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; infinities and other values pass through unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def guarded_pearson(x: str, y: str) -> Column:
    """Pearson correlation as an aggregate; NULL when a side is constant or fewer than 2 rows."""
    return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))


def bias_corrected_skew(n: Column, g1: Column) -> Column:
    """Adjusted Fisher-Pearson skewness from the population skewness g1 (NULL below 3 values)."""
    return F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))


def bias_corrected_excess_kurtosis(n: Column, g2: Column) -> Column:
    """Unbiased excess kurtosis from the population excess kurtosis g2 (NULL below 4 values)."""
    return F.when(n >= 4, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def clamp_unit(c: Column) -> Column:
    """Clamp a correlation into [-1, 1] against last-bit rounding (NULL stays NULL)."""
    return F.when(c.isNull(), c).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c)))
