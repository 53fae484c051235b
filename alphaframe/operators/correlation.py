"""Spearman rank correlation per group, as a Pearson correlation of average ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clamp_unit
from .ranking import average_rank


def complete_pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull())


def pair_ranks(df: DataFrame, group_cols: list[str], x: str, y: str,
               x_rank: str = "x_rank", y_rank: str = "y_rank") -> DataFrame:
    """Average ranks of ``x`` and ``y`` within each group, over complete pairs only.

    Groups by ``trade_date`` are cross-sections; all others pool dates and are spread over many tasks.
    """
    pooled = "trade_date" not in group_cols
    ranked = average_rank(complete_pairs(df, x, y), group_cols, x, x_rank, pooled)
    return average_rank(ranked, group_cols, y, y_rank, pooled)


def spearman(df: DataFrame, group_cols: list[str], x: str, y: str,
             out_col: str = "ic") -> DataFrame:
    """One row per group that has at least one complete pair: ``out_col`` and ``n_pairs``.

    ``out_col`` is NULL when fewer than 2 pairs remain or either side is constant. Increasing
    transforms of either column leave it unchanged.
    """
    ranked = pair_ranks(df, group_cols, x, y)
    return rank_correlation(ranked, group_cols, "x_rank", "y_rank", out_col)


def rank_correlation(ranked: DataFrame, group_cols: list[str], x_rank: str, y_rank: str,
                     out_col: str = "ic") -> DataFrame:
    """Pearson correlation of average ranks, computed exactly.

    Doubled average ranks are integers and their mean is n + 1, so the centred cross and square
    sums reduce to integer sums (kept in 38-digit decimals). The only rounding happens in the
    final division, which makes the result independent of partitioning and summation order.
    """
    dec = "decimal(38,0)"
    rx = (F.col(x_rank) * 2).cast("decimal(18,0)")
    ry = (F.col(y_rank) * 2).cast("decimal(18,0)")
    n = F.count(F.lit(1)).cast(dec)
    base = n * (n + 1) * (n + 1)
    sxy = F.sum(rx * ry) - base
    sxx = F.sum(rx * rx) - base
    syy = F.sum(ry * ry) - base
    agg = ranked.groupBy(*group_cols).agg(
        sxy.alias("_sxy"), sxx.alias("_sxx"), syy.alias("_syy"), F.count(F.lit(1)).alias("n_pairs"))
    corr = F.col("_sxy").cast("double") / (F.sqrt(F.col("_sxx").cast("double"))
                                           * F.sqrt(F.col("_syy").cast("double")))
    ok = (F.col("n_pairs") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0)
    return agg.select(*group_cols, F.when(ok, clamp_unit(corr)).alias(out_col), "n_pairs")
