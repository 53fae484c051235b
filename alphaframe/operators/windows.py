"""Row-frame time-series operators per asset (or per factor), in O(rows) each.

Spark re-aggregates a bounded ROWS frame for every row, so a 252-row frame costs 252 times the
rows. These operators instead take running (unbounded-preceding) sums, which Spark updates
incrementally, and difference them with ``lag``/``lead``. Frames count rows, not calendar days:
gaps in an asset's dates are skipped over, never filled. A frame feature is NULL unless every
row of its frame exists and is non-NULL.

Running sums are shifted by the series' first non-NULL value (a causal constant), so sums of
squares do not lose precision to the level of the series and a constant series has exactly
zero spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import finite_or_null


def _windows(partition_cols: list[str], order_col: str):
    ordered = Window.partitionBy(*partition_cols).orderBy(order_col)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ordered, running


def _span(cum: str, ordered, end_back: int, length: int) -> Column:
    """Sum over rows [t - end_back - length + 1, t - end_back] from a running-sum column."""
    top = F.col(cum) if end_back == 0 else F.lag(cum, end_back).over(ordered)
    return top - F.coalesce(F.lag(cum, end_back + length).over(ordered), F.lit(0))


def _finite(value: str) -> Column:
    return F.when(F.abs(F.col(value)) < float("inf"), F.col(value))


def _infinite_mean(ordered, width: int) -> Column:
    """The mean of a frame that holds infinities, from their running counts by sign; else NULL."""
    up, down = _span("_up", ordered, 0, width), _span("_down", ordered, 0, width)
    return F.when((up > 0) & (down > 0), float("nan")).when(up > 0, float("inf")).when(down > 0, -float("inf"))


def _count_infinite(df: DataFrame, value: str, running) -> DataFrame:
    """Running counts of infinities. They stay out of the running sums, which they would spoil for good."""
    return (df.withColumn("_up", F.sum(F.when(F.col(value) == float("inf"), 1).otherwise(0)).over(running))
            .withColumn("_down", F.sum(F.when(F.col(value) == -float("inf"), 1).otherwise(0)).over(running)))


def trailing_mean_std(df: DataFrame, partition_cols: list[str], order_col: str, value: str,
                      width: int, mean_col: str, std_col: str) -> DataFrame:
    """Mean and sample std of ``value`` over the last ``width`` rows including the current one."""
    ordered, running = _windows(partition_cols, order_col)
    ref = F.first(_finite(value), ignorenulls=True).over(running)
    x = _finite(value) - ref
    tmp = (_count_infinite(df, value, running).withColumn("_rn", F.row_number().over(ordered))
           .withColumn("_x", x)
           .withColumn("_n", F.sum(F.when(F.col(value).isNotNull(), 1).otherwise(0)).over(running))
           .withColumn("_s1", F.sum(F.coalesce(F.col("_x"), F.lit(0.0))).over(running))
           .withColumn("_s2", F.sum(F.coalesce(F.col("_x") * F.col("_x"), F.lit(0.0))).over(running)))
    full = (F.col("_rn") >= width) & (_span("_n", ordered, 0, width) == width)
    s1 = _span("_s1", ordered, 0, width)
    s2 = _span("_s2", ordered, 0, width)
    # the shift applies to the whole frame because the frame starts at or after the first value
    mean = F.coalesce(_infinite_mean(ordered, width), s1 / width + ref)
    var = (s2 - s1 * s1 / width) / (width - 1)
    return (tmp.withColumn(mean_col, F.when(full, mean))
            .withColumn(std_col, F.when(full, F.when(_infinite_mean(ordered, width).isNotNull(), float("nan"))
                                        .otherwise(F.sqrt(F.greatest(var, F.lit(0.0))))))
            .drop("_rn", "_x", "_n", "_s1", "_s2", "_up", "_down"))


def trailing_mean(df: DataFrame, partition_cols: list[str], order_col: str, value: str,
                  width: int, out_col: str) -> DataFrame:
    """Mean of ``value`` over the last ``width`` rows including the current one."""
    ordered, running = _windows(partition_cols, order_col)
    ref = F.first(_finite(value), ignorenulls=True).over(running)
    tmp = (_count_infinite(df, value, running).withColumn("_rn", F.row_number().over(ordered))
           .withColumn("_x", _finite(value) - ref)
           .withColumn("_n", F.sum(F.when(F.col(value).isNotNull(), 1).otherwise(0)).over(running))
           .withColumn("_s1", F.sum(F.coalesce(F.col("_x"), F.lit(0.0))).over(running)))
    full = (F.col("_rn") >= width) & (_span("_n", ordered, 0, width) == width)
    mean = F.coalesce(_infinite_mean(ordered, width), _span("_s1", ordered, 0, width) / width + ref)
    return tmp.withColumn(out_col, F.when(full, mean)).drop("_rn", "_x", "_n", "_s1", "_up", "_down")


def lags(df: DataFrame, partition_cols: list[str], order_col: str, value: str,
         offsets: list[int], name: str) -> DataFrame:
    """``name.format(k)`` = value ``k`` rows earlier (NULL when there is no such row)."""
    ordered = Window.partitionBy(*partition_cols).orderBy(order_col)
    for k in offsets:
        df = df.withColumn(name.format(k), F.lag(value, k).over(ordered))
    return df


def trailing_compound(df: DataFrame, partition_cols: list[str], order_col: str, value: str,
                      skip: int, length: int, out_col: str) -> DataFrame:
    """prod(1 + value) - 1 over rows [t - skip - length + 1, t - skip].

    Exact for any sign of ``1 + value``: the running sums carry log|1 + value|, the number of
    negative factors and the number of zero factors.
    """
    ordered, running = _windows(partition_cols, order_col)
    g = F.col(value) + 1.0
    tmp = (df.withColumn("_rn", F.row_number().over(ordered))
           .withColumn("_n", F.sum(F.when(F.col(value).isNotNull(), 1).otherwise(0)).over(running))
           .withColumn("_lg", F.sum(F.when(g != 0, F.log(F.abs(g))).otherwise(0.0)).over(running))
           .withColumn("_neg", F.sum(F.when(g < 0, 1).otherwise(0)).over(running))
           .withColumn("_zero", F.sum(F.when(g == 0, 1).otherwise(0)).over(running)))
    full = ((F.col("_rn") >= skip + length)
            & (_span("_n", ordered, skip, length) == length))
    sign = F.when(_span("_neg", ordered, skip, length) % 2 == 1, -1.0).otherwise(1.0)
    prod = F.when(_span("_zero", ordered, skip, length) > 0, F.lit(0.0)).otherwise(
        sign * F.exp(_span("_lg", ordered, skip, length)))
    return tmp.withColumn(out_col, F.when(full, prod - 1.0)).drop("_rn", "_n", "_lg", "_neg", "_zero")


def forward_compound_excess(df: DataFrame, partition_cols: list[str], order_col: str,
                            ret: str, rf: str, horizon: int, out_col: str) -> DataFrame:
    """prod(1 + ret + rf) / prod(1 + rf) - 1 over the next ``horizon`` rows (today excluded).

    NULL when fewer than ``horizon`` later rows exist, any ret or rf among them is NULL, or any
    1 + ret + rf <= 0.
    """
    if horizon <= 0:
        raise ValueError("the forward horizon must be a positive number of rows")
    ordered, running = _windows(partition_cols, order_col)
    gross = F.col(ret) + F.col(rf)
    step = F.when((gross > -1.0) & (F.col(rf) > -1.0), F.log1p(gross) - F.log1p(F.col(rf)))
    step = finite_or_null(step)  # an infinite return or rate leaves the ratio undefined
    tmp = (df.withColumn("_g", step)
           .withColumn("_n", F.sum(F.when(F.col("_g").isNotNull(), 1).otherwise(0)).over(running))
           .withColumn("_s", F.sum(F.coalesce(F.col("_g"), F.lit(0.0))).over(running)))
    ahead_n = F.lead("_n", horizon).over(ordered) - F.col("_n")
    ahead_s = F.lead("_s", horizon).over(ordered) - F.col("_s")
    return tmp.withColumn(out_col, F.when(ahead_n == horizon, F.expm1(ahead_s))).drop("_g", "_n", "_s")
