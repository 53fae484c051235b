"""Exact ranks within groups.

A cross-section, such as one date's scores, holds one row per asset. It is ranked in a window: one shuffle by
group, one sort, no join. A pooled group, such as all dates of a model, grows with the history and may hold
most rows of a table. Its distinct values are range-partitioned, so that a group spreads over many tasks, and
a small table of totals per partition turns local counts into global ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, shuffle_partitions


def average_rank(df: DataFrame, group_cols: list[str], value_col: str, out_col: str,
                 pooled: bool = False) -> DataFrame:
    """Add the 1-based ascending rank of ``value_col`` within each group; ties share their mean.

    Rows whose value is NULL must be removed first. ``pooled`` spreads each group over many tasks.
    """
    if pooled:
        return _spread_rank(df, group_cols, value_col, out_col)
    upto = Window.partitionBy(*group_cols).orderBy(value_col)  # the default frame ends with the last tie
    return df.withColumn(out_col, (F.rank().over(upto) + F.count(F.lit(1)).over(upto)) / 2.0)


def _spread_rank(df: DataFrame, group_cols: list[str], value_col: str, out_col: str) -> DataFrame:
    """Ties are counted first, so a value on a third of the rows is one row in the ranking step. The partitioned
    values are stored, so that a repeated task finds them in the same partitions."""
    ties = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_ties"))
    ranged = materialize(ties.repartitionByRange(shuffle_partitions(df.sparkSession), *group_cols, value_col)
                         .withColumn("_part", F.spark_partition_id()))
    earlier_parts = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part", *group_cols).agg(F.sum("_ties").alias("_total"))
               .select("_part", *group_cols, F.coalesce(F.sum("_total").over(earlier_parts), F.lit(0)).alias("_offset")))
    upto = Window.partitionBy("_part", *group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    ranks = (ranged.withColumn("_upto", F.sum("_ties").over(upto)).join(offsets, ["_part", *group_cols])
             .select(*group_cols, value_col,
                     (F.col("_offset") + F.col("_upto") - (F.col("_ties") - 1) / 2.0).alias(out_col)))
    return df.join(ranks, [*group_cols, value_col])


def row_positions(df: DataFrame, group_cols: list[str], order_cols: list[str],
                  out_col: str = "position") -> DataFrame:
    """Add the 1-based row number of a cross-section in ascending ``order_cols`` order (unique in a group)."""
    return df.withColumn(out_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)))
