"""Clean panel tables from raw deliveries: the latest delivery of each key wins.

``clean_returns`` and ``clean_factors`` are the batch form of the ingestion jobs; the streaming
job in :mod:`alphaframe.streaming.ingest` keeps the same table up to date incrementally and is
tested to agree with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import finite_or_null, nan_to_null
from .schemas import FACTOR_COLUMNS, PANEL_KEY
from .tables import conform
from .versions import VersionedTable

CLEAN_RETURN_COLUMNS = ["universe", "trade_date", "portfolio", "ret", "rec_id", "loaded_at",
                        "n_deliveries"]


def latest_delivery(raw: DataFrame) -> DataFrame:
    """One row per (universe, trade_date, portfolio): the winning delivery and its key stats.

    The winner has the latest ``loaded_at``, ties broken by the largest ``rec_id``. Identical
    copies (same ``rec_id``) count once in ``n_deliveries``. Deliveries are shuffled once, by key; copies are
    then reduced to one row per record, and records to one row per key, where they lie.
    """
    raw = conform(raw, "port_returns", ["rec_id", *PANEL_KEY, "ret", "loaded_at"])
    records = (raw.select(*PANEL_KEY, "rec_id", "loaded_at", "ret").repartition(*PANEL_KEY)
               .groupBy(*PANEL_KEY, "rec_id").agg(F.max("loaded_at").alias("loaded_at"), F.max("ret").alias("ret")))
    return records.groupBy(*PANEL_KEY).agg(
        F.max_by(F.struct("ret", "rec_id", "loaded_at"), F.struct("loaded_at", "rec_id")).alias("_w"),
        F.count(F.lit(1)).alias("n_deliveries"))


def clean_returns(raw: DataFrame) -> DataFrame:
    """The clean return panel: one row per key, non-finite returns as NULL.

    Late deliveries are kept whatever their age and a later restatement replaces an earlier
    value even when the new value is NULL. Percent-unit values are left as delivered.
    """
    return latest_delivery(raw).select(
        *PANEL_KEY,
        finite_or_null(F.col("_w.ret")).alias("ret"),
        F.col("_w.rec_id").alias("rec_id"),
        F.col("_w.loaded_at").alias("loaded_at"),
        "n_deliveries",
    )


def clean_factors(raw: DataFrame) -> DataFrame:
    """The clean daily factor table: the latest print of each date, NaN as NULL (a print's
    values are published numbers, so only NaN marks a missing one).

    NULL values are not filled from other prints or dates; non-trading dates are kept.
    """
    cols = FACTOR_COLUMNS + ["rf"]
    raw = conform(raw, "factor_daily", ["trade_date", "published_at", *cols])
    w = (raw.groupBy("trade_date")
         .agg(F.max_by(F.struct(*cols, "published_at"), F.col("published_at")).alias("_w"),
              F.count(F.lit(1)).alias("n_prints")))
    return w.select("trade_date",
                    *[nan_to_null(F.col(f"_w.{c}")).alias(c) for c in cols],
                    F.col("_w.published_at").alias("published_at"), "n_prints")


def panel_dates(panel: DataFrame) -> DataFrame:
    """Distinct trade dates of a panel."""
    return panel.select("trade_date").distinct()


CLEAN_FACTOR_COLUMNS = ["trade_date", *FACTOR_COLUMNS, "rf", "published_at", "n_prints"]


def upsert_factor_table(prints: DataFrame, table: str) -> DataFrame:
    """Merge factor prints into the stored clean factor table at ``table`` and return it.

    Per date the stored row is replaced only by a later print (larger ``published_at``). The table
    remembers when each counted print was published, so loading the same prints again changes nothing. Only the years
    that the new prints touch are written anew, and they replace the old ones all at once.
    """
    spark = prints.sparkSession
    counted = prints.groupBy("trade_date").agg(F.collect_set("published_at").alias("printed"))
    fresh = clean_factors(prints).join(counted, "trade_date").withColumn("year", F.year("trade_date"))
    years = [r[0] for r in fresh.select("year").distinct().collect()]
    table = VersionedTable(spark, table)
    stored = table.read(years)
    merged = fresh
    if stored is not None:
        both = stored.select(*CLEAN_FACTOR_COLUMNS, "printed").withColumn("year", F.year("trade_date")).unionByName(fresh)
        cols = FACTOR_COLUMNS + ["rf"]
        merged = (both.groupBy("trade_date", "year")
                  .agg(F.max_by(F.struct(*cols, "published_at"), F.col("published_at")).alias("_w"),
                       F.array_distinct(F.flatten(F.collect_list("printed"))).alias("printed"))
                  .select("trade_date", *[F.col(f"_w.{c}").alias(c) for c in cols],
                          F.col("_w.published_at").alias("published_at"),
                          F.size("printed").cast("long").alias("n_prints"), "printed", "year"))
    if years:
        table.replace(merged.withColumnRenamed("year", "part"), years)
    rows = table.read()
    return (fresh if rows is None else rows).select(*CLEAN_FACTOR_COLUMNS)
