"""Data-quality audits of raw deliveries and stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import finite_or_null

KEY = ["universe", "trade_date", "portfolio"]


def return_quality_report(raw: DataFrame, late_days: int = 5) -> DataFrame:
    """Per universe: rows, records, keys, restated keys, bad values and late arrivals.

    Bad-value and late counts are over distinct records (copies of a record count once).
    """
    records = raw.groupBy("universe", "rec_id").agg(
        F.first("ret").alias("ret"), F.first("trade_date").alias("trade_date"),
        F.first("portfolio").alias("portfolio"),
        F.first("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("copies"))
    # the day in UTC, whatever the session's time zone
    loaded_on = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    per_rec = records.groupBy("universe").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("ret").isNull(), 1)).alias("n_null"),
        F.count(F.when(F.isnan("ret"), 1)).alias("n_nan"),
        F.count(F.when(F.abs("ret") == float("inf"), 1)).alias("n_inf"),
        F.count(F.when(F.datediff(loaded_on, F.col("trade_date")) > late_days, 1))
        .alias("n_late"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
    keys = records.groupBy("universe", "trade_date", "portfolio").agg(
        F.count(F.lit(1)).alias("n_rec")).groupBy("universe").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(F.col("n_rec") > 1, 1)).alias("n_redelivered"))
    out = per_rec.join(keys, "universe")
    return out.select("universe", F.col("n_rows").cast("long"), "n_records", "n_keys",
                      F.col("n_redelivered").cast("long"), F.col("n_null").cast("long"),
                      F.col("n_nan").cast("long"), F.col("n_inf").cast("long"),
                      F.col("n_late").cast("long"), "first_loaded", "last_loaded")


def restatements(raw: DataFrame) -> DataFrame:
    """Every key delivered under more than one record: first and final value and arrival."""
    order = F.struct("loaded_at", "rec_id")
    value = F.struct(finite_or_null(F.col("ret")).alias("ret"), F.col("loaded_at"))
    agg = raw.groupBy(*KEY).agg(
        F.min_by(value, order).alias("_first"), F.max_by(value, order).alias("_final"),
        F.count_distinct("rec_id").alias("n_deliveries"))
    return agg.where(F.col("n_deliveries") > 1).select(
        *KEY, F.col("_first.ret").alias("first_ret"), F.col("_final.ret").alias("final_ret"),
        F.col("_first.loaded_at").alias("first_loaded"),
        F.col("_final.loaded_at").alias("final_loaded"), "n_deliveries",
        (~F.col("_first.ret").eqNullSafe(F.col("_final.ret"))).alias("changed"))


def duplicate_prediction_keys(store: DataFrame) -> DataFrame:
    """Asset-days scored more than once within a run; n_versions counts distinct contents."""
    preds = [c for c in store.columns if c.startswith("pred_")]
    content = F.struct("fold", *preds)
    agg = store.groupBy("run_tag", "trade_date", "universe", "portfolio").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(content).alias("n_versions"))
    return agg.where(F.col("n_rows") > 1)
