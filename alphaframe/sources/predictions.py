"""Stored prediction runs: reload, validate, reshape wide model columns into a long score table,
and write runs partitioned by year."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import nan_to_null
from .schemas import PANEL_KEY
from .tables import conform

PRED_KEY = ["run_tag", "trade_date", "universe", "portfolio", "fold"]
SCORE_COLUMNS = ["model", "trade_date", "universe", "portfolio", "fold", "score"]


def prediction_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("pred_")]


def validate_prediction_store(df: DataFrame) -> list[str]:
    """Check the stored run's schema; returns its ``pred_`` columns."""
    conform(df, "pred_store", PRED_KEY)
    preds = prediction_columns(df)
    if not preds:
        raise KeyError("prediction store has no pred_ column (expected e.g. pred_ridge)")
    return preds


def long_scores(store: DataFrame, run: str = "run_a") -> DataFrame:
    """One row per model and (trade_date, universe, portfolio) of the run, NULL scores kept.

    A key repeated within the run gives one row: the mean of its non-NULL scores and the
    smallest fold. A model whose column is NULL on every row of the run is left out; the names of
    the others (at most one per ``pred_`` column) are sent to every task, so no task gets a whole model.
    """
    preds = validate_prediction_store(store)
    rows = store.where(F.col("run_tag") == F.lit(run))
    long = rows.unpivot(["trade_date", "universe", "portfolio", "fold"], preds, "model", "score")
    long = long.select(F.regexp_replace("model", "^pred_", "").alias("model"),
                       "trade_date", "universe", "portfolio", "fold",
                       nan_to_null(F.col("score")).alias("score"))
    merged = long.groupBy("model", "trade_date", "universe", "portfolio").agg(
        F.min("fold").alias("fold"), F.avg("score").alias("score"))
    present = long.groupBy("model").agg(F.count("score").alias("n")).where("n > 0").select("model")
    return merged.join(F.broadcast(present), "model", "left_semi").select(*SCORE_COLUMNS)


def score_models(scores: DataFrame) -> list[str]:
    """The model names of a long score table (one short list of names to the driver)."""
    return sorted(r["model"] for r in scores.select("model").distinct().collect())


def newest_runs(store: DataFrame) -> DataFrame:
    """One row per asset-day, from the run with the greatest tag that holds it.

    Where that run repeats the asset-day, each score is the mean of its known copies and the fold the
    smallest. The window and the aggregation share one shuffle by asset-day.
    """
    preds = validate_prediction_store(store)
    newest = F.max("run_tag").over(Window.partitionBy(*PANEL_KEY))
    return (store.withColumn("_newest", newest).where("run_tag = _newest").groupBy(*PANEL_KEY, "run_tag")
            .agg(F.min("fold").alias("fold"), *[F.avg(nan_to_null(F.col(c))).alias(c) for c in preds]))


def write_predictions(table: DataFrame, path: str) -> None:
    """Writes a prediction table partitioned by year to a folder that must not exist yet."""
    table.withColumn("year", F.year("trade_date")).write.partitionBy("year").parquet(path)


def read_predictions(spark: SparkSession, path: str, schema: StructType, key: list[str]) -> DataFrame:
    """Reads a written prediction table. Raises with the names of missing columns, or when a key repeats."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], schema)  # a table without rows has no files
    absent = [name for name in schema.names if name not in stored.columns]
    if absent:
        raise KeyError(f"the prediction table lacks {', '.join(absent)}")
    repeated = stored.groupBy(*key).count().where("count > 1").first()
    if repeated:
        raise ValueError(f"the prediction table repeats {repeated.asDict()}")
    return stored.select(schema.names)
