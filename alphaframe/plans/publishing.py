"""Publishing stored research runs as one prediction table with realised outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.features import forward_target
from ..session import scratch_path
from ..sources.predictions import newest_runs, prediction_columns, read_predictions, write_predictions
from ..sources.schemas import PANEL_KEY
from ..sources.tables import read_table
from . import inputs
from .inputs import CLEAN_FACTORS_SQL, CLEAN_RETURNS_SQL, FORWARD_TARGET_SQL


def publish_predictions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Writes one row per asset-day of all stored runs, the newest run winning, and returns the table as
    read back. ``actual`` is the 21-day forward excess return. ``path`` must not exist yet; by default it
    is a new folder beside the other job tables."""
    newest = newest_runs(read_table(spark, root, "pred_store"))
    outcomes = forward_target(inputs.returns(spark, root), inputs.factors(spark, root), out_col="actual")
    table = newest.join(outcomes, PANEL_KEY, "left").select(
        "trade_date", "universe", "portfolio", "run_tag", "fold", "actual", *prediction_columns(newest))
    path = path or scratch_path(spark, "published_predictions")
    write_predictions(table, path)
    return read_predictions(spark, path, table.schema, PANEL_KEY)


PUBLISH_PREDICTIONS_SQL = "WITH " + CLEAN_RETURNS_SQL + "," + CLEAN_FACTORS_SQL + "," + FORWARD_TARGET_SQL + """,
newest AS (SELECT trade_date, universe, portfolio, max(run_tag) AS run_tag FROM pred_store GROUP BY ALL),
merged AS (
  SELECT trade_date, universe, portfolio, run_tag, min(fold) AS fold,
         avg(pred_ridge) FILTER (WHERE NOT isnan(pred_ridge)) AS pred_ridge,
         avg(pred_rf) FILTER (WHERE NOT isnan(pred_rf)) AS pred_rf,
         avg(pred_nn) FILTER (WHERE NOT isnan(pred_nn)) AS pred_nn,
         avg(pred_xgb) FILTER (WHERE NOT isnan(pred_xgb)) AS pred_xgb
  FROM pred_store SEMI JOIN newest USING (trade_date, universe, portfolio, run_tag) GROUP BY ALL)
SELECT m.trade_date, m.universe, m.portfolio, m.run_tag, m.fold, t.target AS actual,
       m.pred_ridge, m.pred_rf, m.pred_nn, m.pred_xgb
FROM merged m LEFT JOIN target t USING (trade_date, universe, portfolio)"""
