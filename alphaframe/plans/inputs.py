"""Shared inputs of the research queries, built from one data folder.

Each query function in :mod:`alphaframe.plans` takes ``(spark, root)``: ``root`` is the folder
holding the raw tables. These helpers build the common intermediate tables (clean returns,
factors, targets, scores) as lazy plans; Catalyst prunes what a query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features
from ..operators.features import feature_panel, forward_target
from ..sources.clean import clean_factors, clean_returns
from ..sources.predictions import long_scores
from ..session import materialize
from ..sources.tables import read_table


def raw_returns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "port_returns")


def returns(spark: SparkSession, root: str, since=None) -> DataFrame:
    """Clean returns. ``since`` (a date) keeps only deliveries for later trade dates; the
    filter reaches the Parquet scan. Only forward-looking computations may use it."""
    raw = raw_returns(spark, root)
    if since is not None:
        raw = raw.where(F.col("trade_date") >= F.lit(since))
    return clean_returns(raw)


def factors(spark: SparkSession, root: str) -> DataFrame:
    return clean_factors(read_table(spark, root, "factor_daily"))


def panel(spark: SparkSession, root: str) -> DataFrame:
    return feature_panel(returns(spark, root), factors(spark, root))


def panel_with_target(spark: SparkSession, root: str) -> DataFrame:
    """The feature panel with its 21-day target. Every delivered date is one of the clean panel."""
    dates = raw_returns(spark, root).select("trade_date").distinct()
    return features.panel_with_target(returns(spark, root), factors(spark, root), dates)


def scores(spark: SparkSession, root: str, run: str = "run_a") -> DataFrame:
    return long_scores(read_table(spark, root, "pred_store"), run)


def earliest_date(df: DataFrame):
    """The earliest trade date of a table (a single value to the driver)."""
    return df.agg(F.min("trade_date")).first()[0]


def scored(spark: SparkSession, root: str, run: str = "run_a", horizon: int = 21) -> DataFrame:
    """Scores with their forward target (NULL where the asset-day has no clean row).

    The target looks only forward, so deliveries dated before the run's first scoring date
    cannot change it: they are skipped at the scan. The joined table is materialised once,
    since every signal query ranks it several times.
    """
    s = materialize(scores(spark, root, run))
    start = earliest_date(s)
    tgt = forward_target(returns(spark, root, since=start), factors(spark, root), horizon)
    return materialize(s.join(tgt, on=["trade_date", "universe", "portfolio"], how="left"))


# Reference SQL (DuckDB, over views named after the raw tables) for the shared inputs above.
# Query modules prepend these CTEs to their own reference SQL; tests compare each query with it.

CLEAN_RETURNS_SQL = """
clean AS (
  SELECT universe, trade_date, portfolio,
         CASE WHEN isnan(ret) OR isinf(ret) THEN NULL ELSE ret END AS ret,
         rec_id, loaded_at, n_deliveries
  FROM (
    SELECT p.*, row_number() OVER (PARTITION BY universe, trade_date, portfolio
                                   ORDER BY loaded_at DESC, rec_id DESC) AS rn
    FROM port_returns p) w
  JOIN (SELECT universe, trade_date, portfolio, count(DISTINCT rec_id) AS n_deliveries
        FROM port_returns GROUP BY ALL) c USING (universe, trade_date, portfolio)
  WHERE rn = 1)"""

CLEAN_FACTORS_SQL = """
factors AS (
  SELECT trade_date,
         CASE WHEN isnan(mkt_rf) THEN NULL ELSE mkt_rf END AS mkt_rf,
         CASE WHEN isnan(smb) THEN NULL ELSE smb END AS smb,
         CASE WHEN isnan(hml) THEN NULL ELSE hml END AS hml,
         CASE WHEN isnan(rmw) THEN NULL ELSE rmw END AS rmw,
         CASE WHEN isnan(cma) THEN NULL ELSE cma END AS cma,
         CASE WHEN isnan(umd) THEN NULL ELSE umd END AS umd,
         CASE WHEN isnan(rf) THEN NULL ELSE rf END AS rf,
         published_at, n_prints
  FROM (SELECT f.*, row_number() OVER (PARTITION BY trade_date ORDER BY published_at DESC) AS rn,
               count(*) OVER (PARTITION BY trade_date) AS n_prints
        FROM factor_daily f)
  WHERE rn = 1)"""

FORWARD_TARGET_SQL = """
target_steps AS (
  SELECT c.universe, c.trade_date, c.portfolio,
         CASE WHEN c.ret + f.rf > -1 AND f.rf > -1 THEN ln(1 + c.ret + f.rf) - ln(1 + f.rf) END AS g
  FROM clean c LEFT JOIN factors f USING (trade_date)),
target AS (
  SELECT universe, trade_date, portfolio,
         CASE WHEN count(g) OVER w = 21 THEN exp(sum(g) OVER w) - 1 END AS target
  FROM target_steps
  WINDOW w AS (PARTITION BY universe, portfolio ORDER BY trade_date
               ROWS BETWEEN 1 FOLLOWING AND 21 FOLLOWING))"""

MODEL_SCORES_SQL = """
scores_long AS (
  SELECT 'ridge' AS model, trade_date, universe, portfolio, fold, pred_ridge AS score
  FROM pred_store WHERE run_tag = 'run_a'
  UNION ALL SELECT 'rf', trade_date, universe, portfolio, fold, pred_rf
  FROM pred_store WHERE run_tag = 'run_a'
  UNION ALL SELECT 'nn', trade_date, universe, portfolio, fold, pred_nn
  FROM pred_store WHERE run_tag = 'run_a'
  UNION ALL SELECT 'xgb', trade_date, universe, portfolio, fold, pred_xgb
  FROM pred_store WHERE run_tag = 'run_a'),
scores_merged AS (
  SELECT model, trade_date, universe, portfolio, min(fold) AS fold,
         avg(CASE WHEN isnan(score) OR isinf(score) THEN NULL ELSE score END) AS score
  FROM scores_long GROUP BY ALL),
scores AS (
  SELECT * FROM scores_merged
  WHERE model IN (SELECT model FROM scores_merged GROUP BY model HAVING count(score) > 0))"""

SCORED_SQL = ("WITH " + CLEAN_RETURNS_SQL + "," + CLEAN_FACTORS_SQL + "," + FORWARD_TARGET_SQL
              + "," + MODEL_SCORES_SQL + """,
scored AS (SELECT s.*, t.target FROM scores s LEFT JOIN target t
           USING (trade_date, universe, portfolio))""")


def spearman_sql(source: str, group_cols: str, name: str) -> str:
    """CTEs ``<name>_ranked`` and ``<name>``: Spearman IC of score and target per group."""
    return f"""
{name}_pairs AS (SELECT * FROM {source} WHERE score IS NOT NULL AND target IS NOT NULL),
{name}_ranked AS (
  SELECT *,
    rank() OVER (PARTITION BY {group_cols} ORDER BY score)
      + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2.0 AS score_rank,
    rank() OVER (PARTITION BY {group_cols} ORDER BY target)
      + (count(*) OVER (PARTITION BY {group_cols}, target) - 1) / 2.0 AS target_rank
  FROM {name}_pairs),
{name}_sums AS (
  SELECT {group_cols}, count(*) AS n_pairs,
    sum(CAST(CAST(2 * score_rank AS BIGINT) * CAST(2 * target_rank AS BIGINT) AS HUGEINT))
      - CAST(count(*) AS HUGEINT) * (count(*) + 1) * (count(*) + 1) AS sxy,
    sum(CAST(CAST(2 * score_rank AS BIGINT) * CAST(2 * score_rank AS BIGINT) AS HUGEINT))
      - CAST(count(*) AS HUGEINT) * (count(*) + 1) * (count(*) + 1) AS sxx,
    sum(CAST(CAST(2 * target_rank AS BIGINT) * CAST(2 * target_rank AS BIGINT) AS HUGEINT))
      - CAST(count(*) AS HUGEINT) * (count(*) + 1) * (count(*) + 1) AS syy
  FROM {name}_ranked GROUP BY {group_cols}),
{name} AS (
  SELECT {group_cols},
    CASE WHEN n_pairs >= 2 AND sxx > 0 AND syy > 0
         THEN greatest(-1.0, least(1.0, CAST(sxy AS DOUBLE)
              / (sqrt(CAST(sxx AS DOUBLE)) * sqrt(CAST(syy AS DOUBLE))))) END AS ic,
    n_pairs
  FROM {name}_sums)"""
