"""Panel research queries: clean tables, features, targets, calendar, folds and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import folds as fl
from ..operators import quality as qa
from ..operators import stats as st
from ..operators.features import (PANEL_COLUMNS, asset_features as asset_feature_op,
                                  factor_features as factor_feature_op, forward_target)
from ..session import job_root, materialize, scratch_path
from ..sources.predictions import long_scores
from ..sources.reports import report_ends, write_report
from ..sources.tables import read_table
from . import inputs
from .inputs import CLEAN_FACTORS_SQL, CLEAN_RETURNS_SQL, FORWARD_TARGET_SQL, MODEL_SCORES_SQL


def clean_factor_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the clean daily factor table (latest print of each date, with the number of prints)
    to ``table`` (a fresh folder below the job root by default), replacing a date's row only
    when a later print arrives, and return the stored table."""
    from ..sources.clean import upsert_factor_table
    job_root(spark)
    return upsert_factor_table(read_table(spark, root, "factor_daily"),
                               table or scratch_path(spark, "factor_table"))


def model_scores(spark: SparkSession, root: str, run: str = "run_a") -> DataFrame:
    """A stored prediction run as one long table of (model, asset-day) scores."""
    return long_scores(read_table(spark, root, "pred_store"), run)


def forward_excess_return(spark: SparkSession, root: str, horizon: int = 21) -> DataFrame:
    """21-trading-day forward excess return of every clean asset-day (the model target)."""
    return forward_target(inputs.returns(spark, root), inputs.factors(spark, root), horizon)


def feature_panel(spark: SparkSession, root: str) -> DataFrame:
    """The causal feature panel: factor levels and windows joined to asset windows."""
    return inputs.panel(spark, root)


def factor_features(spark: SparkSession, root: str) -> DataFrame:
    """Date-level factor features on the dates that have clean returns."""
    dates = inputs.returns(spark, root).select("trade_date").distinct()
    return factor_feature_op(inputs.factors(spark, root), dates)


def asset_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-asset lags, trailing 252-day mean and volatility, and 12-1 momentum."""
    clean = inputs.returns(spark, root).select("universe", "trade_date", "portfolio", "ret")
    return asset_feature_op(clean).drop("ret")


def trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trade dates of the clean panel with a 0-based ordinal."""
    return st.trading_calendar(inputs.returns(spark, root))


def calendar_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Which dates the return panel and the factor table each carry."""
    return st.calendar_alignment(inputs.returns(spark, root), read_table(spark, root, "factor_daily"))


def _panel_calendar(spark: SparkSession, root: str):
    panel = inputs.panel(spark, root)
    return panel, fl.ordinal_calendar(panel.select("trade_date"))


def walk_forward_splits(spark: SparkSession, root: str, spec: fl.SplitSpec = fl.SplitSpec()) -> DataFrame:
    """Rolling purged folds over the feature panel's trading days."""
    _, cal = _panel_calendar(spark, root)
    return fl.walk_forward_splits(cal, spec)


def assign_folds(spark: SparkSession, root: str, spec: fl.SplitSpec = fl.SplitSpec()) -> DataFrame:
    """Each feature-panel row's role in every fold whose windows cover its date."""
    panel, cal = _panel_calendar(spark, root)
    return fl.assign_folds(panel, fl.fold_roles(cal, spec))


def fold_audit(spark: SparkSession, root: str, spec: fl.SplitSpec = fl.SplitSpec()) -> DataFrame:
    """Distinct days and date bounds per role of each fold, and their time order."""
    panel, cal = _panel_calendar(spark, root)
    roles = fl.fold_roles(cal, spec).join(panel.select("trade_date").distinct(), "trade_date",
                                          "left_semi")
    return fl.fold_audit(roles)


def refit_rows(spark: SparkSession, root: str, spec: fl.SplitSpec = fl.SplitSpec()) -> DataFrame:
    """Train and validation rows of each fold with a known target: the final refit rows."""
    rows = materialize(inputs.panel_with_target(spark, root).select("universe", "trade_date", "portfolio", "target"))
    roles = fl.fold_roles(fl.ordinal_calendar(rows.select("trade_date")), spec).where(F.col("role") != "test")
    return (rows.where(F.col("target").isNotNull()).join(F.broadcast(roles), "trade_date")  # as long as the calendar
            .select("fold", "universe", "trade_date", "portfolio", "role", "target"))


def panel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count, column count and date span of the feature panel."""
    panel = inputs.panel(spark, root)
    return panel.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.lit(len(panel.columns)).cast("long").alias("n_columns"),
                     F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"))


def panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Date span, dates, assets, rows and missing returns per universe and overall."""
    return st.panel_coverage(inputs.returns(spark, root))


def cross_section_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of the number of assets observed per trading day."""
    return st.cross_section_profile(inputs.returns(spark, root))


def thinnest_dates(spark: SparkSession, root: str) -> DataFrame:
    """The ten trading days with the fewest assets observed."""
    return st.thinnest_dates(inputs.returns(spark, root))


def _return_stats(spark: SparkSession, root: str) -> DataFrame:
    return st.return_stats(inputs.returns(spark, root))


def return_stats(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Per-asset distribution statistics of daily excess returns, written as a CSV report with a
    header line, sorted by asset, to the new folder ``out_path`` (below the job root by default) and
    returned as read back from that report."""
    stats = _return_stats(spark, root)
    path = out_path or scratch_path(spark, "return_stats")
    write_report(stats, path, ["universe", "portfolio"])
    return spark.read.schema(stats.schema).option("header", True).csv(path)


def return_stats_ends(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The first and last ``n`` assets of the return statistics, for a look at the report without its middle."""
    return report_ends(_return_stats(spark, root), ["universe", "portfolio"], n)


def return_stats_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cross-asset min, max, mean and spread of each return statistic."""
    return st.return_stats_summary(_return_stats(spark, root))


def size_value_labels(spark: SparkSession, root: str) -> DataFrame:
    """Size and value bucket of every asset label."""
    return st.size_value_labels(read_table(spark, root, "port_returns"))


def size_value_grid(spark: SparkSession, root: str, annualize: bool = False) -> DataFrame:
    """Mean daily excess return per size-by-value cell (the heat-map data)."""
    return st.size_value_grid(inputs.returns(spark, root), annualize)


def size_value_marginals(spark: SparkSession, root: str, annualize: bool = False) -> DataFrame:
    """Mean return by size bucket and by value bucket, as means of cell means."""
    return st.size_value_marginals(size_value_grid(spark, root, annualize))


def return_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeats, restatements, bad values and late arrivals of raw deliveries per universe."""
    return qa.return_quality_report(read_table(spark, root, "port_returns"))


def restatements(spark: SparkSession, root: str) -> DataFrame:
    """Every return delivered more than once, with first and final value and arrival."""
    return qa.restatements(read_table(spark, root, "port_returns"))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Asset-days scored more than once within the same stored run."""
    return qa.duplicate_prediction_keys(read_table(spark, root, "pred_store"))


# Reference SQL of the panel queries (DuckDB).

INGEST_FACTORS_SQL = "WITH " + CLEAN_FACTORS_SQL + "\nSELECT * FROM factors"

MODEL_SCORES_QUERY_SQL = "WITH " + MODEL_SCORES_SQL + "\nSELECT * FROM scores"

FORWARD_EXCESS_RETURN_SQL = ("WITH " + CLEAN_RETURNS_SQL + "," + CLEAN_FACTORS_SQL + ","
                             + FORWARD_TARGET_SQL + "\nSELECT * FROM target")

TRADING_CALENDAR_SQL = "WITH " + CLEAN_RETURNS_SQL + """
SELECT trade_date, row_number() OVER (ORDER BY trade_date) - 1 AS t
FROM (SELECT DISTINCT trade_date FROM clean)"""

CALENDAR_ALIGNMENT_SQL = "WITH " + CLEAN_RETURNS_SQL + """,
r AS (SELECT trade_date, count(*) AS n_assets FROM clean GROUP BY trade_date),
f AS (SELECT DISTINCT trade_date FROM factor_daily)
SELECT coalesce(r.trade_date, f.trade_date) AS trade_date,
       r.trade_date IS NOT NULL AS in_returns, f.trade_date IS NOT NULL AS in_factors,
       r.trade_date IS NOT NULL AND f.trade_date IS NOT NULL AS common,
       coalesce(r.n_assets, 0) AS n_assets
FROM r FULL OUTER JOIN f ON r.trade_date = f.trade_date"""

RETURN_STATS_CTE_SQL = "WITH " + CLEAN_RETURNS_SQL + """,
m AS (SELECT universe, portfolio, count(ret) AS n, avg(ret) AS mu, stddev_samp(ret) AS sd,
             min(ret) AS lo, max(ret) AS hi FROM clean GROUP BY ALL),
c AS (SELECT m.universe, m.portfolio, avg(power(ret - mu, 2)) AS m2,
             avg(power(ret - mu, 3)) AS m3, avg(power(ret - mu, 4)) AS m4
      FROM clean JOIN m USING (universe, portfolio) GROUP BY ALL),
stats AS (
  SELECT universe, portfolio, n AS n_obs, mu AS mean, CASE WHEN n >= 2 THEN sd END AS std,
         lo AS min, hi AS max,
         CASE WHEN n >= 3 THEN CASE WHEN m2 = 0 THEN 0.0
              ELSE m3 / power(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END END AS skew,
         CASE WHEN n >= 4 THEN CASE WHEN m2 = 0 THEN 0.0
              ELSE ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END END
           AS excess_kurtosis
  FROM m JOIN c USING (universe, portfolio))"""

RETURN_STATS_SQL = RETURN_STATS_CTE_SQL + "\nSELECT * FROM stats"

RETURN_STATS_SUMMARY_SQL = RETURN_STATS_CTE_SQL + """
SELECT stat, min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_samp(v) AS std FROM (
  SELECT 'n_obs' AS stat, CAST(n_obs AS DOUBLE) AS v FROM stats UNION ALL
  SELECT 'mean', mean FROM stats UNION ALL SELECT 'std', std FROM stats UNION ALL
  SELECT 'min', min FROM stats UNION ALL SELECT 'max', max FROM stats UNION ALL
  SELECT 'skew', skew FROM stats UNION ALL SELECT 'excess_kurtosis', excess_kurtosis FROM stats)
GROUP BY stat"""

SIZE_VALUE_LABELS_SQL = """
SELECT DISTINCT universe, portfolio, split_part(portfolio, ' ', 1) AS size_port,
       CASE WHEN strpos(portfolio, ' ') > 0 THEN split_part(portfolio, ' ', 2) END AS value_port
FROM port_returns"""

SIZE_VALUE_GRID_SQL = "WITH " + CLEAN_RETURNS_SQL + """,
a AS (SELECT universe, portfolio, avg(ret) AS m FROM clean GROUP BY ALL HAVING avg(ret) IS NOT NULL)
SELECT split_part(portfolio, ' ', 1) AS size_port,
       CASE WHEN strpos(portfolio, ' ') > 0 THEN split_part(portfolio, ' ', 2) END AS value_port,
       avg(m) AS mean_ret, count(*) AS n_assets
FROM a GROUP BY ALL"""

SIZE_VALUE_MARGINALS_SQL = ("WITH " + CLEAN_RETURNS_SQL + """,
a AS (SELECT universe, portfolio, avg(ret) AS m FROM clean GROUP BY ALL HAVING avg(ret) IS NOT NULL),
grid AS (
  SELECT split_part(portfolio, ' ', 1) AS size_port,
         CASE WHEN strpos(portfolio, ' ') > 0 THEN split_part(portfolio, ' ', 2) END AS value_port,
         avg(m) AS mean_ret, count(*) AS n_assets
  FROM a GROUP BY ALL)
SELECT 'size' AS dimension, size_port AS label, avg(mean_ret) AS mean_ret, count(*) AS n_cells
FROM grid GROUP BY size_port
UNION ALL
SELECT 'value', value_port, avg(mean_ret), count(*) FROM grid WHERE value_port IS NOT NULL
GROUP BY value_port""")

PANEL_COVERAGE_SQL = "WITH " + CLEAN_RETURNS_SQL + """
SELECT universe, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(DISTINCT trade_date) AS n_dates, count(DISTINCT (universe, portfolio)) AS n_assets,
       count(*) AS n_rows, count(*) - count(ret) AS n_missing_ret
FROM clean GROUP BY ROLLUP (universe)"""

CROSS_SECTION_PROFILE_SQL = "WITH " + CLEAN_RETURNS_SQL + """,
m AS (SELECT trade_date, CAST(count(*) AS DOUBLE) AS m FROM clean GROUP BY trade_date)
SELECT count(*) AS n_dates, avg(m) AS mean, stddev_samp(m) AS std, min(m) AS min,
       quantile_cont(m, 0.25) AS p25, quantile_cont(m, 0.5) AS p50,
       quantile_cont(m, 0.75) AS p75, max(m) AS max FROM m"""

THINNEST_DATES_SQL = "WITH " + CLEAN_RETURNS_SQL + """
SELECT trade_date, count(*) AS n_assets FROM clean GROUP BY trade_date
ORDER BY n_assets, trade_date LIMIT 10"""

RETURN_QUALITY_REPORT_SQL = """
WITH rec AS (SELECT universe, rec_id, any_value(ret) AS ret, any_value(trade_date) AS trade_date,
                    any_value(portfolio) AS portfolio,
                    any_value(loaded_at) AS loaded_at, count(*) AS copies
             FROM port_returns GROUP BY universe, rec_id),
keys AS (SELECT universe, count(*) AS n_keys, count(*) FILTER (WHERE n > 1) AS n_redelivered
         FROM (SELECT universe, trade_date, portfolio, count(*) AS n FROM rec GROUP BY ALL)
         GROUP BY universe)
SELECT universe, sum(copies) AS n_rows, count(*) AS n_records, any_value(n_keys) AS n_keys,
       any_value(n_redelivered) AS n_redelivered,
       count(*) FILTER (WHERE ret IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(ret)) AS n_nan,
       count(*) FILTER (WHERE isinf(ret)) AS n_inf,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - trade_date > 5) AS n_late,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM rec JOIN keys USING (universe) GROUP BY universe"""

RESTATEMENTS_SQL = """
WITH d AS (
  SELECT DISTINCT rec_id, universe, trade_date, portfolio, loaded_at,
         CASE WHEN isnan(ret) OR isinf(ret) THEN NULL ELSE ret END AS ret FROM port_returns),
o AS (SELECT *, row_number() OVER (PARTITION BY universe, trade_date, portfolio
                                   ORDER BY loaded_at, rec_id) AS rn_first,
             row_number() OVER (PARTITION BY universe, trade_date, portfolio
                                ORDER BY loaded_at DESC, rec_id DESC) AS rn_last,
             count(*) OVER (PARTITION BY universe, trade_date, portfolio) AS n
      FROM d)
SELECT f.universe, f.trade_date, f.portfolio, f.ret AS first_ret, l.ret AS final_ret,
       f.loaded_at AS first_loaded, l.loaded_at AS final_loaded, f.n AS n_deliveries,
       f.ret IS DISTINCT FROM l.ret AS changed
FROM o f JOIN o l USING (universe, trade_date, portfolio)
WHERE f.rn_first = 1 AND l.rn_last = 1 AND f.n > 1"""

DUPLICATE_KEYS_SQL = """
SELECT run_tag, trade_date, universe, portfolio, count(*) AS n_rows,
       count(DISTINCT (fold, pred_ridge, pred_rf, pred_nn, pred_xgb)) AS n_versions
FROM pred_store GROUP BY ALL HAVING count(*) > 1"""

FACTOR_FEATURES_CTE_SQL = "WITH " + CLEAN_RETURNS_SQL + "," + CLEAN_FACTORS_SQL + """,
fdates AS (SELECT * FROM factors WHERE trade_date IN (SELECT trade_date FROM clean)),
ff AS (
  SELECT trade_date,
  mkt_rf,
  CASE WHEN count(mkt_rf) OVER w21 = 21 THEN avg(mkt_rf) OVER w21 END AS mkt_rf_ma21,
  lag(mkt_rf, 21) OVER o AS mkt_rf_lag21, lag(mkt_rf, 63) OVER o AS mkt_rf_lag63,
  lag(mkt_rf, 126) OVER o AS mkt_rf_lag126, lag(mkt_rf, 252) OVER o AS mkt_rf_lag252,
  CASE WHEN count(mkt_rf) OVER w252 = 252 THEN avg(mkt_rf) OVER w252 END AS mkt_rf_roll252_mean,
  CASE WHEN count(mkt_rf) OVER w252 = 252 THEN stddev_samp(mkt_rf) OVER w252 END AS mkt_rf_roll252_std,
  smb,
  CASE WHEN count(smb) OVER w21 = 21 THEN avg(smb) OVER w21 END AS smb_ma21,
  lag(smb, 21) OVER o AS smb_lag21, lag(smb, 63) OVER o AS smb_lag63,
  lag(smb, 126) OVER o AS smb_lag126, lag(smb, 252) OVER o AS smb_lag252,
  CASE WHEN count(smb) OVER w252 = 252 THEN avg(smb) OVER w252 END AS smb_roll252_mean,
  CASE WHEN count(smb) OVER w252 = 252 THEN stddev_samp(smb) OVER w252 END AS smb_roll252_std,
  hml,
  CASE WHEN count(hml) OVER w21 = 21 THEN avg(hml) OVER w21 END AS hml_ma21,
  lag(hml, 21) OVER o AS hml_lag21, lag(hml, 63) OVER o AS hml_lag63,
  lag(hml, 126) OVER o AS hml_lag126, lag(hml, 252) OVER o AS hml_lag252,
  CASE WHEN count(hml) OVER w252 = 252 THEN avg(hml) OVER w252 END AS hml_roll252_mean,
  CASE WHEN count(hml) OVER w252 = 252 THEN stddev_samp(hml) OVER w252 END AS hml_roll252_std,
  rmw,
  CASE WHEN count(rmw) OVER w21 = 21 THEN avg(rmw) OVER w21 END AS rmw_ma21,
  lag(rmw, 21) OVER o AS rmw_lag21, lag(rmw, 63) OVER o AS rmw_lag63,
  lag(rmw, 126) OVER o AS rmw_lag126, lag(rmw, 252) OVER o AS rmw_lag252,
  CASE WHEN count(rmw) OVER w252 = 252 THEN avg(rmw) OVER w252 END AS rmw_roll252_mean,
  CASE WHEN count(rmw) OVER w252 = 252 THEN stddev_samp(rmw) OVER w252 END AS rmw_roll252_std,
  cma,
  CASE WHEN count(cma) OVER w21 = 21 THEN avg(cma) OVER w21 END AS cma_ma21,
  lag(cma, 21) OVER o AS cma_lag21, lag(cma, 63) OVER o AS cma_lag63,
  lag(cma, 126) OVER o AS cma_lag126, lag(cma, 252) OVER o AS cma_lag252,
  CASE WHEN count(cma) OVER w252 = 252 THEN avg(cma) OVER w252 END AS cma_roll252_mean,
  CASE WHEN count(cma) OVER w252 = 252 THEN stddev_samp(cma) OVER w252 END AS cma_roll252_std,
  umd,
  CASE WHEN count(umd) OVER w21 = 21 THEN avg(umd) OVER w21 END AS umd_ma21,
  lag(umd, 21) OVER o AS umd_lag21, lag(umd, 63) OVER o AS umd_lag63,
  lag(umd, 126) OVER o AS umd_lag126, lag(umd, 252) OVER o AS umd_lag252,
  CASE WHEN count(umd) OVER w252 = 252 THEN avg(umd) OVER w252 END AS umd_roll252_mean,
  CASE WHEN count(umd) OVER w252 = 252 THEN stddev_samp(umd) OVER w252 END AS umd_roll252_std
  FROM fdates
  WINDOW o AS (ORDER BY trade_date),
         w21 AS (ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
         w252 AS (ORDER BY trade_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW))"""

FACTOR_FEATURES_SQL = FACTOR_FEATURES_CTE_SQL + "\nSELECT * FROM ff"

ASSET_FEATURES_CTE_SQL = """
af AS (
  SELECT universe, trade_date, portfolio, ret,
    lag(ret, 21) OVER o AS pf_ret_lag21, lag(ret, 63) OVER o AS pf_ret_lag63,
    lag(ret, 126) OVER o AS pf_ret_lag126, lag(ret, 252) OVER o AS pf_ret_lag252,
    CASE WHEN count(ret) OVER w252 = 252 THEN avg(ret) OVER w252 END AS pf_ret_roll252_mean,
    CASE WHEN count(ret) OVER w252 = 252 THEN stddev_samp(ret) OVER w252 END AS pf_ret_roll252_std,
    CASE WHEN count(ret) OVER wm = 252 THEN product(1 + ret) OVER wm - 1 END AS pf_mom_252_21
  FROM clean
  WINDOW o AS (PARTITION BY universe, portfolio ORDER BY trade_date),
         w252 AS (PARTITION BY universe, portfolio ORDER BY trade_date
                  ROWS BETWEEN 251 PRECEDING AND CURRENT ROW),
         wm AS (PARTITION BY universe, portfolio ORDER BY trade_date
                ROWS BETWEEN 272 PRECEDING AND 21 PRECEDING))"""

ASSET_FEATURES_SQL = ("WITH " + CLEAN_RETURNS_SQL + "," + ASSET_FEATURES_CTE_SQL + """
SELECT universe, trade_date, portfolio, pf_ret_lag21, pf_ret_lag63, pf_ret_lag126, pf_ret_lag252,
       pf_ret_roll252_mean, pf_ret_roll252_std, pf_mom_252_21 FROM af""")

FEATURE_PANEL_SQL = FACTOR_FEATURES_CTE_SQL + "," + ASSET_FEATURES_CTE_SQL + """,
joined AS (
  SELECT af.universe, af.trade_date, af.portfolio, af.ret, f.rf, ff.* EXCLUDE (trade_date),
         af.* EXCLUDE (universe, trade_date, portfolio, ret)
  FROM af JOIN ff USING (trade_date) JOIN factors f USING (trade_date))
SELECT * FROM joined WHERE COLUMNS(*) IS NOT NULL"""


def ingest_returns(spark: SparkSession, root: str) -> DataFrame:
    """Stream every raw delivery file into a fresh clean-returns table and return that table."""
    from ..streaming.ingest import IngestPaths, run_ingest_until_caught_up
    paths = IngestPaths.under(scratch_path(spark, "ingest_returns"))
    return run_ingest_until_caught_up(spark, root, paths, file_glob="port_returns.parquet")


INGEST_RETURNS_SQL = "WITH " + CLEAN_RETURNS_SQL + "\nSELECT * FROM clean"
