"""Signal research queries: how well each stored model's scores rank forward returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import portfolio as pf
from ..operators import signals as sg
from ..operators.correlation import spearman
from ..operators.windows import forward_compound_excess
from ..session import materialize
from ..sources.schemas import ASSET_KEY, PANEL_KEY
from . import inputs
from .inputs import SCORED_SQL, spearman_sql


def scored_pairs(spark: SparkSession, root: str) -> DataFrame:
    return inputs.scored(spark, root)


def signal_diagnostics(spark: SparkSession, root: str, window: int = 126,
                       min_periods: int = 20) -> DataFrame:
    """Daily IC of every model (degenerate days 0.0), its 126-day rolling mean and overall mean."""
    return sg.signal_diagnostics(scored_pairs(spark, root), window, min_periods)


def daily_ic_nullable(spark: SparkSession, root: str) -> DataFrame:
    """Daily cross-sectional IC per model, degenerate days left NULL, with the pair count."""
    return sg.daily_ic(scored_pairs(spark, root))


def rolling_ic_strict(spark: SparkSession, root: str, window: int = 126) -> DataFrame:
    """Trailing mean of daily IC defined only over full windows of valid days."""
    ic = sg.daily_ic(scored_pairs(spark, root))
    return sg.rolling_ic(ic, window, strict=True).select("model", "trade_date", "ic_roll")


def pooled_ic(spark: SparkSession, root: str) -> DataFrame:
    """One Spearman IC per model over all its complete pairs, across all dates at once."""
    return sg.pooled_ic(scored_pairs(spark, root), ["model"])


def fold_ic(spark: SparkSession, root: str) -> DataFrame:
    """Pooled IC of each model within each walk-forward fold of the stored scores."""
    return sg.pooled_ic(scored_pairs(spark, root), ["fold", "model"])


def cross_sectional_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Average ranks of score and target within each day's complete pairs, per model."""
    return sg.cross_sectional_ranks(scored_pairs(spark, root))


def ic_histogram(spark: SparkSession, root: str, bins: int = 60) -> DataFrame:
    """Distribution of each model's daily IC in 60 equal-width bins."""
    return sg.ic_histogram(sg.daily_ic(scored_pairs(spark, root)), bins)


def r2_oos(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-sample R-squared of each model's scores as forecasts of forward returns."""
    return sg.r2_oos(scored_pairs(spark, root))


def forecast_mse(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared forecast error per model and fold, and per model overall."""
    return sg.forecast_mse(scored_pairs(spark, root))


def leakage_flag(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    """Models whose mean daily IC is implausibly large (logs a warning for each)."""
    return sg.leakage_flag(signal_diagnostics(spark, root), threshold)


def best_rolling_model(spark: SparkSession, root: str) -> DataFrame:
    """The model with the highest average rolling IC."""
    return sg.best_rolling_model(signal_diagnostics(spark, root))


def newey_west_tstat(spark: SparkSession, root: str, max_lag: int = 6) -> DataFrame:
    """Autocorrelation-robust t-statistic of each model's mean daily IC (NULL days dropped)."""
    return sg.newey_west_tstat(sg.daily_ic(scored_pairs(spark, root)), max_lag)


def ic_by_universe(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily IC of each model within each universe's own cross-section."""
    return sg.ic_by_universe(scored_pairs(spark, root))


def ic_by_horizon(spark: SparkSession, root: str, horizons: tuple[int, ...] = (1, 5, 21, 63)) -> DataFrame:
    """How each model's daily IC depends on how many trading days ahead the return is measured.

    All horizons are windows over the same asset partitions, so the returns are shuffled once. Returns
    that are equal but for rounding tie in the ranks, as the next day's often do.
    """
    scores = materialize(inputs.scores(spark, root))
    ahead = (inputs.returns(spark, root, since=inputs.earliest_date(scores))
             .join(inputs.factors(spark, root).select("trade_date", "rf"), "trade_date", "left"))
    for horizon in horizons:
        ahead = forward_compound_excess(ahead, ASSET_KEY, "trade_date", "ret", "rf", horizon, f"ahead_{horizon}")
    targets = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.rint(F.col(f"ahead_{h}") * 1e12).alias("target"))
                                  for h in horizons])).alias("t")
    scored = (scores.where(F.col("score").isNotNull())
              .join(ahead.select(*PANEL_KEY, *[f"ahead_{h}" for h in horizons]), PANEL_KEY)
              .select("model", "trade_date", "score", targets).select("model", "trade_date", "score", "t.*"))
    ic = spearman(scored, ["model", "horizon", "trade_date"], "score", "target").groupBy("model", "horizon").agg(
        F.avg("ic").alias("mean_ic"), F.stddev_samp("ic").alias("ic_std"),
        F.avg((F.col("ic") > 0).cast("double")).alias("hit_rate"), F.count("ic").alias("n_days"))
    every = scores.select("model").distinct().select("model", F.explode(F.array(*map(F.lit, horizons))).alias("horizon"))
    return every.join(ic, ["model", "horizon"], "left").select(
        "model", "horizon", "mean_ic", "ic_std", "hit_rate", F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"))


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """One row per model: mean IC, its Newey-West t-statistic, pooled IC, net performance."""
    scored = scored_pairs(spark, root)
    models = scored.select("model").distinct()
    diag_mean = sg.daily_ic(scored, degenerate_as_zero=True).groupBy("model").agg(
        F.avg("ic").alias("mean_ic"))
    nw = sg.newey_west_tstat(sg.daily_ic(scored)).select("model", "tstat")
    pooled = sg.pooled_ic(scored, ["model"]).select("model", F.col("ic").alias("pooled_ic"))
    rebal = pf.rebalance_dates(scored.select("trade_date").distinct())
    perf = (pf.performance_table(pf.backtest_forward(scored, rebal), sides=("net",))
            .select("model", "ann_return", "sharpe", "max_drawdown", "ann_turnover"))
    out = models
    for part in (diag_mean, nw, pooled, perf):
        out = out.join(part, "model", "left")
    return out.select("model", "mean_ic", "tstat", "pooled_ic", "ann_return", "sharpe",
                      "max_drawdown", "ann_turnover")


# Reference SQL of the signal queries (DuckDB).

DAILY_IC_SQL = SCORED_SQL + "," + spearman_sql("scored", "model, trade_date", "day_ic") + """,
daily AS (
  SELECT d.model, d.trade_date, i.ic, coalesce(i.n_pairs, 0) AS n_pairs
  FROM (SELECT DISTINCT model, trade_date FROM scored) d
  LEFT JOIN day_ic i USING (model, trade_date))"""

DAILY_IC_NULLABLE_SQL = DAILY_IC_SQL + "\nSELECT * FROM daily"

DIAGNOSTICS_SQL = DAILY_IC_SQL + """,
diag AS (
  SELECT model, trade_date, ic,
         CASE WHEN count(ic) OVER w >= 20 THEN avg(ic) OVER w END AS ic_roll,
         avg(ic) OVER (PARTITION BY model) AS mean_ic
  FROM (SELECT model, trade_date, coalesce(ic, 0.0) AS ic FROM daily)
  WINDOW w AS (PARTITION BY model ORDER BY trade_date ROWS BETWEEN 125 PRECEDING AND CURRENT ROW))"""

SIGNAL_DIAGNOSTICS_SQL = DIAGNOSTICS_SQL + "\nSELECT * FROM diag"

ROLLING_IC_STRICT_SQL = DAILY_IC_SQL + """
SELECT model, trade_date,
       CASE WHEN count(ic) OVER w = 126 THEN avg(ic) OVER w END AS ic_roll
FROM daily
WINDOW w AS (PARTITION BY model ORDER BY trade_date ROWS BETWEEN 125 PRECEDING AND CURRENT ROW)"""

POOLED_IC_SQL = SCORED_SQL + "," + spearman_sql("scored", "model", "pooled") + """
SELECT m.model, p.ic, coalesce(p.n_pairs, 0) AS n_pairs
FROM (SELECT DISTINCT model FROM scored) m LEFT JOIN pooled p USING (model)"""

FOLD_IC_SQL = SCORED_SQL + "," + spearman_sql("scored", "fold, model", "by_fold") + """
SELECT g.fold, g.model, p.ic, coalesce(p.n_pairs, 0) AS n_pairs
FROM (SELECT DISTINCT fold, model FROM scored) g LEFT JOIN by_fold p USING (fold, model)"""

CROSS_SECTIONAL_RANKS_SQL = SCORED_SQL + "," + spearman_sql("scored", "model, trade_date", "cs") + """
SELECT r.model, r.trade_date, r.universe, r.portfolio, r.score_rank, r.target_rank, c.n_pairs
FROM cs_ranked r JOIN cs c USING (model, trade_date)"""

IC_HISTOGRAM_SQL = DAILY_IC_SQL + """,
vals AS (SELECT model, ic FROM daily WHERE ic IS NOT NULL),
rng AS (
  SELECT model,
         CASE WHEN min(ic) = max(ic) THEN min(ic) - 0.5 ELSE min(ic) END AS lo,
         CASE WHEN min(ic) = max(ic) THEN max(ic) + 0.5 ELSE max(ic) END AS hi
  FROM vals GROUP BY model),
binned AS (
  SELECT v.model, least(60, CAST(floor((v.ic - r.lo) / ((r.hi - r.lo) / 60)) AS INTEGER) + 1) AS bin
  FROM vals v JOIN rng r USING (model)),
grid AS (SELECT r.model, b.bin, r.lo + (b.bin - 1) * ((r.hi - r.lo) / 60) AS lower,
                r.lo + b.bin * ((r.hi - r.lo) / 60) AS upper
         FROM rng r, (SELECT range AS bin FROM range(1, 61)) b)
SELECT g.model, g.bin, g.lower, g.upper, count(x.bin) AS n
FROM grid g LEFT JOIN binned x ON x.model = g.model AND x.bin = g.bin
GROUP BY g.model, g.bin, g.lower, g.upper"""

R2_OOS_SQL = SCORED_SQL + """
SELECT m.model,
       1 - sse / nullif(sst, 0) AS r2_oos, coalesce(n_pairs, 0) AS n_pairs
FROM (SELECT DISTINCT model FROM scored) m LEFT JOIN (
  SELECT model, sum((target - score) * (target - score)) AS sse,
         var_pop(target) * count(*) AS sst, count(*) AS n_pairs
  FROM scored WHERE score IS NOT NULL AND target IS NOT NULL GROUP BY model) a USING (model)"""

FORECAST_MSE_SQL = SCORED_SQL + """,
err AS (SELECT model, fold, CASE WHEN score IS NOT NULL AND target IS NOT NULL
                                 THEN (score - target) * (score - target) END AS se FROM scored)
SELECT model, fold, avg(se) AS mse, count(se) AS n_pairs FROM err GROUP BY model, fold
UNION ALL
SELECT model, NULL, avg(se), count(se) FROM err GROUP BY model"""

NEWEY_WEST_SQL = DAILY_IC_SQL + """,
x AS (SELECT model, trade_date, ic, count(*) OVER (PARTITION BY model) AS t,
             ic - avg(ic) OVER (PARTITION BY model) AS d
      FROM daily WHERE ic IS NOT NULL),
lagged AS (SELECT model, t, d,
  d * lag(d, 1) OVER o AS p1, d * lag(d, 2) OVER o AS p2, d * lag(d, 3) OVER o AS p3,
  d * lag(d, 4) OVER o AS p4, d * lag(d, 5) OVER o AS p5, d * lag(d, 6) OVER o AS p6
  FROM x WINDOW o AS (PARTITION BY model ORDER BY trade_date)),
agg AS (SELECT model, any_value(t) AS t, avg(d * d) AS g0,
  coalesce(sum(p1), 0) AS s1, coalesce(sum(p2), 0) AS s2, coalesce(sum(p3), 0) AS s3,
  coalesce(sum(p4), 0) AS s4, coalesce(sum(p5), 0) AS s5, coalesce(sum(p6), 0) AS s6
  FROM lagged GROUP BY model),
nw AS (SELECT model, t, least(6, t - 1) AS l, g0
  + CASE WHEN least(6, t - 1) >= 1 THEN 2 * (1 - 1 / (least(6, t - 1) + 1.0)) * s1 / (t - 1) ELSE 0 END
  + CASE WHEN least(6, t - 1) >= 2 THEN 2 * (1 - 2 / (least(6, t - 1) + 1.0)) * s2 / (t - 2) ELSE 0 END
  + CASE WHEN least(6, t - 1) >= 3 THEN 2 * (1 - 3 / (least(6, t - 1) + 1.0)) * s3 / (t - 3) ELSE 0 END
  + CASE WHEN least(6, t - 1) >= 4 THEN 2 * (1 - 4 / (least(6, t - 1) + 1.0)) * s4 / (t - 4) ELSE 0 END
  + CASE WHEN least(6, t - 1) >= 5 THEN 2 * (1 - 5 / (least(6, t - 1) + 1.0)) * s5 / (t - 5) ELSE 0 END
  + CASE WHEN least(6, t - 1) >= 6 THEN 2 * (1 - 6 / (least(6, t - 1) + 1.0)) * s6 / (t - 6) ELSE 0 END
  AS s FROM agg),
means AS (SELECT model, avg(ic) AS mean_ic FROM daily WHERE ic IS NOT NULL GROUP BY model)
SELECT m.model, means.mean_ic,
       CASE WHEN nw.t >= 3 AND nw.s > 0 THEN means.mean_ic / sqrt(nw.s / nw.t) END AS tstat,
       coalesce(nw.t, 0) AS n_days
FROM (SELECT DISTINCT model FROM daily) m LEFT JOIN nw USING (model) LEFT JOIN means USING (model)"""

IC_BY_UNIVERSE_SQL = SCORED_SQL + "," + spearman_sql("scored", "model, universe, trade_date", "uday") + """
SELECT g.model, g.universe, avg(u.ic) AS mean_ic, count(u.ic) AS n_days
FROM (SELECT DISTINCT model, universe FROM scored) g
LEFT JOIN uday u USING (model, universe)
GROUP BY g.model, g.universe"""

LEAKAGE_FLAG_SQL = DAILY_IC_SQL + """
SELECT model, avg(coalesce(ic, 0.0)) AS mean_ic,
       coalesce(abs(avg(coalesce(ic, 0.0))) > 0.05, false) AS suspicious
FROM daily GROUP BY model"""

BEST_ROLLING_MODEL_SQL = DIAGNOSTICS_SQL + """
SELECT model, avg(ic_roll) AS mean_ic_roll FROM diag GROUP BY model
HAVING avg(ic_roll) IS NOT NULL ORDER BY mean_ic_roll DESC, model LIMIT 1"""
