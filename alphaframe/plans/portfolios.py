"""Portfolio research queries: decile long-short backtests of model scores and of momentum."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import portfolio as pf
from ..operators.attribution import factor_regressions
from ..operators.features import momentum
from ..operators.windows import forward_compound_excess
from ..session import materialize
from ..sources.schemas import ASSET_KEY, FACTOR_COLUMNS
from ..sources.predictions import score_models
from . import inputs
from .inputs import (CLEAN_FACTORS_SQL, CLEAN_RETURNS_SQL, FORWARD_TARGET_SQL, MODEL_SCORES_SQL,
                     SCORED_SQL)

COSTS_BPS = [5.0, 10.0, 20.0]
TRADING_DAYS = 252


def _forward_backtest(spark: SparkSession, root: str, cost_bps: float = 10.0) -> DataFrame:
    scored = inputs.scored(spark, root)
    rebal = pf.rebalance_dates(scored.select("trade_date").distinct())
    return pf.backtest_forward(scored, rebal, top_frac=0.1, cost_bps=cost_bps)


def rebalance_calendar(spark: SparkSession, root: str, unit: str = "M") -> DataFrame:
    """Last observed scoring date of each calendar period."""
    dates = inputs.scores(spark, root).select("trade_date").distinct()
    return pf.rebalance_dates(dates, unit)


def long_short_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Monthly long and short decile holdings of each model, as the forward backtest uses."""
    scored = inputs.scored(spark, root)
    rebal = pf.rebalance_dates(scored.select("trade_date").distinct())
    return pf.long_short_holdings(scored, rebal).select(
        "model", "trade_date", "universe", "portfolio", "leg", "weight")


def forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Monthly long-short decile backtest of each model on 21-day forward returns, 10 bps."""
    return _forward_backtest(spark, root)


def performance_report(spark: SparkSession, root: str) -> DataFrame:
    """Annualised gross and net performance of each model's monthly long-short backtest."""
    return pf.performance_table(_forward_backtest(spark, root))


def cost_grid(spark: SparkSession, root: str, costs_bps: list[float] = COSTS_BPS) -> DataFrame:
    """Net performance at several cost levels; the backtest runs once, costs are applied last."""
    bt = pf.apply_costs(_forward_backtest(spark, root), costs_bps)
    perf = pf.performance_table(bt, ["cost_bps", "model"], sides=("net",))
    return perf.select("cost_bps", "model", "ann_return", "ann_vol", "sharpe", "max_drawdown",
                       "avg_turnover", "ann_turnover")


def growth_curves(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative growth and drawdown of each model's long-short backtest, gross and net."""
    return pf.growth_curves(_forward_backtest(spark, root))


def momentum_backtest(spark: SparkSession, root: str, top_frac: float = 0.1,
                      cost_bps: float = 10.0) -> DataFrame:
    """Model-free monthly decile long-short backtest of 12-1 month momentum on forward returns,
    reported as gross and net annualised performance.

    The score (trailing) and the target (forward) are windows over the same asset partitions,
    so both come out of one shuffle of the clean returns; the scored table is stored once,
    since the backtest ranks, counts and compares it several times.
    """
    clean = inputs.returns(spark, root)
    rf = inputs.factors(spark, root).select("trade_date", "rf")
    base = clean.select("universe", "trade_date", "portfolio", "ret").join(rf, "trade_date", "left")
    both = forward_compound_excess(momentum(base, out_col="score"), ASSET_KEY, "trade_date",
                                   "ret", "rf", 21, "target")
    scored = materialize(both.select(F.lit("momentum").alias("model"), "trade_date", "universe",
                                     "portfolio", "score", "target"))
    rebal = pf.rebalance_dates(scored.select("trade_date").distinct())
    bt = pf.backtest_forward(scored.where(F.col("score").isNotNull()
                                          & F.col("target").isNotNull()), rebal, top_frac, cost_bps)
    return pf.performance_table(bt).drop("model")


def _common_assets(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, int]:
    """Scores and clean returns of the assets that have both, and the number of these assets."""
    # Both are read several times by the holdings calendar, the turnover and the return join.
    scores = materialize(inputs.scores(spark, root))
    clean = materialize(inputs.returns(spark, root).select(
        "universe", "trade_date", "portfolio", "ret"))
    assets = ["universe", "portfolio"]
    common = scores.select(*assets).distinct().join(clean.select(*assets).distinct(), assets)
    return scores.join(common, assets, "left_semi"), clean.join(common, assets, "left_semi"), common.count()


def _daily_inputs(spark: SparkSession, root: str, top_frac: float = 0.1):
    """Clean returns since the first rebalance (nothing is held before), rebalance dates, weights, and the holdings
    calendar of all return dates."""
    scores, clean, n_assets = _common_assets(spark, root)
    rebal = materialize(pf.rebalance_dates(scores.select("trade_date").distinct()))
    weights = materialize(pf.daily_weights(scores, n_assets, rebal, top_frac))
    events = weights.select("model", "rebalance_date").distinct()
    cal = pf.holdings_calendar(clean.select("trade_date").distinct(), events, score_models(scores))
    return clean.where(F.col("trade_date") >= F.lit(_first_rebalance(rebal))), rebal, weights, cal


def daily_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Each model's held weights on every return date, carried from the latest rebalance."""
    _, _, weights, cal = _daily_inputs(spark, root)
    return pf.daily_holdings(weights, cal)


def daily_backtest(spark: SparkSession, root: str, cost_bps: float = 10.0, delay: int = 0) -> DataFrame:
    """Daily long-short backtest: monthly decile weights held between rebalances, realised daily
    returns, turnover cost on rebalance days; all of it ``delay`` trading days after scoring."""
    clean, rebal, weights, cal = _daily_inputs(spark, root)
    held = pf.daily_holdings(weights, cal)
    return pf.backtest_daily(held, clean, cal, rebal, cost_bps, delay)


def execution_delay(spark: SparkSession, root: str, delays: tuple[int, ...] = (0, 1, 5, 21), cost_bps: float = 10.0,
                    rf: float = 0.02) -> DataFrame:
    """Net performance of each model's daily backtest when it trades some trading days after scoring, from the first
    trade on. Without a delay, scores earn returns of their own date, which live trading can't."""
    clean, rebal, weights, cal = _daily_inputs(spark, root)
    held, cal, keys, runs = pf.daily_holdings(weights, cal), materialize(cal), ["delay", "model"], []
    first, turnover = _first_rebalance(rebal), materialize(pf.daily_turnover(held, cal, rebal))
    for delay in delays:
        days = pf.trading_days_later(cal, delay).where(F.col("trade_date") >= F.lit(first))
        daily = pf.backtest_daily(held, clean, cal, rebal, cost_bps, delay, turnover)
        runs.append(daily.join(days.select(F.col("later").alias("trade_date")), "trade_date", "left_semi").select(
            F.lit(delay).alias("delay"), "model", "trade_date", "net_ret", "turnover"))
    daily = materialize(reduce(DataFrame.union, runs))
    days = daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_days"))
    return pf.performance_table(daily, keys, TRADING_DAYS, rf, sides=("net",)).join(days, keys).select(
        *keys, "n_days", "ann_return", "ann_vol", "sharpe", "max_drawdown")


def size_value_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Realised long and short profit of each model in every size-by-value cell."""
    clean, _, weights, cal = _daily_inputs(spark, root)
    return pf.cell_profits(pf.daily_holdings(weights, cal), clean)


def _first_rebalance(rebalances: DataFrame):
    return rebalances.agg(F.min("rebalance_date")).first()[0]


def rebalance_study(spark: SparkSession, root: str, periods: tuple[str, ...] = ("W", "M", "Q"),
                    top_fracs: tuple[float, ...] = (0.05, 0.1, 0.2), cost_bps: float = 10.0,
                    rf: float = 0.02) -> DataFrame:
    """Net performance of each model's daily backtest by rebalance period and leg size, from the
    period's first rebalance on.

    The leg size is part of the backtest's model key, so one backtest per period covers all sizes.
    """
    scores, clean, n_assets = _common_assets(spark, root)
    names, keys = score_models(scores), ["rebalance", "top_frac", "model"]
    days, score_days = (materialize(x.select("trade_date").distinct()) for x in (clean, scores))
    runs = []
    for period in periods:
        rebal = pf.rebalance_dates(score_days, period)
        sizes = F.explode(F.array(*map(F.lit, top_fracs))).alias("top_frac")
        sized = scores.select("*", sizes).withColumn("model", F.struct("top_frac", "model"))
        weights = materialize(pf.daily_weights(sized, n_assets, rebal, F.col("model.top_frac")))
        variants = [F.struct(F.lit(size).alias("top_frac"), F.lit(name).alias("model"))
                    for size in top_fracs for name in names]
        if not variants:
            variants = [F.lit(None).cast("struct<top_frac: double, model: string>")]
        cal = pf.holdings_calendar(days, weights.select("model", "rebalance_date").distinct(), variants)
        daily = pf.backtest_daily(pf.daily_holdings(weights, cal), clean, cal, rebal, cost_bps)
        runs.append(daily.where(F.col("trade_date") >= F.lit(_first_rebalance(rebal))).select(
            F.lit(period).alias("rebalance"), "model.top_frac", "model.model", "trade_date", "net_ret", "turnover"))
    daily = materialize(reduce(DataFrame.union, runs))
    traded = daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_days"), F.sum("turnover").alias("traded"))
    report = pf.performance_table(daily, keys, TRADING_DAYS, rf, sides=("net",)).drop("ann_turnover")
    return report.join(traded, keys).select(
        *keys, "n_days", "ann_return", "ann_vol", "sharpe", "max_drawdown",
        (F.col("traded") * TRADING_DAYS / F.col("n_days")).alias("ann_turnover")).orderBy(*keys)


def factor_attribution(spark: SparkSession, root: str, top_frac: float = 0.1) -> DataFrame:
    """Alpha and factor exposures of each model's daily long-short returns before costs, from the
    first rebalance on."""
    clean, rebal, weights, cal = _daily_inputs(spark, root, top_frac)
    daily = pf.backtest_daily(pf.daily_holdings(weights, cal), clean, cal, rebal)
    held = daily.where(F.col("trade_date") >= F.lit(_first_rebalance(rebal)))
    return factor_regressions(held.join(inputs.factors(spark, root), "trade_date", "left"), "gross_ret", FACTOR_COLUMNS)


# Reference SQL of the portfolio queries (DuckDB). Turnover is written as a full outer join of
# consecutive rebalances, a different formulation from the library's signed-union aggregation.



def _forward_backtest_sql(source: str, date_source: str) -> str:
    return f""",
rebal AS (SELECT max(trade_date) AS d FROM (SELECT DISTINCT trade_date FROM {date_source})
          GROUP BY date_trunc('month', trade_date)),
snap AS (SELECT * FROM {source}
         WHERE score IS NOT NULL AND target IS NOT NULL AND trade_date IN (SELECT d FROM rebal)),
pos AS (SELECT *, row_number() OVER (PARTITION BY model, trade_date
                                     ORDER BY score, universe, portfolio) AS position,
               count(*) OVER (PARTITION BY model, trade_date) AS n FROM snap),
members AS (
  SELECT *, position <= k AS is_short, position > n - k AS is_long
  FROM (SELECT *, least(greatest(1, CAST(floor(0.1::DOUBLE * n) AS BIGINT)), n) AS k FROM pos)
  WHERE position <= k OR position > n - k),
weights AS (SELECT model, trade_date, universe, portfolio,
                   CASE WHEN is_short THEN 'short' ELSE 'long' END AS leg,
                   CASE WHEN is_short THEN -1.0 / k ELSE 1.0 / k END AS weight FROM members),
gross AS (SELECT model, trade_date,
                 avg(target) FILTER (WHERE is_long) - avg(target) FILTER (WHERE is_short) AS gross_ret
          FROM members GROUP BY ALL),
ev AS (SELECT model, trade_date, row_number() OVER (PARTITION BY model ORDER BY trade_date) AS i
       FROM gross),
wi AS (SELECT w.*, ev.i FROM weights w JOIN ev USING (model, trade_date)),
pairs AS (
  SELECT coalesce(c.model, p.model) AS model, coalesce(c.i, p.i + 1) AS i,
         coalesce(c.weight, 0) - coalesce(p.weight, 0) AS dw
  FROM wi c FULL OUTER JOIN wi p
    ON c.model = p.model AND c.i = p.i + 1 AND c.universe = p.universe
       AND c.portfolio = p.portfolio),
turn AS (SELECT model, i, 0.5 * sum(abs(dw)) AS turnover FROM pairs GROUP BY ALL),
counts AS (SELECT model, trade_date, count(*) FILTER (WHERE weight > 0) AS wl,
                  count(*) FILTER (WHERE weight < 0) AS ws FROM weights GROUP BY ALL),
bt AS (
  SELECT g.model, g.trade_date, g.gross_ret, g.gross_ret - 10 / 10000.0 * t.turnover AS net_ret,
         t.turnover, c.wl AS weight_count_long, c.ws AS weight_count_short
  FROM gross g JOIN ev USING (model, trade_date) JOIN turn t USING (model, i)
  JOIN counts c USING (model, trade_date))"""


def _performance_sql(bt: str, keys: str, sides: str) -> str:
    return f""",
sides AS (SELECT * FROM ({sides})),
grown AS (SELECT *, product(1 + r) OVER w AS growth FROM sides
          WINDOW w AS (PARTITION BY {keys}, side ORDER BY trade_date ROWS UNBOUNDED PRECEDING)),
dd AS (SELECT *, growth / max(growth) OVER w - 1 AS drawdown FROM grown
       WINDOW w AS (PARTITION BY {keys}, side ORDER BY trade_date ROWS UNBOUNDED PRECEDING)),
perf AS (
  SELECT {keys}, side,
         CASE WHEN product(1 + r) >= 0 THEN power(product(1 + r), 12.0 / count(*)) - 1 END
           AS ann_return,
         stddev_samp(r) * sqrt(12) AS ann_vol,
         CASE WHEN stddev_samp(r) * sqrt(12) <> 0
              THEN (avg(r) * 12 - 0.02) / (stddev_samp(r) * sqrt(12)) END AS sharpe,
         min(drawdown) AS max_drawdown,
         coalesce(avg(turnover) FILTER (WHERE turnover > 0), 0.0) AS avg_turnover,
         coalesce(avg(turnover) FILTER (WHERE turnover > 0), 0.0) * 12 AS ann_turnover
  FROM dd GROUP BY {keys}, side)"""


_BOTH_SIDES = """SELECT model, 'gross' AS side, trade_date, gross_ret AS r, turnover FROM bt
               UNION ALL SELECT model, 'net', trade_date, net_ret, turnover FROM bt"""

BACKTEST_FORWARD_CTE_SQL = SCORED_SQL + _forward_backtest_sql("scored", "scored")

BACKTEST_FORWARD_SQL = BACKTEST_FORWARD_CTE_SQL + "\nSELECT * FROM bt"

LONG_SHORT_HOLDINGS_SQL = BACKTEST_FORWARD_CTE_SQL + "\nSELECT * FROM weights"

REBALANCE_DATES_SQL = "WITH " + MODEL_SCORES_SQL + """
SELECT CAST(date_trunc('month', trade_date) AS DATE) AS period_start,
       max(trade_date) AS rebalance_date
FROM scores GROUP BY 1"""

PORTFOLIO_REPORT_SQL = (BACKTEST_FORWARD_CTE_SQL + _performance_sql("bt", "model", _BOTH_SIDES)
                        + "\nSELECT * FROM perf")

GROWTH_CURVES_SQL = BACKTEST_FORWARD_CTE_SQL + """
SELECT model, trade_date, gross_growth, net_growth,
       gross_growth / max(gross_growth) OVER w - 1 AS gross_drawdown,
       net_growth / max(net_growth) OVER w - 1 AS net_drawdown
FROM (SELECT model, trade_date, product(1 + gross_ret) OVER w AS gross_growth,
             product(1 + net_ret) OVER w AS net_growth FROM bt
      WINDOW w AS (PARTITION BY model ORDER BY trade_date ROWS UNBOUNDED PRECEDING))
WINDOW w AS (PARTITION BY model ORDER BY trade_date ROWS UNBOUNDED PRECEDING)"""

COST_GRID_SQL = (BACKTEST_FORWARD_CTE_SQL + _performance_sql(
    "bt", "cost_bps, model",
    """SELECT c.cost_bps, bt.model, 'net' AS side, bt.trade_date,
              bt.gross_ret - c.cost_bps / 10000.0 * bt.turnover AS r, bt.turnover
       FROM bt, (SELECT unnest([5.0, 10.0, 20.0]) AS cost_bps) c""")
    + """
SELECT cost_bps, model, ann_return, ann_vol, sharpe, max_drawdown, avg_turnover, ann_turnover
FROM perf""")

MOMENTUM_BACKTEST_SQL = ("WITH " + CLEAN_RETURNS_SQL + "," + CLEAN_FACTORS_SQL + ","
                         + FORWARD_TARGET_SQL + """,
mom AS (
  SELECT universe, trade_date, portfolio,
         CASE WHEN count(ret) OVER wm = 252 THEN product(1 + ret) OVER wm - 1 END AS score
  FROM clean
  WINDOW wm AS (PARTITION BY universe, portfolio ORDER BY trade_date
                ROWS BETWEEN 272 PRECEDING AND 21 PRECEDING)),
mscored AS (SELECT 'momentum' AS model, m.trade_date, m.universe, m.portfolio, m.score, t.target
            FROM mom m JOIN target t USING (universe, trade_date, portfolio))"""
                         + _forward_backtest_sql("mscored", "clean")
                         + _performance_sql("bt", "model", _BOTH_SIDES) + """
SELECT side, ann_return, ann_vol, sharpe, max_drawdown, avg_turnover, ann_turnover FROM perf""")

BACKTEST_DAILY_CTE_SQL = ("WITH " + CLEAN_RETURNS_SQL + "," + MODEL_SCORES_SQL + """,
common AS (SELECT DISTINCT universe, portfolio FROM scores
           INTERSECT SELECT DISTINCT universe, portfolio FROM clean),
s AS (SELECT scores.* FROM scores SEMI JOIN common USING (universe, portfolio)),
r AS (SELECT clean.* FROM clean SEMI JOIN common USING (universe, portfolio)),
nk AS (SELECT greatest(1, CAST(floor(0.1::DOUBLE * count(*)) AS BIGINT)) AS k FROM common),
rebal AS (SELECT max(trade_date) AS d FROM (SELECT DISTINCT trade_date FROM s)
          GROUP BY date_trunc('month', trade_date)),
snap AS (SELECT * FROM s WHERE score IS NOT NULL AND trade_date IN (SELECT d FROM rebal)),
pos AS (SELECT *, row_number() OVER (PARTITION BY model, trade_date
                                     ORDER BY score, universe, portfolio) AS position,
               count(*) OVER (PARTITION BY model, trade_date) AS m FROM snap),
mem AS (SELECT pos.*, least(nk.k, pos.m) AS kk FROM pos, nk),
w AS (SELECT model, trade_date AS rebalance_date, universe, portfolio,
             CASE WHEN position <= kk THEN -1.0 / kk ELSE 1.0 / kk END AS weight
      FROM mem WHERE position <= kk OR position > m - kk),
events AS (SELECT DISTINCT model, rebalance_date FROM w),
cal AS (
  SELECT mo.model, d.trade_date,
         (SELECT max(e.rebalance_date) FROM events e
          WHERE e.model = mo.model AND e.rebalance_date <= d.trade_date) AS rebalance_date
  FROM (SELECT DISTINCT model FROM s) mo, (SELECT DISTINCT trade_date FROM r) d),
held AS (SELECT c.model, c.trade_date, w.universe, w.portfolio, w.weight, c.rebalance_date
         FROM cal c JOIN w USING (model, rebalance_date)),
pnl AS (SELECT h.model, h.trade_date, sum(h.weight * coalesce(r.ret, 0)) AS gross,
               count(*) FILTER (WHERE h.weight > 0) AS wl, count(*) FILTER (WHERE h.weight < 0) AS ws
        FROM held h LEFT JOIN r USING (trade_date, universe, portfolio) GROUP BY ALL),
tdays AS (SELECT model, trade_date, row_number() OVER (PARTITION BY model ORDER BY trade_date) AS j
          FROM cal WHERE trade_date IN (SELECT d FROM rebal)),
hj AS (SELECT t.model, t.j, h.universe, h.portfolio, h.weight
       FROM tdays t JOIN held h USING (model, trade_date)),
pairs AS (
  SELECT coalesce(c.model, p.model) AS model, coalesce(c.j, p.j + 1) AS j,
         coalesce(c.weight, 0) - coalesce(p.weight, 0) AS dw
  FROM hj c FULL OUTER JOIN hj p
    ON c.model = p.model AND c.j = p.j + 1 AND c.universe = p.universe
       AND c.portfolio = p.portfolio),
turn AS (SELECT t.model, t.trade_date, 0.5 * sum(abs(p.dw)) AS turnover
         FROM tdays t JOIN pairs p USING (model, j) GROUP BY ALL)""")

BACKTEST_DAILY_SQL = BACKTEST_DAILY_CTE_SQL + """
SELECT c.model, c.trade_date, coalesce(p.gross, 0.0) AS gross_ret,
       coalesce(p.gross, 0.0) - 10 / 10000.0 * coalesce(t.turnover, 0.0) AS net_ret,
       coalesce(t.turnover, 0.0) AS turnover,
       coalesce(p.wl, 0) AS weight_count_long, coalesce(p.ws, 0) AS weight_count_short
FROM cal c LEFT JOIN pnl p USING (model, trade_date) LEFT JOIN turn t USING (model, trade_date)"""

DAILY_HOLDINGS_SQL = BACKTEST_DAILY_CTE_SQL + "\nSELECT * FROM held"

SIZE_VALUE_PNL_SQL = BACKTEST_DAILY_CTE_SQL + """
SELECT h.model, split_part(h.portfolio, ' ', 1) AS size_port,
       CASE WHEN strpos(h.portfolio, ' ') > 0 THEN split_part(h.portfolio, ' ', 2) END AS value_port,
       coalesce(sum(h.weight * coalesce(r.ret, 0)) FILTER (WHERE h.weight > 0), 0.0) AS long_pnl,
       coalesce(sum(h.weight * coalesce(r.ret, 0)) FILTER (WHERE h.weight < 0), 0.0) AS short_pnl,
       sum(h.weight * coalesce(r.ret, 0)) AS total_pnl, count(*) AS n_positions
FROM held h LEFT JOIN r USING (trade_date, universe, portfolio) GROUP BY ALL"""

EXECUTION_DELAY_SQL = BACKTEST_DAILY_CTE_SQL + """,
days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS i FROM (SELECT DISTINCT trade_date FROM r)),
late AS (SELECT z.delay, a.trade_date AS due, b.trade_date
         FROM (SELECT unnest([0, 1, 5, 21]) AS delay) z JOIN days a ON true JOIN days b ON b.i = a.i + z.delay
         WHERE a.trade_date >= (SELECT min(d) FROM rebal)),
earned AS (SELECT l.delay, h.model, l.trade_date, sum(h.weight * coalesce(r.ret, 0)) AS gross
           FROM late l JOIN held h ON h.trade_date = l.due
           LEFT JOIN r ON r.trade_date = l.trade_date AND r.universe = h.universe AND r.portfolio = h.portfolio GROUP BY ALL),
net AS (SELECT l.delay, c.model, l.trade_date,
               coalesce(e.gross, 0.0) - 10 / 10000.0 * coalesce(t.turnover, 0.0) AS net_ret
        FROM late l JOIN cal c ON c.trade_date = l.due
        LEFT JOIN earned e ON e.delay = l.delay AND e.model = c.model AND e.trade_date = l.trade_date
        LEFT JOIN turn t ON t.model = c.model AND t.trade_date = l.due),
grown AS (SELECT *, product(1 + net_ret) OVER w AS growth FROM net
          WINDOW w AS (PARTITION BY delay, model ORDER BY trade_date ROWS UNBOUNDED PRECEDING)),
fallen AS (SELECT *, growth / max(growth) OVER w - 1 AS drawdown FROM grown
           WINDOW w AS (PARTITION BY delay, model ORDER BY trade_date ROWS UNBOUNDED PRECEDING))
SELECT delay, model, count(*) AS n_days,
       CASE WHEN product(1 + net_ret) >= 0 THEN power(product(1 + net_ret), 252.0 / count(*)) - 1 END AS ann_return,
       stddev_samp(net_ret) * sqrt(252) AS ann_vol,
       CASE WHEN stddev_samp(net_ret) <> 0 THEN (avg(net_ret) * 252 - 0.02) / (stddev_samp(net_ret) * sqrt(252)) END AS sharpe,
       min(drawdown) AS max_drawdown
FROM fallen GROUP BY delay, model"""
