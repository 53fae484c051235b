"""Long-short decile portfolios: rebalance calendar, legs, turnover, backtests and reports.

Weights depend only on each rebalance date's snapshot and the only carried value is the previous
weight vector, so every backtest here is a rank, join and aggregate query with ``model`` (and
``cost_bps``) as keys: no step-by-step simulation and no dense date-by-asset matrix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranking import row_positions
from .stats import size_and_value

ASSET = ["universe", "portfolio"]
PERIOD_UNITS = {"D": "day", "W": "week", "M": "month", "Q": "quarter", "Y": "year"}


def rebalance_dates(dates: DataFrame, unit: str = "M", date_col: str = "trade_date") -> DataFrame:
    """Last observed date of each calendar period (ISO weeks start on Monday).

    A trailing partial period counts; a period is never moved to another date.
    """
    if unit not in PERIOD_UNITS:
        raise ValueError(f"unit must be one of {sorted(PERIOD_UNITS)}, got {unit!r}")
    period = F.date_trunc(PERIOD_UNITS[unit], F.col("d")).cast("date")
    return (dates.select(F.col(date_col).alias("d")).withColumn("period_start", period)
            .groupBy("period_start").agg(F.max("d").alias("rebalance_date")))


def leg_members(snapshot: DataFrame, group_cols: list[str], k: Column, score: str = "score") -> DataFrame:
    """Mark each snapshot row short (first k by score, ties by asset) or long (last k).

    ``k`` is a column expression that may use ``n`` (the snapshot size). Both legs hold
    min(k, n) names; a name in both legs is short.
    """
    ranked = (row_positions(snapshot, group_cols, [score, *ASSET], "position")
              .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*group_cols)))
              .withColumn("k", F.least(k, F.col("n")))
              .withColumn("is_short", F.col("position") <= F.col("k"))
              .withColumn("is_long", F.col("position") > F.col("n") - F.col("k")))
    return ranked.where(F.col("is_short") | F.col("is_long"))


def decile_k(top_frac: float | Column, n: Column) -> Column:
    """max(1, floor(top_frac * n)) in double arithmetic (0.29 * 100 gives 28)."""
    return F.greatest(F.lit(1), F.floor(F.lit(top_frac) * n.cast("double")).cast("int"))


def leg_weights(members: DataFrame, group_cols: list[str]) -> DataFrame:
    """Equal weights: +1/k long, -1/k short; an asset in both legs is short."""
    return members.select(
        *group_cols, *ASSET,
        F.when(F.col("is_short"), "short").otherwise("long").alias("leg"),
        F.when(F.col("is_short"), -1.0 / F.col("k")).otherwise(1.0 / F.col("k")).alias("weight"))


def turnover(weights: DataFrame, events: DataFrame, key_cols: list[str], date_col: str) -> DataFrame:
    """0.5 * sum |w - w_prev| at each event, w_prev the key's previous event (cash at first).

    ``events`` lists every (key, date) that gets a turnover value, including events without
    weights; ``weights`` holds (key, date, asset, weight). Each event is numbered within its
    key; the previous event's weights enter negated, so one aggregation by (key, i, asset)
    gives every difference with no self-join of holdings.
    """
    numbered = events.select(*key_cols, date_col).distinct().withColumn(
        "_i", F.row_number().over(Window.partitionBy(*key_cols).orderBy(date_col)))
    w = weights.join(numbered, [*key_cols, date_col]).select(*key_cols, "_i", *ASSET, "weight")
    moves = w.unionByName(w.select(*key_cols, (F.col("_i") + 1).alias("_i"), *ASSET,
                                   (-F.col("weight")).alias("weight")))
    per_asset = moves.groupBy(*key_cols, "_i", *ASSET).agg(F.sum("weight").alias("dw"))
    per_event = per_asset.groupBy(*key_cols, "_i").agg((0.5 * F.sum(F.abs("dw"))).alias("turnover"))
    return numbered.join(per_event, [*key_cols, "_i"], "left").select(
        *key_cols, date_col, F.coalesce("turnover", F.lit(0.0)).alias("turnover"))


def forward_legs(scored: DataFrame, rebalances: DataFrame, top_frac: float = 0.1) -> DataFrame:
    """Snapshot members per (model, rebalance date): rows with non-NULL score and target."""
    snap = (scored.where(F.col("score").isNotNull() & F.col("target").isNotNull())
            .join(rebalances.select(F.col("rebalance_date").alias("trade_date")), "trade_date",
                  "left_semi"))
    return leg_members(snap, ["model", "trade_date"], decile_k(top_frac, F.col("n")))


def long_short_holdings(scored: DataFrame, rebalances: DataFrame, top_frac: float = 0.1) -> DataFrame:
    """The forward backtest's holdings: (model, trade_date, universe, portfolio, leg, weight)."""
    return leg_weights(forward_legs(scored, rebalances, top_frac), ["model", "trade_date"])


def backtest_forward(scored: DataFrame, rebalances: DataFrame, top_frac: float = 0.1,
                     cost_bps: float = 10.0) -> DataFrame:
    """Per model and non-empty rebalance: gross and net long-short forward return and turnover.

    gross_ret is the mean target of the whole long leg minus that of the whole short leg, even
    when the legs overlap; weights (short wins an overlap) drive turnover and the counts.
    """
    members = forward_legs(scored, rebalances, top_frac)
    gross = members.groupBy("model", "trade_date").agg(
        (F.avg(F.when(F.col("is_long"), F.col("target")))
         - F.avg(F.when(F.col("is_short"), F.col("target")))).alias("gross_ret"))
    weights = leg_weights(members, ["model", "trade_date"])
    counts = weights.groupBy("model", "trade_date").agg(
        F.count(F.when(F.col("weight") > 0, 1)).alias("weight_count_long"),
        F.count(F.when(F.col("weight") < 0, 1)).alias("weight_count_short"))
    turn = turnover(weights, gross.select("model", "trade_date"), ["model"], "trade_date")
    out = gross.join(turn, ["model", "trade_date"]).join(counts, ["model", "trade_date"])
    return out.select(
        "model", "trade_date", "gross_ret",
        (F.col("gross_ret") - F.lit(cost_bps / 10000.0) * F.col("turnover")).alias("net_ret"),
        "turnover", F.col("weight_count_long").cast("long"), F.col("weight_count_short").cast("long"))


def apply_costs(backtest: DataFrame, costs_bps: list[float]) -> DataFrame:
    """One copy of the backtest per cost level, net_ret recomputed (costs are applied last)."""
    costs = F.explode(F.array(*[F.lit(float(c)) for c in costs_bps]))
    return (backtest.withColumn("cost_bps", costs)
            .withColumn("net_ret", F.col("gross_ret") - F.col("cost_bps") / 10000.0 * F.col("turnover")))


def growth_curves(backtest: DataFrame, key_cols: list[str] = ["model"]) -> DataFrame:
    """Running growth of one unit and drawdown from the running peak, gross and net."""
    running = (Window.partitionBy(*key_cols).orderBy("trade_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = backtest
    for side in ("gross", "net"):
        out = out.withColumn(f"{side}_growth", F.product(1.0 + F.col(f"{side}_ret")).over(running))
        out = out.withColumn(f"{side}_drawdown", F.col(f"{side}_growth")
                             / F.max(f"{side}_growth").over(running) - 1.0)
    return out.select(*key_cols, "trade_date", "gross_growth", "net_growth",
                      "gross_drawdown", "net_drawdown")


def performance_table(backtest: DataFrame, key_cols: list[str] = ["model"],
                      periods_per_year: int = 12, rf: float = 0.02,
                      sides: tuple[str, ...] = ("gross", "net")) -> DataFrame:
    """Annualised return, volatility, Sharpe, max drawdown and turnover per key and side.

    ann_return = prod(1 + r)^(P/n) - 1 (NULL when the product is negative);
    ann_vol = sample std * sqrt(P); sharpe = (mean * P - rf) / ann_vol (NULL at zero vol);
    max_drawdown ignores starting capital; avg_turnover averages the non-zero turnovers.
    """
    p = float(periods_per_year)
    stacked = backtest.select(
        *key_cols, "trade_date", "turnover",
        F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"{s}_ret").alias("r"))
                            for s in sides])).alias("_s")).select(
        *key_cols, "trade_date", "turnover", "_s.side", "_s.r")
    keys = [*key_cols, "side"]
    running = (Window.partitionBy(*keys).orderBy("trade_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    series = stacked.where(F.col("r").isNotNull())
    series = series.withColumn("_g", F.product(1.0 + F.col("r")).over(running))
    series = series.withColumn("_dd", F.col("_g") / F.max("_g").over(running) - 1.0)
    agg = series.groupBy(*keys).agg(
        F.product(1.0 + F.col("r")).alias("_prod"), F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("r").alias("_sd"), F.avg("r").alias("_mean"), F.min("_dd").alias("max_drawdown"))
    turn = stacked.groupBy(*keys).agg(
        F.coalesce(F.avg(F.when(F.col("turnover") > 0, F.col("turnover"))), F.lit(0.0)).alias("avg_turnover"))
    ann_vol = F.col("_sd") * F.lit(p ** 0.5)
    out = agg.join(turn, keys).select(
        *keys,
        F.when(F.col("_prod") >= 0, F.pow(F.col("_prod"), p / F.col("_n")) - 1.0).alias("ann_return"),
        ann_vol.alias("ann_vol"),
        F.when(ann_vol != 0, (F.col("_mean") * p - rf) / ann_vol).alias("sharpe"),
        "max_drawdown", "avg_turnover", (F.col("avg_turnover") * p).alias("ann_turnover"))
    return out


def daily_weights(scores: DataFrame, universe_size: int, rebalances: DataFrame,
                  top_frac: float | Column = 0.1) -> DataFrame:
    """Rebalance weights of the daily backtest: k from the whole universe, legs of at most k."""
    snap = (scores.where(F.col("score").isNotNull())
            .join(rebalances.select(F.col("rebalance_date").alias("trade_date")), "trade_date",
                  "left_semi"))
    k = decile_k(top_frac, F.lit(universe_size))
    members = leg_members(snap, ["model", "trade_date"], k)
    return leg_weights(members, ["model", "trade_date"]).withColumnRenamed(
        "trade_date", "rebalance_date")


def holdings_calendar(return_dates: DataFrame, events: DataFrame, models: list[str | Column]) -> DataFrame:
    """(model, trade_date, rebalance_date): the latest event on or before each return date.

    Both inputs are calendar-sized; the as-of lookup is a running ``last`` over their union.
    """
    model_col = F.explode(F.array(*[F.lit(m) for m in models])).alias("model")
    cal = return_dates.select(model_col, "trade_date", F.lit(None).cast("date").alias("ev"),
                              F.lit(1).alias("_is_return"))
    ev = events.select("model", F.col("rebalance_date").alias("trade_date"),
                       F.col("rebalance_date").alias("ev"), F.lit(0).alias("_is_return"))
    running = (Window.partitionBy("model").orderBy("trade_date", "_is_return")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = cal.unionByName(ev).withColumn("rebalance_date", F.last("ev", ignorenulls=True).over(running))
    return both.where(F.col("_is_return") == 1).select("model", "trade_date", "rebalance_date")


def daily_holdings(weights: DataFrame, calendar: DataFrame) -> DataFrame:
    """Carry each rebalance's whole weight set to every return date until the next one."""
    held = calendar.where(F.col("rebalance_date").isNotNull()).join(
        weights, ["model", "rebalance_date"])
    return held.select("model", "trade_date", *ASSET, "weight", "rebalance_date")


def trading_days_later(calendar: DataFrame, delay: int) -> DataFrame:
    """(trade_date, later): the date ``delay`` trading days after each date that has one (calendar-sized)."""
    later = F.lead("trade_date", delay).over(Window.orderBy("trade_date")) if delay else F.col("trade_date")
    return (calendar.select("trade_date").distinct().select("trade_date", later.alias("later"))
            .where(F.col("later").isNotNull()))


def daily_turnover(held: DataFrame, calendar: DataFrame, rebalances: DataFrame) -> DataFrame:
    """(model, trade_date, turnover) of the held weights on rebalance dates that are return dates."""
    trade_days = calendar.join(rebalances.select(F.col("rebalance_date").alias("trade_date")),
                               "trade_date", "left_semi").select("model", "trade_date")
    held_on_trade_days = held.join(trade_days, ["model", "trade_date"], "left_semi")
    return turnover(held_on_trade_days, trade_days, ["model"], "trade_date")


def backtest_daily(held: DataFrame, returns: DataFrame, calendar: DataFrame,
                   rebalances: DataFrame, cost_bps: float = 10.0, delay: int = 0,
                   traded: DataFrame | None = None) -> DataFrame:
    """Daily gross and net return of the held weights; turnover on rebalances that trade.

    gross_ret = sum(weight * ret) with a missing or NULL return counting 0. Turnover is charged
    on rebalance dates that are return dates, against the previous such date's holdings. With a
    ``delay``, every date holds and trades what was due that many trading days before. Backtests of
    the same holdings can share their ``daily_turnover`` as ``traded``.
    """
    def due(table: DataFrame) -> DataFrame:
        if not delay:
            return table
        days = F.broadcast(trading_days_later(calendar, delay))
        return table.join(days, "trade_date").drop("trade_date").withColumnRenamed("later", "trade_date")

    rets = returns.select("trade_date", *ASSET, "ret")
    pnl = (due(held).join(rets, ["trade_date", *ASSET], "left")
           .groupBy("model", "trade_date")
           .agg(F.sum(F.col("weight") * F.coalesce(F.col("ret"), F.lit(0.0))).alias("gross_ret"),
                F.count(F.when(F.col("weight") > 0, 1)).alias("weight_count_long"),
                F.count(F.when(F.col("weight") < 0, 1)).alias("weight_count_short")))
    traded = daily_turnover(held, calendar, rebalances) if traded is None else traded
    out = (calendar.select("model", "trade_date")
           .join(pnl, ["model", "trade_date"], "left")
           .join(due(traded), ["model", "trade_date"], "left"))
    gross = F.coalesce("gross_ret", F.lit(0.0))
    t = F.coalesce("turnover", F.lit(0.0))
    return out.select(
        "model", "trade_date", gross.alias("gross_ret"),
        (gross - F.lit(cost_bps / 10000.0) * t).alias("net_ret"), t.alias("turnover"),
        F.coalesce("weight_count_long", F.lit(0)).cast("long").alias("weight_count_long"),
        F.coalesce("weight_count_short", F.lit(0)).cast("long").alias("weight_count_short"))


def cell_profits(held: DataFrame, returns: DataFrame) -> DataFrame:
    """What each model's long and short positions earned in every size-by-value cell, before costs.

    A position is one asset held on one date; a missing or NULL return earns 0.
    """
    size, value = size_and_value()
    earned = F.col("weight") * F.coalesce("ret", F.lit(0.0))

    def total(positions: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(positions, earned)), F.lit(0.0)).alias(name)

    rets = returns.select("trade_date", *ASSET, "ret")
    return held.join(rets, ["trade_date", *ASSET], "left").groupBy("model", size, value).agg(
        total(F.col("weight") > 0, "long_pnl"), total(F.col("weight") < 0, "short_pnl"),
        total(F.lit(True), "total_pnl"), F.count(F.lit(1)).alias("n_positions"))
