"""Properties that hold whatever the data: no look-ahead in features, rank correlations that
ignore increasing transforms, bounded turnover, legs that sum to one, costs that only lower
returns, and plans that stay on the JVM."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from alphaframe.operators import portfolio as pf
from alphaframe.operators.correlation import spearman
from alphaframe.operators.features import asset_features
from alphaframe.plans import inputs, panel, portfolios, signals
from alphaframe.sources.clean import clean_returns
from alphaframe.sources.tables import read_table

KEY = ["universe", "trade_date", "portfolio"]


def test_asset_features_ignore_later_data(spark, odd):
    clean = inputs.returns(spark, odd).select(*KEY, "ret")
    cut = dt.date(2020, 1, 1)
    changed = clean.withColumn(
        "ret", F.when(F.col("trade_date") > F.lit(cut), F.col("ret") * 3 + 0.01).otherwise(F.col("ret")))
    a = asset_features(clean).where(F.col("trade_date") <= F.lit(cut))
    b = asset_features(changed).where(F.col("trade_date") <= F.lit(cut))
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rank_correlation_ignores_increasing_transforms(spark, odd):
    # Scaling by a power of two and negating are exact in floating point, so no two distinct
    # scores merge: the correlation must stay equal, or flip its sign.
    scored = inputs.scored(spark, odd)
    base = spearman(scored, ["model", "trade_date"], "score", "target")
    for factor, sign in ((8.0, 1.0), (-0.25, -1.0)):
        moved = spearman(scored.withColumn("score", F.col("score") * factor),
                         ["model", "trade_date"], "score", "target")
        joined = base.alias("a").join(moved.alias("b"), ["model", "trade_date"], "full")
        bad = joined.where(~(F.col("a.ic") * sign).eqNullSafe(F.col("b.ic"))
                           & ~(F.abs(F.col("a.ic") * sign - F.col("b.ic")) < 1e-12))
        assert bad.count() == 0


def test_forward_backtest_bounds(spark, odd):
    bt = portfolios.forward_backtest(spark, odd)
    assert bt.count() > 0
    assert bt.where((F.col("turnover") < -1e-12) | (F.col("turnover") > 2 + 1e-12)).count() == 0
    assert bt.where(F.col("net_ret") > F.col("gross_ret") + 1e-15).count() == 0


def test_disjoint_legs_sum_to_plus_and_minus_one(spark, odd):
    holdings = portfolios.long_short_holdings(spark, odd)
    sums = holdings.groupBy("model", "trade_date").agg(
        F.sum(F.when(F.col("weight") > 0, F.col("weight"))).alias("long"),
        F.sum(F.when(F.col("weight") < 0, F.col("weight"))).alias("short"),
        F.count(F.lit(1)).alias("n"))
    disjoint = sums.where("n >= 2")
    assert disjoint.count() > 0
    assert disjoint.where((F.abs(F.col("long") - 1) > 1e-9) | (F.abs(F.col("short") + 1) > 1e-9)).count() == 0


def test_higher_costs_never_raise_net_returns(spark, odd):
    grid = portfolios.cost_grid(spark, odd, [0.0, 10.0, 50.0]).collect()
    by_model = {}
    for r in grid:
        by_model.setdefault(r["model"], {})[r["cost_bps"]] = r["ann_return"]
    for model, vals in by_model.items():
        seq = [vals[c] for c in (0.0, 10.0, 50.0) if vals.get(c) is not None]
        assert seq == sorted(seq, reverse=True), model


def test_turnover_starts_from_cash_and_counts_a_full_swap_as_two(spark):
    rows = [("m", dt.date(2024, 1, 31), "U", a, s, 0.0) for a, s in
            [("A", 1.0), ("B", 2.0), ("C", 3.0), ("D", 4.0)]]
    rows += [("m", dt.date(2024, 2, 29), "U", a, s, 0.0) for a, s in
             [("A", 4.0), ("B", 3.0), ("C", 2.0), ("D", 1.0)]]
    scored = spark.createDataFrame(rows, "model STRING, trade_date DATE, universe STRING, "
                                         "portfolio STRING, score DOUBLE, target DOUBLE")
    rebal = pf.rebalance_dates(scored.select("trade_date").distinct())
    bt = {r["trade_date"]: r for r in pf.backtest_forward(scored, rebal, top_frac=0.25).collect()}
    assert bt[dt.date(2024, 1, 31)]["turnover"] == pytest.approx(1.0)
    assert bt[dt.date(2024, 2, 29)]["turnover"] == pytest.approx(2.0)


@pytest.mark.parametrize("query", [panel.feature_panel, signals.signal_diagnostics,
                                   portfolios.forward_backtest, panel.return_stats_summary])
def test_relational_plans_run_no_python(spark, odd, query, capsys):
    query(spark, odd).explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_cleaning_shuffles_once(spark, odd):
    plan = clean_returns(read_table(spark, odd, "port_returns"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
