"""Walk-forward folds, the rows they use, and the full study, each against a direct computation."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from alphaframe.models.design import finished_panel_design
from alphaframe.models.network import NetworkParams
from alphaframe.operators import folds as fl
from alphaframe.operators.folds import SplitSpec
from alphaframe.plans import inputs, network, panel, walk_forward

SHORT = SplitSpec(train=252, val=63, purge=21, test=21, step=462)


@pytest.mark.parametrize("spec", [SplitSpec(5, 3, 2, 2, 2), SplitSpec(4, 2, 0, 3, 1), SplitSpec(30, 9, 1, 1, 1)])
def test_folds_roles_and_audit(spark, spec):
    dates = pd.bdate_range("2021-03-01", periods=23).date.tolist()
    calendar = spark.createDataFrame([(d, i) for i, d in enumerate(dates)], "trade_date date, t int")
    splits, roles = {}, set()
    for start in range(0, len(dates) - spec.length + 1, spec.step):
        fold, at, bounds = start // spec.step + 1, start, []
        for role in ("train", "val", "purge", "test"):
            days = dates[at:at + getattr(spec, role)]
            at += len(days)
            bounds += [days[0], days[-1]] if days else [None, None]
            roles |= {(d, fold, role) for d in days if role != "purge"}
        splits[fold] = tuple(bounds)
    assert {r[0]: tuple(r[1:]) for r in fl.walk_forward_splits(calendar, spec).collect()} == splits
    assert {(r["trade_date"], r["fold"], r["role"]) for r in fl.fold_roles(calendar, spec).collect()} == roles


def test_refit_rows_and_summary_of_the_panel(spark, sf001):
    spec = SplitSpec(train=120, val=40, purge=5, test=20, step=60)
    features, target = panel.feature_panel(spark, sf001).toPandas(), panel.forward_excess_return(spark, sf001).toPandas()
    summary = panel.panel_summary(spark, sf001).first().asDict()
    dates = sorted(features["trade_date"].unique())
    assert set(summary.values()) == {len(features), features.shape[1], dates[0], dates[-1]}
    rows = features[["universe", "trade_date", "portfolio"]].merge(target).dropna(subset=["target"])
    found = panel.refit_rows(spark, sf001, spec).groupBy("fold").agg(F.count("*").alias("n"), F.sum("target").alias("s")).collect()
    assert len(found) == (len(dates) - spec.length) // spec.step + 1
    for row in found:
        start = (row["fold"] - 1) * spec.step
        mine = rows[rows["trade_date"].isin(dates[start:start + spec.train + spec.val])]
        assert (row["n"], row["s"]) == (len(mine), pytest.approx(mine["target"].sum()))


def test_capacity_report_sums_up_the_folds(spark, sf0001):
    sizes = {"one": (3,), "two": (4, 2)}
    params = NetworkParams(max_epochs=2, learning_rate=1e-4)
    report = {r["architecture"]: r for r in network.capacity_report(
        spark, sf0001, SHORT, params, sizes, panel="model_panel").collect()}
    assert {name: r["num_params"] for name, r in report.items()} == {"one": 57 * 3 + 4, "two": 57 * 4 + 5 * 2 + 3}
    assert all(-1 <= r["mean_ic"] <= 1 and np.isfinite(r["r2_oos"]) for r in report.values())
    history = network.capacity_sweep(spark, sf0001, 2, SHORT, params, sizes, panel="model_panel").toPandas()
    assert history.groupby("architecture")["epoch"].apply(list).to_dict() == {"one": [1, 2], "two": [1, 2]}
    assert set(history["fold"]) == {2}


def test_panel_brings_its_target_without_a_join_by_asset_and_day(spark, sf001):
    key = ["universe", "trade_date", "portfolio"]
    found = inputs.panel_with_target(spark, sf001)
    joined = panel.feature_panel(spark, sf001).join(panel.forward_excess_return(spark, sf001).select(*key, "target"), key, "left")
    assert found.count() == joined.count() > 0 and found.select(joined.columns).exceptAll(joined).isEmpty()
    by_asset = [bool(re.search(r"portfolio#\d+ = portfolio#\d+", x._jdf.queryExecution().optimizedPlan().toString())) for x in (found, joined)]
    assert by_asset == [False, True]


def test_design_computes_its_panel_once(spark):
    dates, seen = pd.bdate_range("2021-03-01", periods=12).date.tolist(), spark.sparkContext.accumulator(0)

    def counted(value):
        seen.add(1)
        return value

    rows = [("u", d, name, float(i)) for i, d in enumerate(dates) for name in ("a", "b")]
    table = spark.createDataFrame(rows, "universe string, trade_date date, portfolio string, size double")
    table = table.withColumn("trade_date", F.udf(counted, "date").asNondeterministic()("trade_date")).withColumn("target", F.col("size"))
    found = finished_panel_design(table, SplitSpec(5, 3, 2, 2, 2), "target")
    assert {(r["trade_date"], r["t"], r["x"][0]) for r in found.rows.collect()} == {(d, i, float(i)) for i, d in enumerate(dates)}
    assert (len(found.folds), found.first_date, seen.value) == (1, dates[0], len(rows))
