"""Stored tables: the factor table upsert and the CSV statistics report."""

import pytest
import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from alphaframe.plans import panel
from alphaframe.session import scratch_path
from alphaframe.sources.clean import upsert_factor_table

SCHEMA = ("trade_date DATE, mkt_rf DOUBLE, smb DOUBLE, hml DOUBLE, rmw DOUBLE, cma DOUBLE, "
          "umd DOUBLE, rf DOUBLE, published_at TIMESTAMP")


def _print(day, value, published):
    return (day, value, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0001, published)


def test_factor_upsert_keeps_latest_print(spark):
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    t0 = dt.datetime(2024, 1, 4)
    table = os.path.join(tempfile.mkdtemp(prefix="factor-table-"), "factors")
    first = spark.createDataFrame([_print(d1, 0.01, t0), _print(d2, 0.02, t0),
                                   _print(d2, 0.03, t0 + dt.timedelta(hours=1))], SCHEMA)
    out = {r["trade_date"]: r for r in upsert_factor_table(first, table).collect()}
    assert out[d1]["mkt_rf"] == 0.01 and out[d1]["n_prints"] == 1
    assert out[d2]["mkt_rf"] == 0.03 and out[d2]["n_prints"] == 2
    later = spark.createDataFrame([_print(d1, 0.05, t0 + dt.timedelta(days=3)),
                                   _print(d2, float("nan"), t0 - dt.timedelta(days=1))], SCHEMA)
    out = {r["trade_date"]: r for r in upsert_factor_table(later, table).collect()}
    assert out[d1]["mkt_rf"] == 0.05 and out[d1]["n_prints"] == 2
    assert out[d2]["mkt_rf"] == 0.03 and out[d2]["n_prints"] == 3
    assert len(out) == 2


def test_return_stats_report_is_csv_with_header(spark, odd):
    path = os.path.join(tempfile.mkdtemp(prefix="stats-report-"), "report")
    rows = panel.return_stats(spark, odd, out_path=path).count()
    parts = glob.glob(os.path.join(path, "part-*.csv"))
    assert parts and rows > 0
    with open(parts[0]) as fh:
        assert fh.readline().strip().startswith("universe,portfolio,n_obs,mean,std")


def test_roles_of_a_panel(spark):
    from alphaframe.sources.roles import infer_roles, select_features
    df = spark.createDataFrame([("U", dt.date(2024, 1, 2), "P", 0.1, 0.2, 0.3, 0.4, 1, 0.5)],
                               "universe STRING, trade_date DATE, portfolio STRING, ret DOUBLE, "
                               "f1 DOUBLE, f2 DOUBLE, `excess_return_t+21` DOUBLE, fold INT, "
                               "pred_ridge DOUBLE")
    roles = infer_roles(df)
    assert roles.target == "excess_return_t+21"
    assert roles.features == ["f1", "f2"]
    assert select_features(df, target="f2") == ["f1"]
    import pytest
    with pytest.raises(ValueError):
        select_features(df.select("universe", "trade_date", "portfolio", "ret"))


def test_resolve_target_computes_forward_return(spark, odd):
    from alphaframe.plans import inputs
    from alphaframe.sources.roles import resolve_target
    clean, factors = inputs.returns(spark, odd), inputs.factors(spark, odd)
    base = clean.select("universe", "trade_date", "portfolio", "ret")
    out = resolve_target(base, "excess_return_t+5", clean, factors)
    assert "excess_return_t+5" in out.columns
    assert out.where("`excess_return_t+5` IS NOT NULL").count() > 0
    import pytest
    with pytest.raises(KeyError):
        resolve_target(base, "mystery")


def test_one_infinite_value_leaves_later_frames_alone(spark):
    from alphaframe.operators.windows import forward_compound_excess, trailing_mean, trailing_mean_std
    values = [1.0, 2.0, float("inf"), 4.0, 5.0, 6.0, 7.0]
    rows = spark.createDataFrame([("a", i, x, 0.0) for i, x in enumerate(values)], "k string, t int, v double, r double")
    got = trailing_mean_std(trailing_mean(rows, ["k"], "t", "v", 2, "mean"), ["k"], "t", "v", 2, "mean2", "std")
    means = [row["mean"] for row in got.orderBy("t").collect()]
    assert means == [None, 1.5, float("inf"), float("inf"), 4.5, 5.5, 6.5]
    assert [row["std"] for row in got.orderBy("t").collect()][4:] == pytest.approx([0.5**0.5] * 3)
    ahead = forward_compound_excess(rows, ["k"], "t", "r", "v", 2, "y").orderBy("t").collect()
    assert [row["y"] for row in ahead] == [None, None, 0.0, 0.0, 0.0, None, None]


def test_loading_the_same_factor_prints_again_changes_nothing(spark, sf0001):
    from alphaframe.session import scratch_path
    from alphaframe.sources.clean import upsert_factor_table
    from alphaframe.sources.tables import read_table
    prints, table = read_table(spark, sf0001, "factor_daily"), scratch_path(spark, "factor-test")
    once = upsert_factor_table(prints, table).agg({"n_prints": "sum", "*": "count"}).first()
    assert upsert_factor_table(prints, table).agg({"n_prints": "sum", "*": "count"}).first() == once


def test_a_missing_column_is_named(spark, sf0001):
    from alphaframe.sources.predictions import long_scores
    store = spark.read.parquet(f"{sf0001}/pred_store.parquet")
    with pytest.raises(KeyError, match="fold"):
        long_scores(store.drop("fold"))
    with pytest.raises(KeyError, match="pred_"):
        long_scores(store.select("run_tag", "trade_date", "universe", "portfolio", "fold"))


def test_scores_of_one_model_stay_in_many_tasks(spark):
    from alphaframe.sources.predictions import long_scores
    store = spark.range(400).selectExpr(
        "'run_a' run_tag", "date_add(date'2020-01-01', cast(id as int)) trade_date", "'u' universe", "'SMALL LoBM' portfolio",
        "1 fold", "cast(id as double) pred_ridge", "cast(null as double) pred_nn")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        tasks = long_scores(store).groupBy("model", F.spark_partition_id().alias("task")).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {row["model"] for row in tasks} == {"ridge"} and sum(row["count"] for row in tasks) == 400
    assert len(tasks) > 1
