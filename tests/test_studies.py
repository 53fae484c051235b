"""Backtest studies, factor regressions, the live portfolio and published predictions, each held against
a direct computation in pandas or NumPy."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from alphaframe.operators.attribution import factor_regressions
from alphaframe.operators.features import FEATURES
from alphaframe.plans import inputs, live, portfolios, signals
from alphaframe.sources.predictions import long_scores, read_predictions, write_predictions

ASSET = ["universe", "portfolio"]


def ahead(rows: pd.DataFrame, horizon: int) -> pd.Series:
    """Compound excess return over each asset's next rows, one product at a time."""
    rows = rows.sort_values([*ASSET, "trade_date"])
    out = pd.Series(np.nan, rows.index)
    for _, asset in rows.groupby(ASSET):
        gross, cash = 1 + asset["ret"] + asset["rf"], 1 + asset["rf"]
        for i in range(len(asset) - horizon):
            steps = gross.iloc[i + 1:i + 1 + horizon]
            if (steps > 0).all():
                out[asset.index[i]] = steps.prod() / cash.iloc[i + 1:i + 1 + horizon].prod() - 1
    return out


def test_daily_backtests_read_returns_from_the_first_rebalance_on(spark, odd):
    clean, rebalances, _, calendar = portfolios._daily_inputs(spark, odd)
    first, earliest, day = (table.agg({column: "min"}).first()[0] for table, column in (
        (rebalances, "rebalance_date"), (clean, "trade_date"), (calendar, "trade_date")))
    assert day < first <= earliest


def test_monthly_tenth_of_the_study_matches_the_daily_backtest(spark, odd):
    daily = portfolios.daily_backtest(spark, odd).toPandas().sort_values("trade_date")
    study = portfolios.rebalance_study(spark, odd).toPandas()
    assert study.equals(study.sort_values(["rebalance", "top_frac", "model"], ignore_index=True))
    assert len(study) == 9 * daily["model"].nunique()
    start = portfolios.rebalance_calendar(spark, odd).toPandas()["rebalance_date"].min()
    for _, row in study[(study["rebalance"] == "M") & (study["top_frac"] == 0.1)].iterrows():
        days = daily[(daily["model"] == row["model"]) & (daily["trade_date"] >= start)]
        r = days["net_ret"]
        growth = (1 + r).cumprod()
        expected = {"n_days": len(r), "ann_return": growth.iloc[-1] ** (252 / len(r)) - 1,
                    "ann_vol": r.std() * 252 ** 0.5, "sharpe": (r.mean() * 252 - 0.02) / (r.std() * 252 ** 0.5),
                    "max_drawdown": (growth / growth.cummax() - 1).min(),
                    "ann_turnover": days["turnover"].sum() * 252 / len(r)}
        assert row[list(expected)].astype(float).to_dict() == pytest.approx(expected, rel=1e-9, nan_ok=True)


def test_ic_by_horizon_matches_brute_force(spark, odd):
    rf = inputs.factors(spark, odd).select("trade_date", "rf")
    rows = inputs.returns(spark, odd).join(rf, "trade_date", "left").toPandas()
    scores = inputs.scores(spark, odd).toPandas()
    got = signals.ic_by_horizon(spark, odd, (1, 5)).toPandas().set_index(["model", "horizon"])
    assert len(got) == 2 * scores["model"].nunique()
    for horizon in (1, 5):
        rows["target"] = ahead(rows, horizon).round(12)
        pairs = scores.merge(rows[["trade_date", *ASSET, "target"]]).dropna(subset=["score", "target"])
        for model, days in pairs.groupby("model"):
            ic = pd.Series([day["score"].rank().corr(day["target"].rank()) for _, day in days.groupby("trade_date")
                            if day["score"].nunique() > 1 and day["target"].nunique() > 1])
            row = got.loc[(model, horizon)]
            assert row["n_days"] == len(ic)
            assert row["mean_ic"] == pytest.approx(ic.mean(), abs=1e-9)
            assert row["ic_std"] == pytest.approx(ic.std(), abs=1e-9)
            assert row["hit_rate"] == pytest.approx((ic > 1e-12).mean(), abs=1e-9)


def test_factor_regression_finds_exposures_and_leaves_unknown_ones_null(spark):
    # Returns made up for this test: model "a" has known exposures and noise, "b" never trades, "c" is too short.
    rng = np.random.default_rng(5)
    f = rng.normal(0, 0.01, (60, 2))
    y = 0.001 + f @ [0.5, -2.0] + rng.normal(0, 0.001, 60)
    day = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    rows = [("a", day[i], float(y[i]), *map(float, f[i])) for i in range(60)]
    rows += [("a", dt.date(2021, 1, 1), 9.0, None, 0.1), ("a", dt.date(2021, 1, 2), 9.0, float("inf"), 0.1)]
    rows += [("b", day[i], 0.0, *map(float, f[i])) for i in range(60)] + [("c", day[i], 0.1 * i, 0.1, 0.2) for i in range(3)]
    table = spark.createDataFrame(rows, "model string, trade_date date, r double, x double, z double")
    got = factor_regressions(table, "r", ["x", "z"]).toPandas().set_index(["model", "term"])

    design = np.column_stack([np.ones(60), f])
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    errors = y - design @ coef
    std_error = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * (errors @ errors) / 57)
    a = got.loc["a"].loc[["alpha", "x", "z"]]
    assert a["coef"].to_numpy() == pytest.approx(coef)
    assert a["tstat"].to_numpy() == pytest.approx(coef / std_error)
    assert a["r2"].to_numpy() == pytest.approx([1 - errors.var() / y.var()] * 3)
    assert set(a["n_days"]) == {60}
    assert got.loc["b", "coef"].tolist() == [0, 0, 0] and got.loc["b", ["tstat", "r2"]].isna().all(axis=None)
    assert got.loc["c", ["coef", "tstat", "r2"]].isna().all(axis=None) and set(got.loc["c", "n_days"]) == {3}


def test_live_portfolio_matches_a_direct_ridge_fit(spark, sf0001):
    panel = spark.read.parquet(f"{sf0001}/model_panel.parquet").toPandas()
    dates = np.sort(panel["trade_date"].unique())
    panel = panel[panel["trade_date"] >= dates[-1282]].reset_index(drop=True)
    panel["y"] = ahead(panel, 21)
    fit = panel[(panel["trade_date"] <= dates[-23]) & panel["y"].notna()]
    mean, std = fit[FEATURES].mean(), fit[FEATURES].std(ddof=0)
    z, y = ((fit[FEATURES] - mean) / std).to_numpy(), fit["y"].to_numpy()
    slopes = np.linalg.solve(z.T @ z + 0.01 * np.eye(z.shape[1]), z.T @ (y - y.mean()))
    today = panel[panel["trade_date"] == dates[-1]].sort_values(ASSET)
    expected = y.mean() + ((today[FEATURES] - mean) / std).to_numpy() @ slopes

    got = live.live_portfolio(spark, sf0001).toPandas().sort_values(ASSET)
    assert got[ASSET].to_numpy().tolist() == today[ASSET].to_numpy().tolist()
    assert got["score"].to_numpy() == pytest.approx(expected, rel=1e-6, abs=1e-9)
    k = max(1, len(got) // 10)
    order = got.sort_values(["score", *ASSET])
    assert order["weight"].to_numpy() == pytest.approx([-1 / k] * k + [0] * (len(got) - 2 * k) + [1 / k] * k)
    assert order["leg"].tolist() == ["short"] * k + ["none"] * (len(got) - 2 * k) + ["long"] * k
    with pytest.raises(ValueError, match="trading days"):
        live.live_portfolio(spark, sf0001, window=100_000)


def test_written_predictions_reload_and_faults_are_named(spark, tmp_path):
    # Scores made up for this test.
    day = dt.date(2024, 12, 31)
    run = spark.createDataFrame([("r", day, "U", "A", 1, 0.5), ("r", dt.date(2025, 1, 2), "U", "A", 1, None)],
                                "run_tag string, trade_date date, universe string, portfolio string, fold int, pred_ridge double")
    key = ["trade_date", "universe", "portfolio"]
    write_predictions(run, f"{tmp_path}/run")
    stored = read_predictions(spark, f"{tmp_path}/run", run.schema, key)
    assert sorted(long_scores(stored, "r").collect())[0]["score"] == 0.5
    assert (tmp_path / "run" / "year=2024").is_dir()
    write_predictions(run.drop("pred_ridge"), f"{tmp_path}/short")
    with pytest.raises(KeyError, match="pred_ridge"):
        read_predictions(spark, f"{tmp_path}/short", run.schema, key)
    write_predictions(run.union(run), f"{tmp_path}/twice")
    with pytest.raises(ValueError, match="repeats"):
        read_predictions(spark, f"{tmp_path}/twice", run.schema, key)
    write_predictions(run.where("false"), f"{tmp_path}/empty")
    assert read_predictions(spark, f"{tmp_path}/empty", run.schema, key).count() == 0
