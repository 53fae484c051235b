"""Scores of new days from stored models, against a direct computation for each fold."""

import numpy as np
import pandas as pd
import pytest

from alphaframe.operators.folds import SplitSpec
from alphaframe.plans.scoring import score_new_days
from alphaframe.session import scratch_path

SPEC = SplitSpec(train=20, val=5, purge=5, test=5, step=5)


def made_up_panel(n_dates, assets=6):
    draw = np.random.default_rng(8)
    dates, rows = pd.bdate_range("2020-01-01", periods=70).date, []
    for t in range(70):
        for i in range(assets):
            values = (dates[t], "U", f"ME0{i} BM01", float(draw.normal(scale=0.01)), 0.0001, *draw.normal(size=2).tolist())
            gap = i == 1 and 18 <= t < 24 or i == 2 and t > 40  # outcomes known late, or never
            if t < n_dates and not gap:
                rows.append(values if (t, i) != (9, 3) else (*values[:3], None, *values[4:]))
    return pd.DataFrame(rows, columns=["trade_date", "universe", "portfolio", "ret", "rf", "f1", "f2"])


def direct_scores(panel, spec, horizon=5, alpha=0.01):
    dates = sorted(panel["trade_date"].unique())
    place = {d: i for i, d in enumerate(dates)}
    panel = panel.sort_values(["portfolio", "trade_date"]).reset_index(drop=True)
    panel["t"] = panel["trade_date"].map(place)
    y, known = np.full(len(panel), np.nan), np.full(len(panel), 10**6)
    for i in range(len(panel) - horizon):
        ahead = panel.iloc[i + 1:i + 1 + horizon]
        if (ahead["portfolio"] == panel.loc[i, "portfolio"]).all():
            known[i] = ahead["t"].iloc[-1]
            y[i] = ((1 + ahead["ret"] + ahead["rf"]).prod(skipna=False) / (1 + ahead["rf"]).prod()) - 1
    x, lead, out = panel[["rf", "f1", "f2"]].to_numpy(), spec.train + spec.val + spec.purge, {}
    for start in range(0, len(dates) - lead, spec.step):
        fit = (panel["t"] >= start) & (panel["t"] < start + spec.train + spec.val) & ~np.isnan(y) & (known < start + lead)
        mean, scale = x[fit].mean(0), x[fit].std(0)
        scale = np.where(scale > 1e-15, scale, 1)
        z = (x - mean) / scale
        slopes = np.linalg.solve(z[fit].T @ z[fit] + alpha * np.eye(3), z[fit].T @ (y[fit] - y[fit].mean()))
        for i in np.flatnonzero((panel["t"] >= start + lead) & (panel["t"] < start + lead + spec.step)):
            key = panel.loc[i, "trade_date"], panel.loc[i, "portfolio"]
            out[key] = start // spec.step + 1, y[fit].mean() + z[i] @ slopes
    return out


def stored_scores(spark, panel, store):
    folder = scratch_path(spark, "new_days")
    kinds = "trade_date date, universe string, portfolio string, ret double, rf double, f1 double, f2 double"
    spark.createDataFrame(panel.astype(object).where(panel.notna(), None).values.tolist(), kinds).write.parquet(f"{folder}/panel.parquet")
    found = score_new_days(spark, folder, store, "panel", SPEC, horizon=5).collect()
    return {(r["trade_date"], r["portfolio"]): (r["fold"], r["score"]) for r in found}


def test_scores_equal_direct_fits_and_stay_when_days_are_added(spark):
    store = scratch_path(spark, "new_day_models")
    early = stored_scores(spark, made_up_panel(48), store)
    expected = direct_scores(made_up_panel(48), SPEC)
    assert early.keys() == expected.keys() and all(early[k][0] == expected[k][0] for k in early)
    assert all(early[k][1] == pytest.approx(expected[k][1], rel=1e-6, abs=1e-12) for k in early)
    later = stored_scores(spark, made_up_panel(70), store)
    assert {k: later[k] for k in early} == early and max(fold for fold, _ in later.values()) == 8
    expected = direct_scores(made_up_panel(70), SPEC)
    assert all(later[k][1] == pytest.approx(expected[k][1], rel=1e-6, abs=1e-12) for k in expected)


def test_a_short_panel_has_no_scores(spark):
    assert stored_scores(spark, made_up_panel(30), None) == {}
