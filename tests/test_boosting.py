"""Boosted trees against hand-computed ones, staged scores, and the walk-forward on made-up rows."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from alphaframe.models.boosting import (GRID, BoostingParams, bin_edges, binned, boosted_walk_forward, fit_folds, fit_rows,
                                        fit_together, settings_by_fit)
from alphaframe.models.packing import Layout, pack
from test_models import made_up_design

PLAIN = BoostingParams(max_depth=1, learning_rate=0.5, n_estimators=1, min_child_weight=1, l2=1.0, sampling=1.0)


def test_one_split_equals_the_hand_computed_tree():
    x, y = np.array([[1.0], [2.0], [3.0], [4.0]], "f4"), np.array([0.0, 0.0, 6.0, 6.0])
    model = fit_rows({0: (x, y)}, bin_edges(x), 3.0, PLAIN)
    # Residuals are -3, -3, 3, 3; each leaf is 0.5 * (+-6) / (2 + 1), and the split gains 36 / 3 + 36 / 3 - 0 / 5.
    assert model.stages(x, [0, 1]).tolist() == [[3.0, 2.0], [3.0, 2.0], [3.0, 4.0], [3.0, 4.0]]
    assert model.gains.tolist() == [24.0]
    assert fit_rows({0: (x, y)}, bin_edges(x), 3.0, replace(PLAIN, l2=4.0)).stages(x, [1])[:, 0].tolist() == [2.5, 2.5, 3.5, 3.5]


def direct_tree(x, left, rows, depth, params):
    """Values of one exact-split tree, by trying every threshold of every feature."""
    out, total = np.zeros(len(left)), left[rows].sum()
    best = (1e-12, None)
    for feature in range(x.shape[1]) if depth else ():
        for limit in np.unique(x[rows, feature])[:-1]:
            low, high = rows[x[rows, feature] <= limit], rows[x[rows, feature] > limit]
            gain = (left[low].sum()**2 / (len(low) + params.l2) + left[high].sum()**2 / (len(high) + params.l2)
                    - total**2 / (len(rows) + params.l2))
            if min(len(low), len(high)) >= params.min_child_weight and gain > best[0] + 1e-9:
                best = gain, (low, high)
    if best[1] is None:
        out[rows] = params.learning_rate * total / (len(rows) + params.l2)
        return out
    return sum(direct_tree(x, left, side, depth - 1, params) for side in best[1])


def test_trees_equal_an_exhaustive_search():
    draw = np.random.default_rng(2)
    x = draw.integers(0, 9, (60, 3)).astype("f4")
    y = (x[:, 0] > 4) * 2.0 + x[:, 1] * 0.3 + draw.normal(size=60)
    params = replace(PLAIN, max_depth=3, n_estimators=4, min_child_weight=4, learning_rate=0.3)
    edges = np.tile(np.arange(63, dtype="f4"), (3, 1))
    found = fit_rows({0: (x[:31], y[:31]), 1: (x[31:], y[31:])}, edges, 0.0, params).stages(x, [4])[:, 0]
    score = np.zeros(60)
    for _ in range(4):
        score += direct_tree(x, y - score, np.arange(60), 3, params)
    assert np.allclose(found, score)


def test_features_of_days_and_settings_fitted_together_change_no_tree():
    draw = np.random.default_rng(5)
    layout, day = Layout(np.array([1, 3, 4]), draw.normal(size=(20, 6)).astype("f4")), np.sort(draw.integers(0, 20, 900))
    own = draw.normal(size=(900, 3)).astype("f4")
    x = layout.features(day, own)
    assert (x[:, [1, 3, 4]] == own).all() and (x[:, [0, 2, 5]] == layout.days[day][:, [0, 2, 5]]).all()
    y, edges = x[:, 0] * x[:, 3] + x[:, 4] + draw.normal(size=900), bin_edges(x)
    settings = [BoostingParams(max_depth=depth, n_estimators=n, learning_rate=0.2) for depth, n in ((3, 9), (1, 12), (3, 5))]
    together = fit_together(binned(edges, [(0, 400), (1, 500)], day, own, layout), y, edges, 0.5, settings)
    for params, found in zip(settings, together):
        alone = fit_rows({0: (x[:400], y[:400]), 1: (x[400:], y[400:])}, edges, 0.5, params)
        assert (found.features == alone.features).all() and (found.thresholds == alone.thresholds).all()
        assert np.allclose(found.values, alone.values)


def test_first_trees_equal_a_shorter_fit():
    draw = np.random.default_rng(4)
    x, y = draw.normal(size=(300, 4)).astype("f4"), draw.normal(size=300)
    params = BoostingParams(max_depth=2, n_estimators=30)
    long, short = (fit_rows({0: (x, y)}, bin_edges(x), 0.0, replace(params, n_estimators=n)) for n in (30, 12))
    assert (long.stages(x, [12, 30])[:, 0] == short.stages(x, [12])[:, 0]).all()


def test_settings_share_fits():
    assert len(GRID) == len(set(GRID)) == 32
    fits = settings_by_fit(GRID)
    assert len(fits) == 16 and all([GRID[place].n_estimators for _, place in stages] == [300, 600] for _, stages in fits)


def test_where_a_fold_is_fitted_does_not_change_its_trees(spark):
    design = made_up_design(spark)
    packed, params = pack(design, 3), BoostingParams(max_depth=2, n_estimators=22, learning_rate=0.2, min_child_weight=3)
    one, many = (fit_folds(design, packed, {7: (1, params)}, "train", size)[7] for size in (1 << 20, 0))
    assert (one.features == many.features).all() and (one.thresholds == many.thresholds).all()
    assert np.allclose(one.values, many.values) and one.base == pytest.approx(many.base)


def test_rows_keep_only_what_differs_within_a_day(spark):
    design = made_up_design(spark)
    design.rows = design.rows.withColumn("x", F.concat(F.array(F.sin("t")), "x"))
    design.features = ["season", *design.features]
    packed, params = pack(design, 3), BoostingParams(max_depth=2, n_estimators=21, learning_rate=0.2, min_child_weight=3)
    assert packed.layout.own.tolist() == [1, 2, 3]
    one, many = (fit_folds(design, packed, {7: (1, params)}, "train", size)[7] for size in (1 << 20, 0))
    assert (one.features == many.features).all() and np.allclose(one.values, many.values)


def test_walk_forward_finds_the_signal_and_its_features(spark):
    design = made_up_design(spark)
    grid = [BoostingParams(max_depth=2, learning_rate=0.2, n_estimators=n, min_child_weight=w) for n in (1, 40) for w in (3, 1000)]
    run = boosted_walk_forward(design, grid)
    rows = run.predictions.toPandas()
    assert set(rows["fold"]) == {1, 2} and len(rows) == 2 * 6 * 40 and rows["score"].corr(rows["target"]) > 0.9
    log = {(r["fold"], r["config_id"]): r for r in run.tuning_log.collect()}
    assert len(log) == 8 and [log[f, 2]["chosen"] for f in (1, 2)] == [True, True]
    assert log[1, 1]["val_ic"] is None  # no leaf of 1000 rows: one score for all
    assert log[1, 2]["val_ic"] > log[1, 0]["val_ic"]
    share = {(r["fold"], r["feature"]): r["importance"] for r in run.importances.collect()}
    assert share[1, "c"] < 0.05 and sum(share[1, name] for name in "abc") == pytest.approx(1)


def test_folds_without_rows_have_no_scores(spark):
    design = made_up_design(spark)
    run = boosted_walk_forward(design, [BoostingParams(n_estimators=1)], min_train=10**6)
    assert run.predictions.where("score is null and config_id is null").count() == 480
    assert run.status == {1: "too_few_rows", 2: "too_few_rows"} and run.importances.count() == 0
