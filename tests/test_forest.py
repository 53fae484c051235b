"""Forests against an exhaustive search, settings that share trees, and the walk-forward on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from alphaframe.models import forest as rf
from alphaframe.session import scratch_path
from test_models import made_up_design


def direct_scores(x, y, rows, size, depth):
    """Scores of one tree that tries every threshold of every feature; ``rows`` repeats what is drawn twice."""
    out, best = np.full(len(x), y[rows].mean()), (y[rows].sum()**2 / len(rows) + 1e-9, None)
    if len(rows) < size or depth == 0:
        return out
    for feature in range(x.shape[1]):
        for limit in np.unique(x[rows, feature])[:-1]:
            low = x[rows, feature] <= limit
            gain = y[rows[low]].sum()**2 / low.sum() + y[rows[~low]].sum()**2 / (~low).sum()
            if gain > best[0] + 1e-9:
                best = gain, (feature, limit)
    if best[1] is None:
        return out
    feature, limit = best[1]
    low = x[:, feature] <= limit
    left, right = (direct_scores(x, y, rows[side[rows]], size, None if depth is None else depth - 1) for side in (low, ~low))
    return np.where(low, left, right)


def test_settings_share_trees_that_equal_an_exhaustive_search():
    draw = np.random.default_rng(3)
    x = draw.integers(0, 30, (400, 4)).astype("u1")
    y, weights = (x[:, 0] > 12) * 2.0 + x[:, 1] * 0.1 + draw.normal(size=400), draw.poisson(1.0, 400)
    tree, rows = rf.grow(x, y, weights, 5, 4, None, [10, 40]), np.repeat(np.arange(400), weights)
    settings = [(None, 0), (None, 1), (2, 0), (3, 1), (0, 0)]
    for (depth, size), found in zip(settings, tree.scores(x, settings).T):
        # two features can split the drawn rows alike, and the others differently
        assert np.allclose(found[rows], direct_scores(x, y, rows, [10, 40][size], depth)[rows], atol=1e-5)


def test_a_setting_alone_gives_the_same_trees():
    draw = np.random.default_rng(6)
    x, y, weights = draw.integers(0, 32, (3000, 9)).astype("u1"), draw.normal(size=3000), draw.poisson(1.0, 3000)
    shared = rf.grow(x, y, weights, 1, 3, None, [10, 20]).scores(x, [(4, 1), (None, 1)])
    assert (shared[:, :1] == rf.grow(x, y, weights, 1, 3, 4, [20]).scores(x, [(4, 0)])).all()
    assert (shared[:, 1:] == rf.grow(x, y, weights, 1, 3, None, [20]).scores(x, [(None, 0)])).all()


def test_walk_forward_finds_the_signal(spark):
    design = made_up_design(spark)
    grid = [{"max_depth": depth, "min_samples_split": size, "max_features": "all"} for depth, size in ((0, 10), (None, 10), (None, 10**6))]
    run = rf.forest_walk_forward(spark, design, grid, 30, scratch_path(spark, "forest_test"), 16)
    rows = run.predictions.toPandas()
    assert set(rows["fold"]) == {1, 2} and len(rows) == 2 * 6 * 40 and rows["score"].corr(rows["target"]) > 0.8
    log = {(r["fold"], r["config_id"]): r for r in run.tuning_log.collect()}
    assert [log[f, 1]["chosen"] for f in (1, 2)] == [True, True] and log[1, 0]["val_ic"] is None and log[1, 2]["val_ic"] is None
    share = {(r["fold"], r["feature"]): r["importance"] for r in run.importances.collect()}
    assert share[1, "c"] < 0.2 and sum(share[1, name] for name in "abc") == pytest.approx(1)


def test_folds_without_known_targets_have_no_scores(spark):
    design = made_up_design(spark)
    design.rows = design.rows.withColumn("y", F.lit(None).cast("double"))
    run = rf.forest_walk_forward(spark, design, [{"max_depth": 2, "min_samples_split": 2, "max_features": "sqrt"}], 3,
                                 scratch_path(spark, "forest_test"), 16)
    assert run.predictions.where("score is null and config_id is null").count() == 480
    assert run.status == {1: "too_few_rows", 2: "too_few_rows"}
