"""Walk-forward folds and learners: fold layout, role expansion, ridge against the closed form,
network gradients, and the tree and network jobs on small inputs built here."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from alphaframe.models import network as nn
from alphaframe.models import trees as tr
from alphaframe.models.design import FoldDesign, expand_role, fold_bounds, fold_design
from alphaframe.models.linear import centred_system, ridge_solution, spread, triangle
from alphaframe.models.packing import Layout, Packed
from alphaframe.operators.folds import SplitSpec
from alphaframe.plans import network as pn
from alphaframe.plans import trees as pt

SMALL = SplitSpec(train=120, val=40, purge=5, test=20, step=60)


def test_fold_bounds_small_example():
    folds = fold_bounds(10, SplitSpec(train=3, val=2, purge=1, test=2, step=2))
    assert [(f.train, f.val, f.test) for f in folds] == [
        ((0, 2), (3, 4), (6, 7)), ((2, 4), (5, 6), (8, 9))]
    assert fold_bounds(7, SplitSpec(train=3, val=2, purge=1, test=2, step=2)) == []


def test_expand_role_matches_brute_force(spark):
    spec = SplitSpec(train=5, val=3, purge=1, test=2, step=2)
    n_dates = 23
    rows = spark.createDataFrame(
        [(u, t, t, [float(t)], None if t % 7 == 0 else float(t)) for t in range(n_dates)
         for u in ("A", "B")],
        "universe STRING, trade_date INT, t INT, x ARRAY<DOUBLE>, y DOUBLE").withColumn(
        "portfolio", F.lit("ME1 BM1"))
    design = FoldDesign(rows, fold_bounds(n_dates, spec), ["f"], spec)
    for role in ("train", "val", "test", "refit"):
        got = sorted((r["fold"], r["universe"], r["t"])
                     for r in expand_role(design, role).collect())
        want = sorted((f.fold, u, t) for f in design.folds for u in ("A", "B")
                      for t in range(f.window(role)[0], f.window(role)[1] + 1)
                      if role == "test" or t % 7 != 0)
        assert got == want, role


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    sizes = nn.layer_sizes(4, (5, 3))
    w = nn.init_params(sizes, 1)
    x = rng.normal(size=(7, 4))
    y = rng.normal(size=7)
    g = np.concatenate([np.append(gw, gb) for gw, gb in nn.gradients(nn.unpack(w, sizes), x, y, None, 0.01)[0]])

    def loss(v):
        err = nn.predict(v, sizes, x) - y
        decay = sum(0.5 * 0.01 * np.sum(wl * wl) for wl, _ in nn.unpack(v, sizes))
        return np.mean(err * err) + decay

    eps = 1e-6
    num = np.array([(loss(w + eps * e) - loss(w - eps * e)) / (2 * eps)
                    for e in np.eye(len(w))])
    assert np.allclose(g, num, rtol=1e-4, atol=1e-6)
    assert nn.num_params(sizes) == 4 * 5 + 5 + 5 * 3 + 3 + 3 + 1


def made_up_design(spark, n_dates=60, assets=40, seed=3):
    """Rows with a made-up signal in the first two of three features, and one row without a target."""
    draw = np.random.default_rng(seed)
    x = draw.normal(size=(n_dates, assets, 3)) * [1, 5, 0.1] + [0, 100, 0]
    y = np.maximum(x[:, :, 0], 0) - 0.1 * (x[:, :, 1] - 100)
    rows = [("U", t, f"P{i}", t, x[t, i].tolist(), None if t == i == 3 else float(y[t, i]))
            for t in range(n_dates) for i in range(assets)]
    frame = spark.createDataFrame(rows, "universe STRING, trade_date INT, portfolio STRING, t INT, x ARRAY<DOUBLE>, y DOUBLE")
    spec = SplitSpec(train=36, val=9, purge=3, test=6, step=6)
    return FoldDesign(frame, fold_bounds(n_dates, spec), ["a", "b", "c"], spec)


def test_network_learns_planted_signal(spark):
    design = made_up_design(spark)
    params = nn.NetworkParams(hidden=(16, 8), dropout=0.0, learning_rate=0.01, batch_size=64, max_epochs=25, patience=5, shards=3)
    result = nn.train_units(design, [nn.Unit(0, 1, "m", (16, 8))], params)
    losses = [loss for _, _, _, loss in result.history]
    best = int(np.argmin(losses))
    assert losses[best] < 0.1 and len(losses) <= 25
    assert losses[result.best_epoch[0] - 1] <= losses[best] + params.min_delta


def test_packed_scaling_equals_that_of_the_rows(spark):
    design = made_up_design(spark)
    result = nn.train_units(design, [nn.Unit(0, 2, "m", (4,))], nn.NetworkParams(max_epochs=1))
    x = np.stack([r["x"] for r in design.role_rows(design.folds[1], "train").collect()])
    assert np.allclose(result.scaling[0], [x.mean(0), x.std(0)], rtol=1e-9)


def test_where_a_fold_is_trained_does_not_change_its_model(spark):
    design = made_up_design(spark)
    params = nn.NetworkParams(max_epochs=5, patience=2, batch_size=50, learning_rate=0.05, shards=3)
    units = [nn.Unit(i, i + 1, "m", (6, 4)) for i in range(len(design.folds))]
    one, many = (nn.train_units(design, units, params, task_bytes=size) for size in (1 << 20, 0))
    assert len(one.weights) == len(units) == 2 and one.best_epoch == many.best_epoch
    assert np.allclose([h[:2] for h in one.history], [h[:2] for h in many.history])
    assert np.allclose([h[2:] for h in one.history], [h[2:] for h in many.history], rtol=1e-5)
    assert all(np.allclose(one.weights[u], many.weights[u], atol=1e-6) for u in one.weights)


def test_short_folds_are_not_trained(spark):
    design = made_up_design(spark)
    design.rows = design.rows.where("t < 36")
    assert nn.train_units(design, [nn.Unit(0, 1, "m", (4,))], nn.NetworkParams(max_epochs=1)).weights == {}


def test_choose_prefers_earliest_on_ties():
    assert tr.choose({0: 0.1, 1: 0.3, 2: 0.3}, 3) == 1
    assert tr.choose({0: None, 1: None}, 2) is None
    assert tr.choose({}, 3) is None


@pytest.fixture(scope="module")
def sf001_design(spark, sf001):
    return fold_design(spark, sf001, SMALL)


def test_least_squares_with_dependent_features_has_the_least_norm():
    x = np.random.default_rng(1).normal(size=(50, 3))
    x = np.column_stack([x, x[:, 0], np.full(50, 7.0)])  # a repeated and a constant feature
    y = x @ [1.0, 2.0, 3.0, 1.0, 0.0] + 5
    n, mx, my, r_x, r_y = centred_system(triangle(np.column_stack([np.ones(50), x, y])))
    assert n == 50 and spread(n, mx, r_x)[4] == 0
    w = ridge_solution(r_x, r_y, 0.0)
    assert np.allclose(w, [1, 2, 3, 1, 0]) and my - mx @ w == pytest.approx(5)


def test_forest_walk_forward_scores_every_test_row(spark, sf001, sf001_design):
    preds = pt.forest_walk_forward(spark, sf001, spec=SMALL, grid=tr.FOREST_GRID[:2], n_trees=5)
    n_test = expand_role(sf001_design, "test").count()
    assert preds.count() == n_test
    assert preds.where("score IS NULL").count() == 0
    assert preds.select("fold").distinct().count() == len(sf001_design.folds)


def test_mlp_walk_forward_scores_every_test_row(spark, sf001, sf001_design):
    params = nn.NetworkParams(max_epochs=3, patience=2)
    preds = pn.mlp_walk_forward(spark, sf001, spec=SMALL, params=params)
    assert preds.count() == expand_role(sf001_design, "test").count()
    assert preds.where("score IS NULL").count() == 0


def test_default_folds_need_a_long_calendar(spark, sf001):
    assert pt.forest_walk_forward(spark, sf001, grid=tr.FOREST_GRID[:1], n_trees=2).count() == 0


def test_data_folder_from_environment():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])


def test_one_shard_trains_by_plain_gradient_descent(spark):
    design = made_up_design(spark)
    params = nn.NetworkParams(hidden=(4,), dropout=0.1, batch_size=32, max_epochs=6, patience=2, shards=1, learning_rate=0.01)
    got = nn.train_units(design, [nn.Unit(0, 1, "m", (4,))], params)
    sets = {}
    for role in ("train", "val"):
        rows = design.role_rows(design.folds[0], role).orderBy((F.col("t") / 3).cast("int"), "trade_date", "universe", "portfolio").collect()
        sets[role] = np.stack([r["x"] for r in rows]), np.array([r["y"] for r in rows], "f4")
    mean, scale = sets["train"][0].mean(0), sets["train"][0].std(0)
    (x, y), (x_val, y_val) = [(((x - mean) / scale).astype("f4"), y) for x, y in sets.values()]
    sizes = nn.layer_sizes(3, (4,))
    w, best, losses = nn.init_params(sizes, params.seed), (np.inf, None, 0), []
    for epoch in range(1, params.max_epochs + 1):
        w, _ = nn.sgd_epoch(w, sizes, x, y, params, np.random.default_rng([params.seed, 0, 0, epoch]))
        losses.append(float(np.mean((nn.predict(w, sizes, x_val) - y_val) ** 2)))
        if losses[-1] < best[0] - params.min_delta:
            best = losses[-1], w, epoch
        elif epoch - best[2] >= params.patience:
            break
    assert [h[:2] for h in got.history] == [(0, i + 1) for i in range(len(losses))]
    assert np.allclose([h[3] for h in got.history], losses, rtol=1e-4)
    assert got.best_epoch == {0: best[2]}
    assert np.allclose(got.weights[0], best[1], atol=1e-4)


def test_network_rows_keep_features_of_days_once():
    draw, p = np.random.default_rng(8), 6
    layout, day = Layout(np.array([2, 5]), draw.normal(size=(30, p)).astype("f4")), draw.integers(0, 30, 5000).astype("i4")
    own, y = draw.normal(size=(5000, 2)).astype("f4"), draw.normal(size=5000).astype("f4")
    result = nn.TrainResult(scaling={1: (draw.normal(size=p), draw.uniform(1, 2, p))}, sizes={1: [p, 4, 1]})
    trainer = nn.Trainer(Packed(None, 21, np.zeros(p), np.ones(p), {}, layout), result, nn.NetworkParams())
    piece = {"unit": 1, "train": True, "shard": 0, "block": 0, "piece": 0, "n": 5000,
             "day": day.tobytes(), "x": own.tobytes(), "y": y.tobytes()}
    rows, _ = trainer.read([pa.RecordBatch.from_pylist([piece])])[1][True, 0]
    mean, scale = result.scaling[1]
    assert np.allclose(rows[np.arange(5000)], (layout.features(day, own) - mean) / scale, atol=1e-5)
    assert rows.day.nbytes + rows.own.nbytes + rows.layout.days.nbytes < 5000 * p * 4 * 0.6
