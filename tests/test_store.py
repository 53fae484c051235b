"""Stored models: the same scores as the run that fitted them, resumed runs, and studies on a finished panel."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from alphaframe.models import boosting, network
from alphaframe.models.boosting import BoostingParams, boosted_walk_forward
from alphaframe.models.design import finished_panel_design
from alphaframe.models.store import SCORERS, FoldModel, ModelStore, complete, score_stored
from alphaframe.operators.folds import SplitSpec
from alphaframe.plans import network as network_plans
from alphaframe.plans import trees as tree_plans
from alphaframe.session import scratch_path
from test_models import made_up_design

SHORT = SplitSpec(train=252, val=63, purge=21, test=21, step=462)


def test_a_stopped_run_goes_on_with_the_missing_folds(spark):
    folder, fitted = scratch_path(spark, "store_test"), []

    def fit(folds, stop_at=None):
        if stop_at in folds:
            raise RuntimeError("stopped")
        fitted.extend(folds)
        return [FoldModel(fold, "ridge", {"c0": np.array(float(fold)), "w": np.ones(2)}, {"n": fold}) for fold in folds]

    store = ModelStore(spark, folder, ("made up", 1))
    assert store.models() == {} and store.folds() == set()
    with pytest.raises(RuntimeError):
        complete(store, [1, 2, 3, 4, 5], lambda folds: fit(folds, 5), together=2)
    models = complete(ModelStore(spark, folder, ("made up", 1)), [1, 2, 3, 4, 5], fit, together=2)
    assert fitted == [1, 2, 3, 4, 5] and [m.notes for m in models.values()] == [{"n": i} for i in range(1, 6)]
    assert ModelStore(spark, folder, ("made up", 2)).folds() == set()
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (5, [0.0, 1.0]), (9, [1.0, 1.0])], "fold int, x array<double>")
    assert {r["fold"]: r["score"] for r in score_stored(rows, models, ["fold"]).collect()} == {1: 4.0, 5: 6.0, 9: None}


def test_stored_boosting_and_network_models_score_as_fitted(spark):
    design = made_up_design(spark)
    x = np.random.default_rng(1).normal(size=(50, 3)) * [1, 5, 0.1] + [0, 100, 0]
    units = [network.Unit(1, 1, "m", (4,))]
    trained = network.train_units(design, units, network.NetworkParams(hidden=(4,), max_epochs=2))
    arrays = network.stored_models(trained, units)[1].arrays
    mean, scale = trained.scaling[1]
    assert np.allclose(SCORERS["network"](arrays, x), network.predict(trained.weights[1], [3, 4, 1], (x - mean) / scale), atol=1e-5)
    folder, grid = scratch_path(spark, "boosting_test"), [BoostingParams(max_depth=2, n_estimators=5, learning_rate=0.3)]
    first = boosted_walk_forward(design, grid, store=folder).predictions.orderBy("fold", "trade_date", "portfolio").collect()
    packed = boosting.pack
    boosting.pack = None  # a second run has nothing to fit, so it must not pack rows
    try:
        assert boosted_walk_forward(design, grid, store=folder).predictions.orderBy("fold", "trade_date", "portfolio").collect() == first
    finally:
        boosting.pack = packed


def test_studies_run_on_a_finished_panel(spark, sf0001):
    panel = spark.read.parquet(f"{sf0001}/model_panel.parquet")
    design = finished_panel_design(panel, SHORT)
    assert len(design.features) == 56 and "ret" not in design.features and [f.fold for f in design.folds] == [1, 2, 3]
    n_test = panel.join(design.rows.where(" or ".join(f"t between {f.test[0]} and {f.test[1]}" for f in design.folds))
                        .select("trade_date").distinct(), "trade_date").count()
    named = panel.withColumnRenamed("pf_mom_252_21", "momentum").withColumn("target", F.col("ret") * 2)
    assert finished_panel_design(named, SHORT, "target").features == [f if f != "pf_mom_252_21" else "momentum" for f in design.features]
    scored = {
        "boosting": tree_plans.boosting_tuned(spark, sf0001, SHORT, [BoostingParams(n_estimators=3)], panel="model_panel"),
        "network": network_plans.mlp_walk_forward(spark, sf0001, SHORT, network.NetworkParams(max_epochs=2), panel="model_panel"),
        "forest": tree_plans.forest_walk_forward(spark, sf0001, SHORT, n_trees=2, panel="model_panel",
                                                 grid=[{"max_depth": 3, "min_samples_split": 20, "max_features": "sqrt"}])}
    for name, rows in scored.items():
        assert rows.where("score is not null").count() == n_test > 0, name
