"""The full purged walk-forward study: ridge, forest, network and optional boosting scores of
every fold's test rows, with each model's pooled rank correlation per fold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import network as nn
from ..models import trees as tr
from ..models.boosting import GRID, BoostingParams, boosted_walk_forward
from ..models.design import fold_design
from ..models.forest import forest_walk_forward
from ..operators import folds as fl
from ..operators.correlation import spearman
from ..session import materialize, scratch_path
from . import models
from .network import _units, network_scores

PRED_COLUMNS = ["model", "fold", "universe", "trade_date", "portfolio", "score", "target"]


def walk_forward(spark: SparkSession, root: str, spec: fl.SplitSpec = fl.SplitSpec(),
                 include_boosting: bool = False, forest_grid: list[dict] = tr.FOREST_GRID,
                 n_trees: int = tr.FOREST_TREES, boosting_grid: list[BoostingParams] = GRID,
                 params: nn.NetworkParams = nn.NetworkParams(),
                 parallelism: int = 16, panel: str | None = None) -> DataFrame:
    """Long out-of-sample predictions ``(model, fold, universe, trade_date, portfolio, score,
    target)`` of every model, each row carrying its model's pooled IC over the fold's test rows
    (``fold_ic``). Folds are numbered from 1; all models share one stored design table."""
    design = fold_design(spark, root, spec, panel)
    ridge = models.ridge_scores(spark, root, spec=spec, design=design).withColumn("model", F.lit("ridge"))
    forest = forest_walk_forward(spark, design, forest_grid, n_trees, scratch_path(spark, "walk_forward_rf"), parallelism).predictions
    units = _units([f.fold for f in design.folds], {"nn": params.hidden})
    network = network_scores(design, units, params, scale=True).withColumn("model", F.lit("nn"))
    parts = [ridge.select(PRED_COLUMNS), forest.withColumn("model", F.lit("rf")).select(PRED_COLUMNS),
             network.select(PRED_COLUMNS)]
    if include_boosting:
        boost = boosted_walk_forward(design, boosting_grid).predictions
        parts.append(boost.withColumn("model", F.lit("xgb")).select(PRED_COLUMNS))
    # stored once: the rank correlation reads the scores several times
    preds = materialize(reduce(DataFrame.unionByName, parts))
    ics = spearman(preds, ["model", "fold"], "score", "target", "fold_ic").select(
        "model", "fold", "fold_ic")
    return preds.join(ics, ["model", "fold"], "left")
