"""Tree-ensemble queries: forest and boosting walk-forward runs, the boosting study and its
feature importances."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..models import forest as rf
from ..models import trees as tr
from ..models.boosting import GRID, SHARDS, BoostingParams, boosted_walk_forward, quantile_edges
from ..models.design import fold_design
from ..models.packing import pack
from ..operators import folds as fl
from ..operators import signals as sg
from ..session import scratch_path

TOP_N = 12
STUDY_FALLBACK = BoostingParams(max_depth=3, learning_rate=0.03, n_estimators=600, min_child_weight=5, l2=1.0)
log = logging.getLogger(__name__)


def forest_fit(spark: SparkSession, root: str, fold: int | None = None,
               spec: fl.SplitSpec = fl.SplitSpec(), n_trees: int = tr.FOREST_TREES,
               panel: str | None = None) -> DataFrame:
    """Fit the default forest (100 trees, minimum split 20, square-root feature sampling) on one
    fold's training rows (the first fold unless ``fold`` is given).

    One row per feature: the fitted forest's importance, with the fold, its training-row count
    and the forest's tree and node counts.
    """
    design = fold_design(spark, root, spec, panel)
    chosen = [f for f in design.folds if fold is None or f.fold == fold][:1]
    schema = ("fold INT, feature STRING, importance DOUBLE, n_train BIGINT, "
              "num_trees INT, total_nodes BIGINT")
    if not chosen:
        return spark.createDataFrame([], schema)
    f = chosen[0]
    packed = pack(design, SHARDS)
    window = packed.window(f, "train")
    n_train = packed.moments(window)[0]
    if n_train < 2:
        return spark.createDataFrame([], schema)
    forest, windows = rf.as_forests(f.fold, [tr.FOREST_DEFAULT], [0])[0][0], {f.fold: window}
    grown = rf.grow_forests(packed, [forest], windows, quantile_edges(packed, windows), n_trees)
    shares, nodes = rf.feature_shares(grown)[0]
    rows = [(f.fold, name, share, n_train, n_trees, nodes) for name, share in zip(design.features, shares.tolist())]
    return spark.createDataFrame(rows, schema)


def forest_walk_forward(spark: SparkSession, root: str, spec: fl.SplitSpec = fl.SplitSpec(),
                        grid: list[dict] = tr.FOREST_GRID, n_trees: int = tr.FOREST_TREES,
                        parallelism: int = 16, panel: str | None = None, store: str | None = None) -> DataFrame:
    """Out-of-sample forest scores of every fold's test rows: 12 settings tuned on pooled
    validation IC, the winner refitted on train plus validation. A run that stopped goes on in its folder ``store``."""
    design = fold_design(spark, root, spec, panel)
    return rf.forest_walk_forward(spark, design, grid, n_trees, store or scratch_path(spark, "forest_walk_forward"),
                                  parallelism).predictions


def boosting_tuned(spark: SparkSession, root: str, spec: fl.SplitSpec = fl.SplitSpec(),
                   grid: list[BoostingParams] = GRID, panel: str | None = None, store: str | None = None) -> DataFrame:
    """Out-of-sample boosting scores: 32 settings tuned per fold on mean daily validation IC, the winner refitted on
    train plus validation (the first setting when no IC exists)."""
    return boosted_walk_forward(fold_design(spark, root, spec, panel), grid, store=store).predictions


@dataclass
class BoostingStudy:
    predictions: DataFrame   # (fold, universe, trade_date, portfolio, config_id, score, target)
    tuning_log: DataFrame    # (fold, config_id, model, val_ic, chosen, params)
    daily_ic: DataFrame      # (model, trade_date, ic, n_pairs, ic_roll)
    mean_ic: DataFrame       # (model, mean_ic, suspicious)
    importances: DataFrame   # (model, feature, importance, n_folds)


def boosting_study_run(spark: SparkSession, root: str, spec: fl.SplitSpec = fl.SplitSpec(),
                       grid: list[BoostingParams] = GRID,
                       window: int = 126, threshold: float = 0.05, panel: str | None = None,
                       store: str | None = None) -> BoostingStudy:
    """Boosting-only study: tuning log, test predictions (one per asset-day, checked), daily IC
    (degenerate days NULL), its strict rolling mean, mean IC with a leakage flag, and mean
    feature importances across folds. A fold needs 10 training rows; without a validation IC it takes
    ``STUDY_FALLBACK``. A model that ``threshold`` flags is also logged as a warning."""
    fallback = grid.index(STUDY_FALLBACK) if STUDY_FALLBACK in grid else 0
    run = boosted_walk_forward(fold_design(spark, root, spec, panel), grid, min_train=10, fallback=fallback, store=store)
    preds = run.predictions
    dupes = preds.groupBy("trade_date", "universe", "portfolio").count().where("count > 1")
    if dupes.limit(1).count():
        raise ValueError("boosting study scored an asset-day twice: the step is shorter than "
                         "the test window")
    scored = preds.select(F.lit("xgb").alias("model"), "trade_date", "universe", "portfolio",
                          "fold", "score", "target")
    daily = sg.rolling_ic(sg.daily_ic(scored), window, strict=True)
    means = (daily.groupBy("model").agg(F.avg("ic").alias("mean_ic"))
             .withColumn("suspicious", F.coalesce(F.abs("mean_ic") > threshold, F.lit(False))))
    for row in means.where("suspicious").collect():
        log.warning("The mean daily rank correlation of %s is %.3f: look for features that know the future",
                    row["model"], row["mean_ic"])
    return BoostingStudy(preds, run.tuning_log, daily, means, tr.mean_importance(run.importances))


def boosting_study(spark: SparkSession, root: str, **kw) -> DataFrame:
    """The study's test predictions with the setting that made them, its validation IC, each day's IC, rolling IC,
    mean IC and leakage flag."""
    st = boosting_study_run(spark, root, **kw)
    days = st.daily_ic.select("model", "trade_date", "ic", "ic_roll")
    settings = st.tuning_log.select("fold", "config_id", "val_ic", "params")
    return (st.predictions.withColumn("model", F.lit("xgb"))
            .join(days, ["model", "trade_date"], "left")
            .join(F.broadcast(st.mean_ic), "model", "left")
            .join(F.broadcast(settings), ["fold", "config_id"], "left")
            .select("model", "fold", "universe", "trade_date", "portfolio", "config_id", "params", "val_ic", "score", "target",
                    "ic", "ic_roll", "mean_ic", "suspicious"))


def boosting_tuning_log(spark: SparkSession, root: str, **kw) -> DataFrame:
    """The validation IC of every boosting setting in every fold, and the chosen one."""
    return boosting_study_run(spark, root, **kw).tuning_log.select("fold", "config_id", "params", "val_ic", "chosen")


def feature_importance(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Mean boosting feature importance per feature across fitted folds, NaN ignored."""
    return boosting_study_run(spark, root, **kw).importances.select(
        "feature", "importance", "n_folds")


def top_features(spark: SparkSession, root: str, n: int = TOP_N, **kw) -> DataFrame:
    """The ``n`` most important features of the boosting study, highest first (ties by name)."""
    imp = feature_importance(spark, root, **kw).where(F.col("importance").isNotNull())
    order = Window.orderBy(F.desc("importance"), "feature")
    return imp.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
