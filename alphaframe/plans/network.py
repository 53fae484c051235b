"""Neural-network queries: one-fold training histories, the network walk-forward, and the
capacity sweep and report across architectures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from ..models import network as nn
from ..models.design import FoldDesign, expand_role, fold_design
from ..models.packing import pack
from ..models.store import FoldModel, ModelStore, complete, score_stored
from ..operators import folds as fl
from ..operators import signals as sg
from ..operators.correlation import spearman

# Architectures of the capacity sweep: small (32, 16), medium (64, 32), large (128, 64, 32).
ARCHITECTURES = {"small": (32, 16), "medium": (64, 32), "large": (128, 64, 32)}
#: Folds that are stored together; a run that stops loses at most these.
FOLDS_TOGETHER = 64

HISTORY_SCHEMA = StructType([
    StructField("fold", IntegerType()), StructField("architecture", StringType()),
    StructField("hidden_dims", ArrayType(IntegerType())), StructField("num_params", LongType()),
    StructField("epoch", IntegerType()), StructField("train_loss", DoubleType()),
    StructField("val_loss", DoubleType()), StructField("best", StringType()),
])


def _units(folds: list[int], archs: dict[str, tuple[int, ...]]) -> list[nn.Unit]:
    out = []
    for f in folds:
        for j, (name, hidden) in enumerate(archs.items()):
            out.append(nn.Unit(f * len(archs) + j, f, name, tuple(hidden)))
    return out


def _unit_rows(design: FoldDesign, units: list[nn.Unit], role: str) -> DataFrame:
    """Rows of ``role`` for every unit: a fold's rows repeated once per architecture (unit ids
    are fold * number of architectures + architecture index)."""
    folds = sorted({u.fold for u in units})
    n_arch = len({u.arch for u in units})
    rows = expand_role(design, role, folds)
    arch = F.explode(F.sequence(F.lit(0), F.lit(max(n_arch, 1) - 1)))
    tagged = rows.select("*", arch.alias("_j"))
    return tagged.select((F.col("fold") * n_arch + F.col("_j")).cast("int").alias("unit"),
                         F.lit(role).alias("role"), "fold", "universe", "trade_date", "portfolio",
                         "x", "y")


def _history(spark: SparkSession, units: list[nn.Unit], result: nn.TrainResult, p: int) -> DataFrame:
    by_id = {u.unit: u for u in units}
    rows = []
    for unit, epoch, tl, vl in result.history:
        u = by_id[unit]
        rows.append((u.fold, u.arch, list(u.hidden), nn.num_params(nn.layer_sizes(p, u.hidden)),
                     epoch, tl, vl, "yes" if result.best_epoch.get(unit) == epoch else "no"))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def _one_fold(design: FoldDesign, fold: int | None) -> list[int]:
    chosen = [f.fold for f in design.folds if fold is None or f.fold == fold]
    return chosen[:1]


def mlp_fit(spark: SparkSession, root: str, fold: int | None = None,
            spec: fl.SplitSpec = fl.SplitSpec(),
            params: nn.NetworkParams = nn.NetworkParams(weight_decay=1e-4), panel: str | None = None) -> DataFrame:
    """Train one 64-32 ReLU network on one fold (the first unless ``fold`` is given) by
    mini-batch SGD with weight decay, inputs scaled on train, stopping early on validation MSE.
    One row per epoch with its train and validation loss; ``best`` marks the restored epoch."""
    design = fold_design(spark, root, spec, panel)
    units = _units(_one_fold(design, fold), {"medium": params.hidden})
    return _history(spark, units, nn.train_units(design, units, params), len(design.features))


def network_scores(design: FoldDesign, units: list[nn.Unit], params: nn.NetworkParams,
                   scale: bool) -> DataFrame:
    """Out-of-sample scores of every unit's test rows; untrained units score NULL."""
    models = nn.stored_models(nn.train_units(design, units, params, scale), units)
    rows = _unit_rows(design, units, "test").withColumnsRenamed({"fold": "of_fold", "unit": "fold"})
    keep = ["fold", "of_fold", "universe", "trade_date", "portfolio", "y"]
    return score_stored(rows, models, keep).withColumnsRenamed({"fold": "unit", "of_fold": "fold", "y": "target"})


def mlp_walk_forward(spark: SparkSession, root: str, spec: fl.SplitSpec = fl.SplitSpec(),
                     params: nn.NetworkParams = nn.NetworkParams(), panel: str | None = None,
                     store: str | None = None) -> DataFrame:
    """Network walk-forward: per fold, scale on train, train a 64-32 ReLU network with early
    stopping on validation loss (no refit), and score the fold's test rows.

    The models are kept in the folder ``store`` (a new one by default). A run that finds models of the same
    settings there trains only the folds that are missing.
    """
    design, packed = fold_design(spark, root, spec, panel), []

    def fit(folds: list[int]) -> list[FoldModel]:
        packed[:] = packed or [pack(design, params.shards)]
        units = _units(folds, {"medium": params.hidden})
        return list(nn.stored_models(nn.train_units(design, units, params, packed=packed[0]), units).values())

    settings = ("network", spec, params, design.features, design.first_date)
    models = complete(ModelStore(spark, store, settings), [f.fold for f in design.folds], fit, FOLDS_TOGETHER)
    return score_stored(expand_role(design, "test"), models, ["fold", "universe", "trade_date", "portfolio", "y"]).select(
        "fold", "universe", "trade_date", "portfolio", "score", F.col("y").alias("target"))


def capacity_sweep(spark: SparkSession, root: str, fold: int | None = None,
                   spec: fl.SplitSpec = fl.SplitSpec(),
                   params: nn.NetworkParams = nn.NetworkParams(),
                   architectures: dict = ARCHITECTURES, panel: str | None = None) -> DataFrame:
    """Train the small, medium and large networks on one fold (unscaled inputs) and return each
    one's per-epoch training history."""
    design = fold_design(spark, root, spec, panel)
    units = _units(_one_fold(design, fold), architectures)
    return _history(spark, units, nn.train_units(design, units, params, scale=False), len(design.features))


def capacity_report(spark: SparkSession, root: str, spec: fl.SplitSpec = fl.SplitSpec(),
                    params: nn.NetworkParams = nn.NetworkParams(),
                    architectures: dict = ARCHITECTURES, panel: str | None = None) -> DataFrame:
    """Per architecture across all folds: parameter count, mean of the pooled fold ICs, their
    Newey-West t-statistic (folds in order) and the pooled out-of-sample R-squared."""
    design = fold_design(spark, root, spec, panel)
    units = _units([f.fold for f in design.folds], architectures)
    scored = network_scores(design, units, params, scale=False)
    names = list(architectures)
    arch_of = F.element_at(F.array(*[F.lit(n) for n in names]),
                           (F.col("unit") % len(names) + 1).cast("int"))
    scored = scored.withColumn("model", arch_of)
    fold_ic = spearman(scored, ["model", "fold"], "score", "target", "ic")
    nw = sg.newey_west_tstat(fold_ic, order_col="fold").select(
        "model", "mean_ic", F.col("tstat").alias("nw_tstat"))
    r2 = sg.r2_oos(scored, ["model"]).select("model", "r2_oos")
    p = len(design.features)
    spark_ = scored.sparkSession
    meta = spark_.createDataFrame(
        [(name, list(h), nn.num_params(nn.layer_sizes(p, tuple(h))))
         for name, h in architectures.items()],
        "model STRING, hidden_dims ARRAY<INT>, num_params BIGINT")
    return (meta.join(nw, "model", "left").join(r2, "model", "left")
            .select(F.col("model").alias("architecture"), "hidden_dims", "num_params",
                    "mean_ic", "nw_tstat", "r2_oos"))

