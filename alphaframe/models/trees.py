"""Settings of the tree ensembles, the choice among them, and the tables that their runs return."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, StringType,
                               StructField, StructType)

SEED = 42

# Forest defaults: 100 trees, unlimited depth, minimum split 20, square-root feature sampling.
FOREST_DEFAULT = {"max_depth": None, "min_samples_split": 20, "max_features": "sqrt"}
# Forest grid: depth {5, 10, unlimited} x minimum split {10, 20} x features {sqrt, log2}.
FOREST_GRID = [{"max_depth": d, "min_samples_split": s, "max_features": m}
               for d, s, m in itertools.product([5, 10, None], [10, 20], ["sqrt", "log2"])]
FOREST_TREES = 100


def choose(ics: dict[int, float | None], n_configs: int) -> int | None:
    """Highest validation IC, ties to the earliest configuration; None if no IC exists."""
    best = None
    for cid in range(n_configs):
        v = ics.get(cid)
        if v is None:
            continue
        if best is None or v > ics[best]:
            best = cid
    return best


PRED_SCHEMA = StructType([
    StructField("fold", IntegerType()), StructField("universe", StringType()),
    StructField("trade_date", DateType()),
    StructField("portfolio", StringType()), StructField("config_id", IntegerType()),
    StructField("score", DoubleType()), StructField("target", DoubleType()),
])
LOG_SCHEMA = StructType([
    StructField("fold", IntegerType()), StructField("config_id", IntegerType()),
    StructField("model", StringType()), StructField("val_ic", DoubleType()),
    StructField("chosen", BooleanType()),
    StructField("params", StringType()),
])
IMPORTANCE_SCHEMA = StructType([
    StructField("fold", IntegerType()), StructField("model", StringType()),
    StructField("feature", StringType()), StructField("importance", DoubleType()),
])


@dataclass
class TreeRun:
    predictions: DataFrame   # (fold, universe, trade_date, portfolio, config_id, score, target)
    tuning_log: DataFrame    # (fold, config_id, model, val_ic, chosen, params)
    importances: DataFrame   # (fold, model, feature, importance)
    status: dict[int, str]


def mean_importance(importances: DataFrame) -> DataFrame:
    """Mean importance per feature across fitted folds; NULL and NaN values are ignored."""
    v = F.when(~F.isnan("importance"), F.col("importance"))
    return importances.groupBy("model", "feature").agg(
        F.avg(v).alias("importance"), F.count(v).alias("n_folds"))

