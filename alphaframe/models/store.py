"""Fitted models stored by fold.

A run that stopped goes on with the folds that have no model yet, and new days are scored without a new fit. All
model families share one table and one scorer: a model is a set of named arrays, which its family's function in
``SCORERS`` turns into scores.
"""

from __future__ import annotations

import hashlib
import io
import json
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path, ship_package

TABLE = "settings string, fold int, family string, model binary, notes string"
#: (arrays of a model, features) -> scores, by family; each family's module adds its own.
SCORERS: dict[str, Callable[[dict[str, np.ndarray], np.ndarray], np.ndarray]] = {}


@dataclass
class FoldModel:
    """A fold's fitted model. One without arrays stands for a fold that had too little to learn from."""

    fold: int
    family: str
    arrays: dict[str, np.ndarray] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class ModelStore:
    """The folds that a run has finished, in a folder shared by all executors.

    ``settings`` is whatever the models depend on besides the rows of their folds. Models of other settings may lie in
    the same folder and are left alone. A batch of folds is one file, so it is stored wholly or not at all.
    """

    def __init__(self, spark: SparkSession, folder: str | None, settings: object):
        self.spark, self.folder = spark, folder or scratch_path(spark, "models")
        self.settings = hashlib.sha256(repr(settings).encode()).hexdigest()

    def _rows(self) -> DataFrame:
        try:
            table = self.spark.read.schema(TABLE).parquet(self.folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            table = self.spark.createDataFrame([], TABLE)
        return table.where(F.col("settings") == self.settings)

    def folds(self) -> set[int]:
        return {row["fold"] for row in self._rows().select("fold").distinct().collect()}

    def add(self, models: list[FoldModel]) -> None:
        rows = []
        for model in models:
            file = io.BytesIO()
            np.savez(file, **model.arrays)
            rows.append((self.settings, model.fold, model.family, file.getvalue(), json.dumps(model.notes)))
        self.spark.createDataFrame(rows, TABLE).coalesce(1).write.mode("append").parquet(self.folder)

    def models(self) -> dict[int, FoldModel]:
        """All stored models by fold; of several for one fold, which runs side by side can leave, always the same."""
        out = {}
        for row in sorted(self._rows().collect(), key=lambda row: (row["fold"], row["notes"], bytes(row["model"])), reverse=True):
            with np.load(io.BytesIO(row["model"])) as arrays:
                out[row["fold"]] = FoldModel(row["fold"], row["family"], dict(arrays), json.loads(row["notes"]))
        return dict(sorted(out.items()))


def complete(store: ModelStore, folds: list[int], fit: Callable[[list[int]], list[FoldModel]], together: int) -> dict[int, FoldModel]:
    """The models of ``folds``: ``fit`` makes those that the store lacks, ``together`` at a time, and each batch is
    stored before the next one starts."""
    known = store.folds()
    missing = [fold for fold in folds if fold not in known]
    for start in range(0, len(missing), together):
        store.add(fit(missing[start:start + together]))
    return {fold: model for fold, model in store.models().items() if fold in set(folds)}


def score_stored(rows: DataFrame, models: dict[int, FoldModel], keep: list[str]) -> DataFrame:
    """``keep`` and ``score`` for each row ``(fold, x)``, by its fold's model; NULL if that has none."""
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast({fold: (model.family, model.arrays) for fold, model in models.items() if model.arrays})
    scorers = {family: SCORERS[family] for family in {model.family for model in models.values() if model.arrays}}

    def run(batches):
        for batch in batches:
            folds, scores = np.asarray(batch["fold"]), np.full(batch.num_rows, np.nan)
            for fold in np.unique(folds).tolist():
                if fold in shared.value:
                    family, arrays = shared.value[fold]
                    mine = np.flatnonzero(folds == fold)
                    x = np.asarray(batch["x"].take(pa.array(mine)).flatten(), float).reshape(len(mine), -1)
                    scores[mine] = scorers[family](arrays, x)
            yield batch.select(keep).append_column("score", pa.array(scores, from_pandas=True))

    return rows.mapInArrow(run, rows.select(*keep).schema.add("score", "double"))
