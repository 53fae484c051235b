"""Feed-forward ReLU regression networks trained as Spark jobs, one model per fold and architecture.

Training is data-parallel: the rows of a fold are dealt to a fixed number of shards. In each epoch every shard
runs one pass of shuffled mini-batch gradient descent from the current weights, the results are averaged by
rows, and the averaged step is carried on with block momentum 1 - 1 / shards. That makes up for the shorter
way that each shard goes, so the epochs needed hardly depend on the number of shards; one shard is plain
gradient descent. Early stopping restores the weights with the least validation loss.

A fold whose packed rows fit a task is trained in one task, others by one map-only job an epoch over stored
shards. Both compute the same passes with the same random numbers, so where a fold is trained does not
change its model. Only model parameters, scaling statistics and losses reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .design import FoldDesign
from .packing import Packed, ScaledRows, pack
from .store import SCORERS, FoldModel

#: Packed rows of a fold that one task trains on its own.
TASK_BYTES = 1 << 27
#: Validation rows that go through a network together.
ROWS_AT_ONCE = 1 << 14
#: Folds beyond that whose stored shards exist at the same time.
FOLDS_TOGETHER = 32


@dataclass(frozen=True)
class NetworkParams:
    """Architecture and training settings (defaults: 64-32 ReLU, dropout 0.1, SGD 1e-3).

    ``shards`` is the number of parts of a fold that train side by side in each epoch; it is part
    of the method, so another number learns another model."""

    hidden: tuple[int, ...] = (64, 32)
    dropout: float = 0.1
    learning_rate: float = 1e-3
    weight_decay: float = 0.0
    batch_size: int = 256
    max_epochs: int = 500
    patience: int = 10
    min_delta: float = 1e-6
    seed: int = 42
    shards: int = 8

    def __post_init__(self):
        if not 0.0 <= self.dropout < 1.0:
            raise ValueError("dropout must be in [0, 1)")
        if self.batch_size <= 0 or self.max_epochs <= 0 or self.patience <= 0:
            raise ValueError("batch_size, max_epochs and patience must be positive")
        if self.shards <= 0:
            raise ValueError("shards must be positive")


def layer_sizes(n_inputs: int, hidden: tuple[int, ...]) -> list[int]:
    return [n_inputs, *hidden, 1]


def num_params(sizes: list[int]) -> int:
    return sum(a * b + b for a, b in zip(sizes[:-1], sizes[1:]))


def unpack(flat: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    out, pos = [], 0
    for a, b in zip(sizes[:-1], sizes[1:]):
        w = flat[pos:pos + a * b].reshape(a, b)
        pos += a * b
        out.append((w, flat[pos:pos + b]))
        pos += b
    return out


def init_params(sizes: list[int], seed: int) -> np.ndarray:
    """He-normal weights, zero biases."""
    rng = np.random.default_rng(seed)
    parts = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        parts.append(rng.normal(0.0, math.sqrt(2.0 / a), size=a * b))
        parts.append(np.zeros(b))
    return np.concatenate(parts)


def predict(flat: np.ndarray, sizes: list[int], x: np.ndarray) -> np.ndarray:
    """Network output for the rows of ``x`` (dropout off)."""
    h = x
    layers = unpack(flat, sizes)
    for i, (w, b) in enumerate(layers):
        h = h @ w + b
        if i < len(layers) - 1:
            h = np.maximum(h, 0.0)
    return h[:, 0]


def gradients(layers: list[tuple[np.ndarray, np.ndarray]], x: np.ndarray, y: np.ndarray,
              masks: list[np.ndarray] | None, weight_decay: float) -> tuple[list, float]:
    """Gradients of the batch's mean squared error (plus decay on weights, not biases) for each layer, and the
    error. ``masks`` hold the dropout factors of each hidden layer."""
    inputs = [x]
    for i, (w, b) in enumerate(layers[:-1]):
        h = np.maximum(inputs[-1] @ w + b, 0)
        inputs.append(h * masks[i] if masks else h)
    w, b = layers[-1]
    error = (inputs[-1] @ w + b)[:, 0] - y
    delta, found = (error * (2 / len(y)))[:, None], []
    for i in range(len(layers) - 1, -1, -1):
        w = layers[i][0]
        slope = inputs[i].T @ delta
        found.append((slope + weight_decay * w if weight_decay else slope, delta.sum(0)))
        if i:
            delta = (delta @ w.T) * (inputs[i] > 0)
            if masks:
                delta *= masks[i - 1]
    return found[::-1], float(error @ error) / len(y)


def sgd_epoch(flat: np.ndarray, sizes: list[int], x: np.ndarray | ScaledRows, y: np.ndarray,
              params: NetworkParams, rng) -> tuple[np.ndarray, float]:
    """One shuffled pass of mini-batch gradient descent in single precision; the new weights and the sum of squared
    errors on the way."""
    flat = flat.astype(np.float32)
    layers, order, total = unpack(flat, sizes), rng.permutation(len(y)), 0.0
    rate, ends = np.float32(params.learning_rate), np.cumsum(sizes[1:-1])[:-1]
    for start in range(0, len(y), params.batch_size):
        batch = order[start:start + params.batch_size]
        masks = None
        if params.dropout:
            kept = rng.random((len(batch), sum(sizes[1:-1])), dtype=np.float32) >= params.dropout
            masks = np.split(kept * np.float32(1 / (1 - params.dropout)), ends, axis=1)
        found, loss = gradients(layers, x[batch], y[batch], masks, params.weight_decay)
        for (w, b), (slope_w, slope_b) in zip(layers, found):  # views of ``flat``
            w -= rate * slope_w
            b -= rate * slope_b
        total += loss * len(batch)
    return flat, total


@dataclass
class Unit:
    """One trained model: a fold and an architecture."""

    unit: int
    fold: int
    arch: str
    hidden: tuple[int, ...]


@dataclass
class Progress:
    """A unit's weights, how far they moved in the last epoch, and the best weights so far."""

    weights: np.ndarray
    params: NetworkParams
    moved: np.ndarray | float = 0.0
    epoch: int = 0
    train_loss: float = math.nan
    best: np.ndarray | None = None
    best_loss: float = math.inf
    best_epoch: int = 0
    history: list[tuple[int, float, float]] = field(default_factory=list)

    def __post_init__(self):
        self.best = self.weights

    def advance(self, passes: list[tuple[int, float, np.ndarray]]) -> None:
        """Takes the epoch's step from ``(rows, summed loss, weights)`` of each shard, in the shards' order."""
        n = sum(rows for rows, _, _ in passes)
        mean = sum(rows * weights.astype(np.float64) for rows, _, weights in passes) / n
        self.moved = (1 - 1 / self.params.shards) * self.moved + (mean - self.weights)
        self.weights = self.weights + self.moved
        self.train_loss = sum(loss for _, loss, _ in passes) / n
        self.epoch += 1

    def judge(self, val_loss: float) -> bool:
        """Records the epoch's validation loss; true when training is over."""
        self.history.append((self.epoch, self.train_loss, val_loss))
        if val_loss < self.best_loss - self.params.min_delta:
            self.best, self.best_loss, self.best_epoch = self.weights, val_loss, self.epoch
        return self.epoch - self.best_epoch >= self.params.patience or self.epoch >= self.params.max_epochs


@dataclass
class TrainResult:
    weights: dict[int, np.ndarray] = field(default_factory=dict)
    scaling: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    sizes: dict[int, list[int]] = field(default_factory=dict)
    history: list[tuple] = field(default_factory=list)   # (unit, epoch, train_loss, val_loss)
    best_epoch: dict[int, int] = field(default_factory=dict)


Shards = dict[tuple[bool, int], tuple[ScaledRows, np.ndarray]]


class Trainer:
    """What a task needs to train units on their packed rows."""

    def __init__(self, packed: Packed, result: TrainResult, params: NetworkParams):
        self.params, self.sizes, self.layout = params, result.sizes, packed.layout
        self.scaling = {unit: ((packed.spread / scale).astype("f4"), ((packed.centre - mean) / scale).astype("f4"))
                        for unit, (mean, scale) in result.scaling.items()}

    def start(self, unit: int) -> Progress:
        return Progress(init_params(self.sizes[unit], self.params.seed + unit), self.params)

    def read(self, batches: Iterator[pa.RecordBatch]) -> dict[int, Shards]:
        """For each unit of a partition its scaled rows by (training, shard), in the order of their keys."""
        found: dict[int, dict] = {}
        for batch in batches:
            for row in batch.to_pylist():
                shard = found.setdefault(row["unit"], {}).setdefault((row["train"], row["shard"]), [])
                shard.append(((row["block"], row["piece"]), self.layout.read(row)))
        out = {}
        for unit, shards in found.items():
            out[unit] = {}
            for key in sorted(shards):
                day, own, y = map(np.concatenate, zip(*(part for _, part in sorted(shards.pop(key), key=lambda piece: piece[0]))))
                out[unit][key] = ScaledRows(self.layout, day, own, *self.scaling[unit]), y
        return out

    def passes(self, unit: int, shards: Shards, weights: np.ndarray, epoch: int) -> list[tuple[int, float, np.ndarray]]:
        """One pass over each training shard from ``weights``."""
        out = []
        for (train, shard), (x, y) in shards.items():
            if train:
                rng = np.random.default_rng([self.params.seed, unit, shard, epoch])
                moved, loss = sgd_epoch(weights, self.sizes[unit], x, y, self.params, rng)
                out.append((len(y), loss, moved))
        return out

    def error(self, unit: int, shards: Shards, weights: np.ndarray) -> tuple[int, float]:
        """Validation rows and their summed squared error under ``weights``."""
        n, total, weights = 0, 0.0, weights.astype("f4")
        for (train, _), (x, y) in shards.items():
            if not train:
                for start in range(0, len(y), ROWS_AT_ONCE):
                    some = slice(start, start + ROWS_AT_ONCE)
                    away = predict(weights, self.sizes[unit], x[some]) - y[some]
                    n, total = n + len(away), total + float(away @ away)
        return n, total


def _frame(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _in_tasks(rows: DataFrame, units: list[int], trainer: Trainer) -> dict[int, Progress]:
    """Trains every unit in a task of its own."""
    place = {unit: i for i, unit in enumerate(units)}
    schema = pa.schema([("unit", pa.int32()), ("epochs", pa.list_(pa.list_(pa.float64()))), ("best_epoch", pa.int32()),
                        ("best", pa.list_(pa.float64()))])

    def run(batches):
        for unit, shards in trainer.read(batches).items():
            state, over = trainer.start(unit), False
            while not over:
                state.advance(trainer.passes(unit, shards, state.weights, state.epoch + 1))
                n, total = trainer.error(unit, shards, state.weights)
                over = state.judge(total / n)
            yield _frame([(unit, state.history, state.best_epoch, state.best.tolist())], schema)

    found = (rows.repartitionById(len(units), _lookup(place)).mapInArrow(
        run, "unit int, epochs array<array<double>>, best_epoch int, best array<double>").collect())
    out = {}
    for row in found:
        state = out[row["unit"]] = trainer.start(row["unit"])
        state.history = [(int(epoch), train, val) for epoch, train, val in row["epochs"]]
        state.best, state.best_epoch = np.array(row["best"]), row["best_epoch"]
    return out


def _lookup(place: dict[int, int]):
    """The value of ``place`` for the column ``unit``."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in place.items() for x in pair]), F.col("unit"))


def _by_epochs(rows: DataFrame, units: list[int], trainer: Trainer) -> dict[int, Progress]:
    """Trains units by a job for each epoch. The shards lie stored where a task reads them, so nothing is shuffled.

    A job also measures the weights that it starts from, so an epoch's validation loss comes with the next job."""
    shards, place = trainer.params.shards, {unit: i for i, unit in enumerate(units)}
    rows = materialize(rows.repartitionById(len(units) * shards, _lookup(place) * shards + F.col("shard")))
    states, active = {unit: trainer.start(unit) for unit in units}, set(units)
    schema = pa.schema([("unit", pa.int32()), ("shard", pa.int32()), ("n", pa.int64()), ("loss", pa.float64()),
                        ("weights", pa.list_(pa.float32())), ("n_val", pa.int64()), ("val_loss", pa.float64())])
    while active:
        now = rows.sparkSession.sparkContext.broadcast({unit: (states[unit].weights, states[unit].epoch) for unit in active})

        def run(batches, now=now):
            for unit, found in trainer.read(batches).items():
                weights, epoch = now.value[unit]
                passed = trainer.passes(unit, found, weights, epoch + 1) or [(0, 0.0, [])]
                yield _frame([(unit, next(iter(found))[1], *passed[0], *trainer.error(unit, found, weights))], schema)

        parts = (rows.where(F.col("unit").isin(list(active))).mapInArrow(
            run, "unit int, shard int, n long, loss double, weights array<float>, n_val long, val_loss double").collect())
        now.destroy()
        for unit in sorted(active):
            mine, state = sorted((r for r in parts if r["unit"] == unit), key=lambda r: r["shard"]), states[unit]
            if state.epoch and state.judge(sum(r["val_loss"] for r in mine) / sum(r["n_val"] for r in mine)):
                active.remove(unit)
            else:
                state.advance([(r["n"], r["loss"], np.array(r["weights"], "f4")) for r in mine if r["n"]])
    return states


def train_units(design: FoldDesign, units: list[Unit], params: NetworkParams, scale: bool = True,
                task_bytes: int = TASK_BYTES, packed: Packed | None = None) -> TrainResult:
    """Trains every unit on its fold's training rows, stopping early on the validation rows.

    Inputs are scaled by the training rows' mean and population deviation (a constant counts as 1) unless
    ``scale`` is off. Units with fewer than two training or validation rows are left out.
    """
    packed = packed or pack(design, params.shards)
    folds, result, spans, whole, split = {f.fold: f for f in design.folds}, TrainResult(), [], [], []
    for unit in units:
        windows = {role: packed.window(folds[unit.fold], role) for role in ("train", "val")}
        n, mean, variance = packed.moments(windows["train"])
        n_val = packed.moments(windows["val"])[0]
        if min(n, n_val) < 2:
            continue
        result.scaling[unit.unit] = ((mean, np.where(variance > 0, np.sqrt(variance), 1.0)) if scale
                                     else (np.zeros(len(mean)), np.ones(len(mean))))
        result.sizes[unit.unit] = layer_sizes(len(mean), unit.hidden)
        spans += [(unit.unit, role == "train", block) for role, window in windows.items() for block in window]
        (whole if (n + n_val) * (len(mean) + 1) * 4 <= task_bytes else split).append(unit.unit)
    if not spans:
        return result
    trainer = Trainer(packed, result, params)
    spans = design.rows.sparkSession.createDataFrame(spans, "unit int, train boolean, block int")
    rows = packed.pieces.join(F.broadcast(spans), "block")  # a few numbers for each fold, whatever the panel
    states = _in_tasks(rows.where(F.col("unit").isin(whole)), whole, trainer) if whole else {}
    for i in range(0, len(split), FOLDS_TOGETHER):
        some = split[i:i + FOLDS_TOGETHER]
        states |= _by_epochs(rows.where(F.col("unit").isin(some)), some, trainer)
    for unit, state in sorted(states.items()):
        result.weights[unit], result.best_epoch[unit] = state.best, state.best_epoch
        result.history += [(unit, *epoch) for epoch in state.history]
    return result


def _stored_scores(arrays: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    return predict(arrays["weights"], arrays["sizes"].tolist(), ((x - arrays["mean"]) / arrays["scale"]).astype("f4"))


SCORERS["network"] = _stored_scores


def stored_models(result: TrainResult, units: list[Unit]) -> dict[int, FoldModel]:
    """Each unit's model as a table row; without arrays for those that were not trained."""
    out = {}
    for unit in units:
        arrays, notes = {}, {"best_epoch": result.best_epoch.get(unit.unit)}
        if unit.unit in result.weights:
            mean, scale = result.scaling[unit.unit]
            arrays = {"weights": result.weights[unit.unit], "sizes": np.array(result.sizes[unit.unit]), "mean": mean, "scale": scale}
        out[unit.unit] = FoldModel(unit.fold, "network", arrays, notes)
    return out
