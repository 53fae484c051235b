"""Gradient-boosted regression trees with an L2 penalty on leaf values, fitted on packed rows.

Every tree is grown level by level from sums of residuals and row counts by node, feature and bin. Features that the
rows of a day have in common are summed by day first, so a row is counted once for all of them. A split gains
G_l^2 / (n_l + l2) + G_r^2 / (n_r + l2) - G^2 / (n + l2), and a leaf is worth rate * G / (n + l2), where G is the
sum of its residuals. Rows are sampled for each tree and shard, features for each tree.

A fold that fits a task is fitted there. For larger ones each level is a job over stored shards, which adds up the
same sums with the same samples. Ensembles score with their first k trees too, so settings that differ only in
the number of trees share one fit.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.correlation import spearman
from ..session import materialize
from .design import FoldDesign, expand_role
from .packing import Layout, Packed, pack
from .store import SCORERS, FoldModel, ModelStore, complete, score_stored
from .trees import IMPORTANCE_SCHEMA, LOG_SCHEMA, TreeRun, choose

BINS = 64
#: Rows of a fold whose quantiles give the edges of the bins.
EDGE_ROWS = 20_000
TASK_BYTES = 1 << 27
#: Folds that are tuned and stored together; the driver holds their ensembles.
FOLDS_TOGETHER = 32
#: Settings that one task fits on the same samples.
SETTINGS_TOGETHER = 4
SHARDS = 8
#: Trees after which shards that are too large for one task store what is left to explain.
TREES_TOGETHER = 20


@dataclass(frozen=True)
class BoostingParams:
    """One setting; ``min_child_weight`` is the least number of sampled rows in a leaf."""

    max_depth: int = 3
    learning_rate: float = 0.03
    n_estimators: int = 600
    min_child_weight: int = 5
    l2: float = 1.0
    sampling: float = 0.8
    seed: int = 42


#: Depth {2, 3} x rate {0.03, 0.05} x trees {300, 600} x child weight {5, 10} x L2 penalty {1, 5}.
GRID = [BoostingParams(*values) for values in itertools.product([2, 3], [0.03, 0.05], [300, 600], [5, 10], [1.0, 5.0])]


@dataclass
class Ensemble:
    """Trees of equal depth in heap order. Rows go left if their packed feature is at most the threshold."""

    base: float
    features: np.ndarray     # (trees, inner nodes); -1 sends all rows left
    thresholds: np.ndarray
    values: np.ndarray       # (trees, leaves)
    gains: np.ndarray        # total gain of each feature

    def stages(self, x: np.ndarray, counts: list[int]) -> np.ndarray:
        """Scores of packed rows with the first k trees, for each k in ``counts`` (ascending), a column each."""
        total, out, done = np.full(len(x), self.base), [], 0
        inner, columns = self.features.shape[1], np.ascontiguousarray(x.T)

        def value(tree: int, node: int):
            if node >= inner:
                return self.values[tree, node - inner]
            above = columns[self.features[tree, node]] > self.thresholds[tree, node]
            return np.where(above, value(tree, 2 * node + 2), value(tree, 2 * node + 1))

        for count in counts:
            for tree in range(done, min(count, len(self.values))):
                total = total + value(tree, 0)
            done = max(done, count)
            out.append(total)
        return np.stack(out, 1)

    def importances(self) -> np.ndarray:
        """Each feature's share of the total gain; all 0 if no tree splits."""
        return self.gains / (self.gains.sum() or 1.0)


@dataclass
class Rows:
    """Binned rows of one or more shards. Features that a day's rows have in common are binned once a day."""

    shards: list[tuple[int, int]]   # number and length of each, in order
    day: np.ndarray
    own: dict[int, np.ndarray]      # bins by row
    daily: dict[int, np.ndarray]    # bins by day

    def above(self, feature: int, bin_: int) -> np.ndarray:
        """Which rows lie above the bin."""
        return self.own[feature] > bin_ if feature in self.own else (self.daily[feature] > bin_).take(self.day, mode="clip")

    def descend(self, node: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """The place of each row in the next level; ``splits`` holds (feature, bin) of each node of this one."""
        right = np.zeros(len(node), bool)
        for i, (feature, bin_) in enumerate(splits.tolist()):
            if bin_ < BINS:
                right |= (node == i) & self.above(feature, bin_)
        return 2 * node + right

    def place(self, splits: np.ndarray, level: int) -> np.ndarray:
        """The place of each row in ``level`` of a tree with ``splits`` in heap order."""
        node = np.zeros(len(self.day), np.int16)
        for above in range(level):
            node = self.descend(node, splits[2**above - 1:2**(above + 1) - 1])
        return node


def drawn_features(p: int, tree: int, params: BoostingParams) -> np.ndarray:
    """The features that the tree may use, in order."""
    return np.sort(np.random.default_rng([params.seed, tree]).permutation(p)[:max(1, round(p * params.sampling))])


class Sample:
    """The rows and features drawn for one tree, ready to be counted by bin.

    Two features of rows are counted at once, by pairs of bins; features of days from sums by day."""

    def __init__(self, rows: Rows, tree: int, params: BoostingParams):
        draws = [np.random.default_rng([params.seed, tree, number]).random(n) for number, n in rows.shards]
        self.rows = np.flatnonzero(np.concatenate(draws) < params.sampling)
        self.features = drawn_features(len(rows.own) + len(rows.daily), tree, params)
        own, daily = ([i for i, f in enumerate(self.features.tolist()) if f in kind] for kind in (rows.own, rows.daily))
        self.pairs = []
        for pair in (own[i:i + 2] for i in range(0, len(own), 2)):
            cells = np.zeros(len(self.rows), np.int64)
            for i in pair:
                cells = cells * BINS + rows.own[self.features[i]].take(self.rows, mode="clip")
            self.pairs.append((pair, cells, np.bincount(cells, minlength=BINS**len(pair))))
        self.daily = daily
        if daily:
            bins = np.stack([rows.daily[self.features[i]] for i in daily], 1)
            self.bins_of_days = (bins + np.arange(len(daily)) * BINS).ravel()
            self.days, self.day = len(bins), rows.day.take(self.rows)
            self.rows_of_days = np.bincount(self.day, minlength=self.days)

    def sums(self, level: int, node: np.ndarray, left: np.ndarray, above: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """(residuals, rows) by node of the level, feature and bin.

        With the sums of the level ``above`` and the numbers of rows on either side of its nodes, only the rows on
        the smaller sides are counted; the other sides have the rest."""
        nodes, node, left = 2**level, node.take(self.rows, mode="clip").astype(np.int64), left.take(self.rows, mode="clip")
        some = None
        if above is not None:
            nodes, right = nodes // 2, above[1][1] < above[1][0]
            some = np.flatnonzero(np.stack([~right, right], 1).ravel().take(node, mode="clip"))
            node, left = node.take(some, mode="clip") >> 1, left.take(some, mode="clip")
        out = np.empty((2, nodes, len(self.features), BINS))

        def count(cells: np.ndarray, size: int, rows: np.ndarray) -> np.ndarray:
            if level:
                cells = (cells if some is None else cells.take(some, mode="clip")) + node * size
                rows = np.bincount(cells, minlength=nodes * size)
            return np.stack([np.bincount(cells, left, nodes * size), rows])

        for pair, cells, rows in self.pairs:
            found = count(cells, BINS**len(pair), rows).reshape(2, nodes, -1, BINS)
            out[:, :, pair[-1]] = found.sum(2)
            if len(pair) == 2:
                out[:, :, pair[0]] = found.sum(3)
        if self.daily:
            width = len(self.daily)
            found = [np.bincount(self.bins_of_days, np.repeat(days, width), width * BINS)
                     for days in count(self.day, self.days, self.rows_of_days).reshape(-1, self.days)]
            out[:, :, self.daily] = np.reshape(found, (2, nodes, width, BINS))
        if above is None:
            return out
        rest, right = above[0] - out, right[:, None, None]
        return np.stack([np.where(right, rest, out), np.where(right, out, rest)], 2).reshape(2, 2 * nodes, -1, BINS)


def best_splits(sums: np.ndarray, features: np.ndarray, params: BoostingParams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node (feature, bin), its gain, and (residuals, rows) of both children. ``sums`` has a row for each of
    ``features``.

    Of equal gains the first feature and bin win. Nodes without a gain send all rows left."""
    total = sums[:, :, :1].sum(3, keepdims=True)
    below = np.cumsum(sums, 3)
    sides = np.stack([below, total - below])  # (side, residuals or rows, node, feature, bin)
    with np.errstate(divide="ignore", invalid="ignore"):
        worth = sides[:, 0] ** 2 / (sides[:, 1] + params.l2)
        gain = worth.sum(0) - total[0] ** 2 / (total[1] + params.l2)
    allowed = (sides[:, 1] >= max(params.min_child_weight, 1)).all(0) & (gain > 1e-12)
    gain = np.where(allowed, gain, 0).reshape(len(gain), -1)
    at = gain.argmax(1)
    nodes, split = np.arange(len(at)), np.stack([features[at // BINS], at % BINS], 1)
    gains = gain[nodes, at]
    children = sides[:, :, nodes, at // BINS, at % BINS]
    split[gains == 0] = 0, BINS
    children[:, :, gains == 0] = np.stack([total[:, gains == 0, 0, 0], np.zeros((2, (gains == 0).sum()))])
    return split, gains, children


class Growth:
    """An ensemble while it grows, one level at a time."""

    def __init__(self, base: float, edges: np.ndarray, params: BoostingParams):
        self.base, self.edges, self.params = base, edges, params
        self.splits: list[np.ndarray] = [np.zeros((0, 2), np.int64)]  # of each tree
        self.values: list[np.ndarray] = []
        self.gains = np.zeros(len(edges))

    @property
    def tree(self) -> int:
        return len(self.values)

    @property
    def level(self) -> int:
        return (len(self.splits[-1]) + 1).bit_length() - 1

    @property
    def done(self) -> bool:
        return self.tree >= self.params.n_estimators

    def grow(self, sums: np.ndarray, features: np.ndarray) -> bool:
        """Adds the level that ``sums`` of ``features`` describe; true if that completes the tree."""
        split, gains, children = best_splits(sums, features, self.params)
        np.add.at(self.gains, split[:, 0], gains)
        self.sides = children[:, 1]  # rows on either side of each node
        self.splits[-1] = np.concatenate([self.splits[-1], split])
        if self.level < self.params.max_depth:
            return False
        residuals, rows = children.transpose(1, 2, 0).reshape(2, -1)
        self.values.append(np.where(rows > 0, self.params.learning_rate * residuals / np.maximum(rows + self.params.l2, 1e-300), 0.0))
        self.splits.append(np.zeros((0, 2), np.int64))
        return True

    def ensemble(self) -> Ensemble:
        inner = 2**self.params.max_depth - 1
        splits = np.array(self.splits[:self.tree]).reshape(-1, inner, 2)
        limits = np.concatenate([self.edges, np.full((len(self.edges), 2), np.inf)], 1)
        return Ensemble(self.base, splits[..., 0], limits[splits[..., 0], splits[..., 1]],
                        np.array(self.values).reshape(-1, inner + 1), self.gains)


def bin_edges(x: np.ndarray) -> np.ndarray:
    """BINS - 1 ascending thresholds for each column, at its quantiles."""
    at = np.linspace(0, 1, BINS + 1)[1:-1]
    return np.quantile(x, at, axis=0, method="lower").T.astype("f4")


def binned(edges: np.ndarray, shards: list[tuple[int, int]], day: np.ndarray, own: np.ndarray, layout: Layout) -> Rows:
    """Bins packed rows: ``own`` features by row, the others by day."""
    def bins(feature: int, values: np.ndarray) -> np.ndarray:
        return np.searchsorted(edges[feature], values).astype(np.uint8)

    first, last = (int(day.min()), int(day.max())) if len(day) else (0, 0)
    return Rows(shards, day.astype(np.int64) - first, {f: bins(f, own[:, i]) for i, f in enumerate(layout.own.tolist())},
                {f: bins(f, layout.days[first:last + 1, f]) for f in range(len(edges)) if f not in layout.own})


def fit_together(rows: Rows, y: np.ndarray, edges: np.ndarray, base: float, settings: list[BoostingParams]) -> list[Ensemble]:
    """The ensemble of each setting. All have the same seed and sampling, so each sample is drawn once."""
    growths, left = [Growth(base, edges, params) for params in settings], [y - base for _ in settings]
    for tree in range(max(params.n_estimators for params in settings)):
        sample = Sample(rows, tree, settings[0])
        for i, growth in enumerate(growths):
            if growth.done:
                continue
            node, level, grown, above = np.zeros(len(y), np.int16), 0, False, None
            while not grown:
                sums = sample.sums(level, node, left[i], above)
                grown = growth.grow(sums, sample.features)
                above = sums, growth.sides
                node = rows.descend(node, growth.splits[-2 if grown else -1][2**level - 1:])
                level += 1
            left[i] -= growth.values[-1].take(node.astype(np.int64), mode="clip")
    return [growth.ensemble() for growth in growths]


def fit_rows(shards: dict[int, tuple[np.ndarray, np.ndarray]], edges: np.ndarray, base: float, params: BoostingParams) -> Ensemble:
    """The ensemble of rows in memory, given as packed features and targets by shard."""
    x, y = (np.concatenate([shards[number][i] for number in sorted(shards)]) for i in (0, 1))
    layout = Layout(np.arange(len(edges)), np.zeros((1, len(edges)), "f4"))
    rows = binned(edges, [(number, len(shards[number][1])) for number in sorted(shards)], np.zeros(len(y), int), x, layout)
    return fit_together(rows, y, edges, base, [params])[0]


def read_shards(batches: Iterator[pa.RecordBatch], layout: Layout) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Days, own features and targets by shard."""
    found: dict[int, list] = {}
    for batch in batches:
        for row in batch.to_pylist():
            found.setdefault(row["shard"], []).append(((row["block"], row["piece"]), layout.read(row)))
    return {shard: tuple(map(np.concatenate, zip(*(part for _, part in sorted(found[shard], key=lambda x: x[0])))))
            for shard in sorted(found)}


ENSEMBLE = "unit int, base double, features binary, thresholds binary, values binary, gains binary"


def _packed_ensemble(unit: int, model: Ensemble) -> pa.RecordBatch:
    parts = [model.features.astype("<i4"), model.thresholds.astype("<f4"), model.values.astype("<f8"), model.gains.astype("<f8")]
    return pa.RecordBatch.from_arrays(
        [pa.array([unit], pa.int32()), pa.array([model.base]), *(pa.array([part.tobytes()], pa.binary()) for part in parts)],
        ["unit", "base", "features", "thresholds", "values", "gains"])


def unpacked_ensemble(row, depth: int) -> Ensemble:
    inner = 2**depth - 1
    return Ensemble(row["base"], np.frombuffer(row["features"], "<i4").reshape(-1, inner),
                    np.frombuffer(row["thresholds"], "<f4").reshape(-1, inner),
                    np.frombuffer(row["values"], "<f8").reshape(-1, inner + 1), np.frombuffer(row["gains"], "<f8"))


def unit_pieces(packed: Packed, units: list[tuple[int, int]], windows: dict[int, range]) -> DataFrame:
    """The packed pieces of each unit's fold, with the numbers of the unit and the fold. ``units`` lists both."""
    spans = packed.pieces.sparkSession.createDataFrame(
        [(unit, fold, block) for unit, fold in units for block in windows[fold]], "unit int, fold int, block int")
    return packed.pieces.join(F.broadcast(spans), "block")  # a few numbers for each fold, whatever the panel


def quantile_edges(packed: Packed, windows: dict[int, range]) -> dict[int, tuple[np.ndarray, float]]:
    """The edges of the bins of each fold's features and its mean target."""
    layout, p = packed.layout, len(packed.centre)
    sizes = {fold: packed.moments(window)[0] for fold, window in windows.items()}

    def sample(batches):
        for batch in batches:
            for row in batch.to_pylist():
                step = -(-sizes[row["fold"]] // EDGE_ROWS)
                day, own, y = layout.read(row)
                x = layout.features(day[::step], own[::step])
                yield pa.RecordBatch.from_arrays([pa.array([row["fold"]], pa.int32()), pa.array([x.tobytes()], pa.binary()),
                                                  pa.array([float(y.astype(float).sum())])], ["fold", "x", "total"])

    def edges(batches):
        taken: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                taken.setdefault(row["fold"], []).append((np.frombuffer(row["x"], "<f4"), row["total"]))
        for fold, parts in taken.items():
            found = bin_edges(np.concatenate([x for x, _ in parts]).reshape(-1, p))
            yield pa.RecordBatch.from_arrays([pa.array([fold], pa.int32()), pa.array([found.tobytes()], pa.binary()),
                                              pa.array([sum(sorted(total for _, total in parts)) / sizes[fold]])], ["fold", "edges", "base"])

    return {row["fold"]: (np.frombuffer(row["edges"], "<f4").reshape(p, -1), row["base"]) for row in
            unit_pieces(packed, [(fold, fold) for fold in windows], windows).mapInArrow(sample, "fold int, x binary, total double")
            .repartition(len(windows), "fold").mapInArrow(edges, "fold int, edges binary, base double").collect()}


def fit_folds(design: FoldDesign, packed: Packed, units: dict[int, tuple[int, BoostingParams]], role: str,
              task_bytes: int = TASK_BYTES) -> dict[int, Ensemble]:
    """The ensemble of each unit, a (fold, setting), fitted on the fold's rows of ``role`` (train or refit).

    The bins' edges are quantiles of every k-th row of each piece, about ``EDGE_ROWS`` of a fold."""
    folds, layout = {f.fold: f for f in design.folds}, packed.layout
    windows = {fold: packed.window(folds[fold], role) for fold, _ in units.values()}
    sizes = {fold: packed.moments(window)[0] for fold, window in windows.items()}
    units = {unit: pair for unit, pair in units.items() if sizes[pair[0]]}
    if not units:
        return {}

    def rows_of(pairs: list[tuple]) -> DataFrame:
        return unit_pieces(packed, pairs, windows)

    known = quantile_edges(packed, windows)
    whole = [unit for unit, (fold, _) in units.items() if sizes[fold] * (len(layout.own) + 2) * 4 <= task_bytes]
    split = [unit for unit in units if unit not in set(whole)]
    out = {}
    if whole:
        alike: dict[tuple, list[int]] = {}
        for unit in whole:
            fold, params = units[unit]
            alike.setdefault((-params.max_depth, fold, params.seed, params.sampling), []).append(unit)
        # deep trees take longest and start first
        tasks = [same[i:i + SETTINGS_TOGETHER] for _, same in sorted(alike.items()) for i in range(0, len(same), SETTINGS_TOGETHER)]

        def fit(batches):
            batches = [batch for batch in batches if batch.num_rows]
            if batches:
                task = tasks[batches[0]["unit"][0].as_py()]
                found = read_shards(batches, layout)
                day, own, y = map(np.concatenate, zip(*found.values()))
                edges, base = known[units[task[0]][0]]
                rows = binned(edges, [(number, len(part[2])) for number, part in found.items()], day, own, layout)
                del batches, found, day, own
                yield from map(_packed_ensemble, task, fit_together(rows, y, edges, base, [units[unit][1] for unit in task]))

        found = (rows_of([(i, units[task[0]][0]) for i, task in enumerate(tasks)]).repartitionById(len(tasks), F.col("unit"))
                 .mapInArrow(fit, ENSEMBLE))
        out = {row["unit"]: unpacked_ensemble(row, units[row["unit"]][1].max_depth) for row in found.collect()}
    for unit in split:
        out[unit] = _fit_by_levels(rows_of([(unit, units[unit][0])]), layout, *known[units[unit][0]], units[unit][1])
    return out


def _fit_by_levels(rows: DataFrame, layout: Layout, edges: np.ndarray, base: float, params: BoostingParams) -> Ensemble:
    """Fits one ensemble by a job for each level over stored shards."""
    growth = Growth(base, edges, params)
    shards = rows.select("shard").distinct().count()

    def store(batches):
        for number, (day, own, y) in read_shards(batches, layout).items():
            yield as_batch(number, day, own, y - base)

    def as_batch(number, day, own, left):
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int32()), *(pa.array([part.tobytes()], pa.binary()) for part in (day, own, left.astype(float)))],
            ["shard", "day", "own", "residuals"])

    def load(batches, splits, values):
        for batch in batches:
            for row in batch.to_pylist():
                day, left = np.frombuffer(row["day"], "<i4"), np.frombuffer(row["residuals"])
                own = np.frombuffer(row["own"], "<f4").reshape(len(day), len(layout.own))
                part = binned(edges, [(row["shard"], len(day))], day, own, layout)
                for split, value in zip(splits, values):
                    left = left - value.take(part.place(split, params.max_depth))
                yield part, day, own, left

    schema = "shard int, day binary, own binary, residuals binary"
    table, stored = materialize(rows.repartitionById(shards, F.col("shard")).mapInArrow(store, schema)), 0
    while not growth.done:
        splits, values, now, tree, level = growth.splits[stored:-1], growth.values[stored:], growth.splits[-1], growth.tree, growth.level

        def add_up(batches, splits=splits, values=values, now=now, tree=tree, level=level):
            for part, _, _, left in load(batches, splits, values):
                sums = Sample(part, tree, params).sums(level, part.place(now, level), left).reshape(2, -1)
                yield pa.RecordBatch.from_pydict({"cell": np.arange(sums.shape[1]), "residuals": sums[0], "n": sums[1]})

        found = (table.mapInArrow(add_up, "cell long, residuals double, n double").groupBy("cell")
                 .agg(F.sum("residuals"), F.sum("n")).toArrow())
        sums = np.zeros((2, found.num_rows))
        sums[:, np.asarray(found[0])] = np.asarray(found[1]), np.asarray(found[2])
        features = drawn_features(len(edges), tree, params)
        if growth.grow(sums.reshape(2, 2**level, len(features), BINS), features) and growth.tree - stored >= TREES_TOGETHER:
            splits, values = growth.splits[stored:-1], growth.values[stored:]
            table = materialize(table.mapInArrow(lambda batches, splits=splits, values=values: (
                as_batch(part.shards[0][0], day, own, left) for part, day, own, left in load(batches, splits, values)), schema))
            stored = growth.tree
    return growth.ensemble()


def score_stages(rows: DataFrame, packed: Packed, models: dict[int, list[tuple[int, Ensemble, list[int]]]], keep: list[str]) -> DataFrame:
    """``keep`` and (config_id, score) for each row ``(fold, x)`` and each stage of its fold's models.

    ``models`` lists for each fold (first config_id, ensemble, numbers of trees): the stages have config_ids from
    the first one on. Folds without a model give no rows."""
    shared = rows.sparkSession.sparkContext.broadcast(models)
    schema = rows.select(*keep, F.lit(0).alias("config_id"), F.lit(0.0).alias("score")).schema
    centre, spread = packed.centre, packed.spread

    def run(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            folds = np.asarray(batch["fold"])
            for fold in np.unique(folds).tolist():
                mine = table.filter(pa.array(folds == fold))
                x = ((np.asarray(mine["x"].combine_chunks().flatten()).reshape(mine.num_rows, -1) - centre) / spread).astype("f4")
                for first, model, counts in shared.value.get(fold, []):
                    for i, score in enumerate(model.stages(x, counts).T):
                        out = mine.select(keep).append_column("config_id", pa.array(np.full(len(x), first + i, np.int32)))
                        yield from out.append_column("score", pa.array(score)).to_batches()

    return rows.mapInArrow(run, schema)


def settings_by_fit(grid: list[BoostingParams]) -> list[tuple[BoostingParams, list[tuple[int, int]]]]:
    """Settings that differ only in the number of trees, as the largest of them and (trees, place in the grid) of each."""
    groups: dict[BoostingParams, list[tuple[int, int]]] = {}
    for place, params in enumerate(grid):
        groups.setdefault(replace(params, n_estimators=0), []).append((params.n_estimators, place))
    return [(replace(params, n_estimators=max(found)[0]), sorted(found)) for params, found in groups.items()]


def daily_validation_ics(scored: DataFrame) -> dict[tuple[int, int], float]:
    """Mean daily rank correlation of score and ``y`` by fold and setting; days without one are skipped."""
    daily = spearman(scored, ["fold", "config_id", "trade_date"], "score", "y", "ic")
    return {(row["fold"], row["config_id"]): row["ic"]
            for row in daily.groupBy("fold", "config_id").agg(F.avg("ic").alias("ic")).collect()}


def _stored_scores(arrays: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    model = Ensemble(float(arrays["base"]), *(arrays[name] for name in ("features", "thresholds", "values", "gains")))
    return model.stages(((x - arrays["centre"]) / arrays["spread"]).astype("f4"), [len(model.values)])[:, 0]


SCORERS["boosting"] = _stored_scores


def tune_folds(design: FoldDesign, packed: Packed, folds: list[int], grid: list[BoostingParams], min_train: int,
               fallback: int, task_bytes: int) -> list[FoldModel]:
    """For each fold the winner of the grid, refitted on train plus validation rows, with its tuning log."""
    fits = settings_by_fit(grid)
    known = [f.fold for f in design.folds if f.fold in folds and packed.moments(packed.window(f, "train"))[0] >= min_train]
    units = {fold * len(fits) + i: (fold, params) for fold in known for i, (params, _) in enumerate(fits)}
    staged: dict[int, list] = {}
    for unit, model in fit_folds(design, packed, units, "train", task_bytes).items():
        fold, i = divmod(unit, len(fits))
        staged.setdefault(fold, []).append((i * len(grid), model, [trees for trees, _ in fits[i][1]]))
    # stages are numbered by fit and position; ``places`` turns the numbers into settings
    places = {i * len(grid) + j: place for i, (_, stages) in enumerate(fits) for j, (_, place) in enumerate(stages)}
    scored = materialize(score_stages(expand_role(design, "val", known).select("fold", "trade_date", "x", "y"), packed,
                                      staged, ["fold", "trade_date", "y"]))
    ics = {(fold, places[number]): ic for (fold, number), ic in daily_validation_ics(scored).items()}
    best = {fold: choose({place: ics.get((fold, place)) for place in range(len(grid))}, len(grid)) for fold in known}
    chosen = {fold: fallback if place is None else place for fold, place in best.items()}
    final = fit_folds(design, packed, {fold: (fold, grid[place]) for fold, place in chosen.items()}, "refit", task_bytes)
    out = []
    for fold in folds:
        if fold not in final:
            out.append(FoldModel(fold, "boosting", notes={"status": "too_few_rows"}))
            continue
        model = final[fold]
        out.append(FoldModel(fold, "boosting", {
            "base": np.array(model.base), "features": model.features, "thresholds": model.thresholds, "values": model.values,
            "gains": model.gains, "centre": packed.centre, "spread": packed.spread}, {
            "status": "fallback" if best[fold] is None else "fitted", "config_id": best[fold],
            "val_ics": [ics.get((fold, place)) for place in range(len(grid))], "importances": model.importances().tolist()}))
    return out


def boosted_walk_forward(design: FoldDesign, grid: list[BoostingParams], min_train: int = 2, fallback: int = 0,
                         store: str | None = None, task_bytes: int = TASK_BYTES) -> TreeRun:
    """Tunes every fold on its mean daily validation IC, refits the winner on train plus validation rows, and scores
    the test rows.

    ``fallback`` is the place in the grid that stands in where no validation IC exists. Folds with fewer than
    ``min_train`` training rows get NULL scores. The models are kept in the folder ``store`` (a new one by default); a
    run that finds models of the same settings there fits only the folds that are missing.
    """
    spark, packed, key = design.rows.sparkSession, [], ["universe", "trade_date", "portfolio"]

    def fit(folds: list[int]) -> list[FoldModel]:
        packed[:] = packed or [pack(design, SHARDS)]
        return tune_folds(design, packed[0], folds, grid, min_train, fallback, task_bytes)

    settings = ("boosting", design.spec, grid, min_train, fallback, design.features, design.first_date)
    models = complete(ModelStore(spark, store, settings), [f.fold for f in design.folds], fit, FOLDS_TOGETHER)
    notes = {fold: model.notes for fold, model in models.items()}
    fitted = {fold: note for fold, note in notes.items() if "val_ics" in note}
    config = spark.createDataFrame([(fold, note.get("config_id")) for fold, note in notes.items()], "fold int, config_id int")
    scores = (score_stored(expand_role(design, "test"), models, ["fold", *key, "y"]).join(F.broadcast(config), "fold", "left")
              .select("fold", *key, "config_id", "score", F.col("y").alias("target")))
    log_rows = [(fold, place, "xgb", ic, place == note["config_id"], repr(params))
                for fold, note in fitted.items() for place, (ic, params) in enumerate(zip(note["val_ics"], grid))]
    shares = [(fold, "xgb", name, share) for fold, note in fitted.items() for name, share in zip(design.features, note["importances"])]
    return TreeRun(scores, spark.createDataFrame(log_rows, LOG_SCHEMA), spark.createDataFrame(shares, IMPORTANCE_SCHEMA),
                   {fold: note["status"] for fold, note in notes.items()})
