"""Random forests grown on packed rows, tuned per fold.

A tree grows from a bootstrap sample, level by level, down to nodes with fewer rows than the least split size. Each
node draws its own features. What a node does depends on its rows, its tree's number and its place in the tree, so a
tree of a lesser depth or a larger least split size is the upper part of the full one. Settings that differ only in
those two share their trees, and a tree gives their scores in one walk.

Rows to score go to the tasks that grow the trees, which return sums of scores: no forest is stored or sent.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.correlation import spearman
from ..session import materialize
from .boosting import SHARDS, binned, quantile_edges, read_shards, unit_pieces
from .design import FoldDesign, expand_role
from .packing import Layout, Packed, pack
from .store import FoldModel, ModelStore, complete
from .trees import FOREST_DEFAULT, IMPORTANCE_SCHEMA, LOG_SCHEMA, PRED_SCHEMA, SEED, TreeRun, choose

BINS = 32
#: Histogram cells that are filled and searched together; they stay in a core's cache.
CELLS = 1 << 17
#: Trees that one task grows at most.
TREES_TOGETHER = 25
#: Tasks that share the trees of a job, if it has enough trees.
TASKS = 24
DRAWN = {"all": lambda p: p, "sqrt": lambda p: math.ceil(math.sqrt(p)), "log2": lambda p: max(1, math.ceil(math.log2(p))),
         "onethird": lambda p: math.ceil(p / 3)}


def mixed(value: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers, one for each of ``value``."""
    value = value * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)
    value = (value ^ value >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ value >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return value ^ value >> np.uint64(31)


@dataclass
class Tree:
    """Nodes in breadth-first order. Rows go right if their bin is above the limit."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray     # place of the left child, the right one's is next; 0 for leaves
    values: np.ndarray   # (node, least split size)
    gains: np.ndarray    # total gain of each feature

    def scores(self, bins: np.ndarray, settings: list[tuple[int | None, int]]) -> np.ndarray:
        """A column of scores for each (depth, place of the least split size)."""
        out, p, cells = np.empty((len(bins), len(settings))), bins.shape[1], bins.reshape(-1)
        node, moving, level = np.zeros(len(bins), np.int64), np.arange(len(bins)), 0
        while True:
            moving = moving[self.left[node[moving]] > 0]
            for i, (depth, size) in enumerate(settings):
                if depth == level or not len(moving) and (depth is None or depth > level):
                    out[:, i] = self.values[node, size]
            if not len(moving):
                return out
            at = node[moving]
            node[moving] = self.left[at] + (cells[moving * p + self.feature[at]] > self.limit[at])
            level += 1


def node_splits(cells: np.ndarray, p: int, rows: np.ndarray, weight: np.ndarray, worth: np.ndarray, sizes: np.ndarray,
                keys: np.ndarray, drawn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, bin and gain of the best split of each node, whose ``rows`` stand together; gain 0 if there is none."""
    nodes = len(sizes)
    order = mixed(keys[:, None] ^ mixed(np.arange(p, dtype=np.uint64)))
    features = (np.argpartition(order, drawn - 1, 1) if drawn < p else np.tile(np.arange(p), (nodes, 1)))[:, :drawn]
    node, at = np.repeat(np.arange(nodes), sizes), rows * p
    sums, slot = np.empty((2, drawn, nodes * BINS)), node * BINS
    for i in range(drawn):
        cell = slot + cells.take(at + features[:, i].take(node))
        sums[0, i], sums[1, i] = np.bincount(cell, worth, nodes * BINS), np.bincount(cell, weight, nodes * BINS)
    below = np.cumsum(sums.reshape(2, drawn, nodes, BINS), 3)
    (total, n), (left, n_left) = below[:, :1, :, -1:], below[..., :-1]
    right, n_right = total - left, n - n_left
    gain = left * left / np.maximum(n_left, 1) + right * right / np.maximum(n_right, 1)
    gain[(n_left == 0) | (n_right == 0)] = 0
    limit = gain.argmax(2)
    best = np.take_along_axis(gain, limit[..., None], 2)[..., 0]
    i, each, parent = best.argmax(0), np.arange(nodes), (total * total / n)[0, :, 0]
    best = best[i, each]
    return features[each, i], limit[i, each], np.where(best > parent * (1 + 1e-9), best - parent, 0.0)


def grow(bins: np.ndarray, y: np.ndarray, weights: np.ndarray, key: int, drawn: int, depth: int | None, sizes: list[int]) -> Tree:
    """One tree on rows that count ``weights`` times. ``sizes`` are the least split sizes whose values are kept."""
    p, cells = bins.shape[1], bins.reshape(-1)
    weights = weights if weights.any() else np.ones(len(weights))
    rows = np.flatnonzero(weights)
    weight = weights[rows].astype(float)
    worth, keys = weight * y[rows], mixed(np.array([key], np.uint64))
    count, above, small = np.array([len(rows)]), None, None
    gains, parts, known, level = np.zeros(p), [], 1, 0
    while len(count):
        starts = np.cumsum(count) - count
        n = np.add.reduceat(weight, starts)
        value = np.repeat((np.add.reduceat(worth, starts) / n)[:, None], len(sizes), 1)
        values = value if above is None else np.where(small, above, value)
        feature, limit, gain = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64), np.zeros(len(n))
        tried = np.flatnonzero(n >= min(sizes)) if depth is None or level < depth else np.zeros(0, int)
        if len(tried) < len(n):
            kept = np.repeat(n >= min(sizes) if len(tried) else np.zeros(len(n), bool), count)
            rows, weight, worth = rows[kept], weight[kept], worth[kept]
        ends, step = np.concatenate([[0], np.cumsum(count[tried])]), max(1, CELLS // (drawn * BINS))
        for i in range(0, len(tried), step):
            some = tried[i:i + step]
            part = slice(ends[i], ends[i + len(some)])
            feature[some], limit[some], gain[some] = node_splits(cells, p, rows[part], weight[part], worth[part], count[some], keys[some], drawn)
        split = gain > 0
        left = np.where(split, known + 2 * (np.cumsum(split) - split), 0)
        parts.append((feature, limit, left, values))
        np.add.at(gains, feature, gain)
        known, level = known + 2 * int(split.sum()), level + 1
        kept = np.repeat(split[tried], count[tried])
        rows, weight, worth, count = rows[kept], weight[kept], worth[kept], count[split]
        # left rows of a node move before its right ones
        node = np.repeat(np.arange(len(count)), count)
        right = cells.take(rows * p + feature[split].take(node)) > limit[split].take(node)
        lefts, ends = np.concatenate([[0], np.cumsum(~right)]), np.cumsum(count)
        first, last = lefts[ends - count], lefts[ends]
        place = np.where(right, np.arange(len(rows)) + last[node] - lefts[1:], (ends - count - first)[node] + lefts[:-1])
        moved = [np.empty_like(x) for x in (rows, weight, worth)]
        for new, old in zip(moved, (rows, weight, worth)):
            new[place] = old
        rows, weight, worth = moved
        above, small = np.repeat(values[split], 2, 0), np.repeat(n[split][:, None] < sizes, 2, 0)
        count = np.stack([last - first, count - (last - first)], 1).ravel()
        keys = mixed(np.stack([keys[split], ~keys[split]], 1).ravel())
    feature, limit, left, values = map(np.concatenate, zip(*parts))
    return Tree(feature, limit, left, values.astype("f4"), gains)  # single precision: sums of trees don't depend on their order


@dataclass(frozen=True)
class Forest:
    """The trees of one fold that draw equally many features, and the (depth, least split size) of its settings."""

    fold: int
    max_features: str
    settings: tuple[tuple[int | None, int], ...]


def as_forests(fold: int, grid: list[dict], places: list[int]) -> list[tuple[Forest, list[int]]]:
    """The forests that give the scores of the settings at ``places`` of the grid, each with its settings' places."""
    groups: dict[str, list[int]] = {}
    for place in places:
        groups.setdefault(grid[place]["max_features"], []).append(place)
    return [(Forest(fold, features, tuple((grid[i]["max_depth"], int(grid[i]["min_samples_split"])) for i in mine)), mine)
            for features, mine in groups.items()]


def bin_matrix(edges: np.ndarray, shards: dict[int, tuple], layout: Layout) -> np.ndarray:
    """The bins of all features of the shards' rows, a row each."""
    out, at = np.empty((sum(len(y) for _, _, y in shards.values()), len(edges)), np.uint8), 0
    for number, (day, own, y) in shards.items():
        rows = binned(edges, [(number, len(y))], day, own, layout)
        for feature, bins in rows.own.items():
            out[at:at + len(y), feature] = bins
        for feature, bins in rows.daily.items():
            out[at:at + len(y), feature] = bins.take(rows.day)
        at += len(y)
    return out


def rows_to_score(design: FoldDesign, packed: Packed, role: str, known: dict[int, tuple[np.ndarray, float]]) -> DataFrame:
    """The rows of ``role`` of the folds in ``known``, numbered by ``row``, with the bins of their features."""
    rows = expand_role(design, role, list(known)).select("fold", "universe", "trade_date", "portfolio", "y", "x")
    edges = rows.sparkSession.sparkContext.broadcast({fold: found[:, 1::2] for fold, (found, _) in known.items()})
    centre, spread = packed.centre, packed.spread

    def bins(batches):
        for batch in batches:
            folds = np.asarray(batch["fold"])
            x = ((np.asarray(batch["x"].flatten()).reshape(len(folds), -1) - centre) / spread).astype("f4")
            out = np.empty(x.shape, np.uint8)
            for fold in np.unique(folds).tolist():
                mine = np.flatnonzero(folds == fold)
                for feature, limits in enumerate(edges.value[fold]):
                    out[mine, feature] = np.searchsorted(limits, x[mine, feature])
            yield batch.drop_columns(["x"]).append_column("bins", pa.array([row.tobytes() for row in out], pa.binary()))

    schema = rows.drop("x").schema.add("bins", "binary")
    return materialize(rows.mapInArrow(bins, schema).withColumn("row", F.monotonically_increasing_id()))


GROWN = "forest int, row long, scores array<double>, gains array<double>, nodes long"


def grow_forests(packed: Packed, forests: list[Forest], windows: dict[int, range], known: dict[int, tuple[np.ndarray, float]],
                 n_trees: int, wanted: DataFrame | None = None) -> DataFrame:
    """Grows ``n_trees`` trees of each forest on its fold's window.

    Every task returns for each of its fold's ``wanted`` rows the sum of its trees' scores less the fold's mean target, by
    setting, and once, with a null ``row``, its trees' shares of the gain by feature, added up, and their number of nodes."""
    together = max(1, min(TREES_TOGETHER, len(forests) * n_trees // TASKS))
    units = [(i, range(first, min(first + together, n_trees))) for i in range(len(forests)) for first in range(0, n_trees, together)]
    pairs = [(unit, forests[i].fold) for unit, (i, _) in enumerate(units)]
    rows = unit_pieces(packed, pairs, windows)
    if wanted is not None:
        places = rows.sparkSession.createDataFrame(pairs, "unit int, fold int")
        rows = rows.unionByName(wanted.select("fold", "row", "bins").join(F.broadcast(places), "fold"), allowMissingColumns=True)
    p, layout, scoring = len(packed.centre), packed.layout, wanted is not None

    def run(batches):
        pieces, numbers, bins, unit = [], [], [], None
        for batch in batches:
            if batch.num_rows:
                unit = batch["unit"][0].as_py()
                pieces.append(batch.filter(batch["row"].is_null()) if scoring else batch)
                if scoring:
                    mine = batch.filter(batch["row"].is_valid())
                    numbers.append(np.asarray(mine["row"]))
                    bins.append(np.frombuffer(b"".join(mine["bins"].to_pylist()), np.uint8).reshape(-1, p))
        if unit is None:
            return
        number, trees = units[unit]
        forest, shards = forests[number], read_shards(pieces, layout)
        edges, base = known[forest.fold]
        x = bin_matrix(edges[:, 1::2], shards, layout)
        y = np.concatenate([part[2] for part in shards.values()]).astype(float) - base
        lengths = [(shard, len(part[2])) for shard, part in shards.items()]
        del pieces, shards, batch
        sizes = sorted({size for _, size in forest.settings})
        depths = [depth for depth, _ in forest.settings]
        settings = [(depth, sizes.index(size)) for depth, size in forest.settings]
        numbers, bins = (np.concatenate(numbers), np.concatenate(bins)) if numbers else (np.zeros(0, int), np.zeros((0, p), np.uint8))
        total, gains, nodes = np.zeros((len(bins), len(settings))), np.zeros(p), 0
        for number_of_tree in trees:
            weights = np.concatenate([np.random.default_rng([SEED, number_of_tree, shard]).poisson(1.0, n) for shard, n in lengths])
            tree = grow(x, y, weights, number_of_tree, DRAWN[forest.max_features](p), None if None in depths else max(depths), sizes)
            total += tree.scores(bins, settings)
            gains += tree.gains / (tree.gains.sum() or 1.0)
            nodes += len(tree.left)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(total) + 1) * len(settings), pa.int32()), pa.array(total.ravel()))
        n = len(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(n, number, np.int32)), pa.array(numbers), lists,
                                          pa.nulls(n, pa.list_(pa.float64())), pa.nulls(n, pa.int64())], NAMES)
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(pa.float64())),
                                          pa.array([gains.tolist()]), pa.array([nodes])], NAMES)

    return materialize(rows.repartitionById(len(units), F.col("unit")).mapInArrow(run, GROWN))


NAMES = [column.split()[0] for column in GROWN.split(", ")]


def mean_scores(grown: DataFrame, forests: list[tuple[Forest, list[int]]], known: dict[int, tuple[np.ndarray, float]], n_trees: int) -> DataFrame:
    """``(row, config_id, score)``: the mean of all trees for each row and setting."""
    stages = [(i, stage, place, known[forest.fold][1]) for i, (forest, places) in enumerate(forests) for stage, place in enumerate(places)]
    stages = grown.sparkSession.createDataFrame(stages, "forest int, stage int, config_id int, base double")
    width = max(len(places) for _, places in forests)
    sums = (grown.where("row is not null").groupBy("forest", "row")
            .agg(F.array(*[F.sum(F.get("scores", F.lit(i))) for i in range(width)]).alias("sums")))
    return sums.join(F.broadcast(stages), "forest").select(
        "row", "config_id", (F.col("base") + F.get("sums", F.col("stage")) / n_trees).alias("score"))


def feature_shares(grown: DataFrame) -> dict[int, tuple[np.ndarray, int]]:
    """Each forest's feature importances, which add up to 1 unless no tree splits, and its number of nodes."""
    out: dict[int, tuple] = {}
    for row in sorted(grown.where("row is null").select("forest", "gains", "nodes").collect()):
        gains, nodes = out.get(row["forest"], (0.0, 0))
        out[row["forest"]] = gains + np.array(row["gains"]), nodes + row["nodes"]
    return {forest: (gains / (gains.sum() or 1.0), nodes) for forest, (gains, nodes) in out.items()}


def tune_folds(design: FoldDesign, packed: Packed, folds: list[int], grid: list[dict], n_trees: int, folder: str) -> list[FoldModel]:
    """Tunes the folds on their pooled validation IC, refits the winners on train plus validation rows, and writes the
    scores of the test rows to the new ``folder``, by fold."""
    bounds = {f.fold: f for f in design.folds if f.fold in folds}
    windows = {role: {fold: packed.window(f, role) for fold, f in bounds.items()} for role in ("train", "refit")}
    fitted = [fold for fold, window in windows["train"].items() if packed.moments(window)[0] >= 2]
    ics, best, shares, scores = {}, {}, {}, None
    if fitted:
        known = quantile_edges(packed, {fold: windows["train"][fold] for fold in fitted})
        forests = [pair for fold in fitted for pair in as_forests(fold, grid, list(range(len(grid))))]
        rows = rows_to_score(design, packed, "val", known)
        grown = grow_forests(packed, [forest for forest, _ in forests], windows["train"], known, n_trees, rows)
        scored = materialize(mean_scores(grown, forests, known, n_trees).join(rows.select("row", "fold", "y"), "row"))
        ics = {(r["fold"], r["config_id"]): r["ic"] for r in spearman(scored, ["fold", "config_id"], "score", "y", "ic").collect()}
        best = {fold: choose({place: ics.get((fold, place)) for place in range(len(grid))}, len(grid)) for fold in fitted}
        settings = [*grid, FOREST_DEFAULT]  # the last one stands in where no validation IC exists
        known = quantile_edges(packed, {fold: windows["refit"][fold] for fold in fitted})
        forests = [pair for fold in fitted for pair in as_forests(fold, settings, [len(grid) if best[fold] is None else best[fold]])]
        rows = rows_to_score(design, packed, "test", known)
        grown = grow_forests(packed, [forest for forest, _ in forests], windows["refit"], known, n_trees, rows)
        shares = {forests[i][0].fold: share for i, (share, _) in feature_shares(grown).items()}
        scores = rows.join(mean_scores(grown, forests, known, n_trees).select("row", "score"), "row", "left").drop("row", "bins")
    rest = [fold for fold in folds if fold not in fitted]
    if rest:
        blank = expand_role(design, "test", rest).select("fold", "universe", "trade_date", "portfolio", "y", F.lit(None).cast("double").alias("score"))
        scores = blank if scores is None else scores.unionByName(blank)
    config = design.rows.sparkSession.createDataFrame([(fold, best.get(fold)) for fold in folds], "fold int, config_id int")
    (scores.join(F.broadcast(config), "fold").select(
        "fold", "universe", "trade_date", "portfolio", "config_id", "score", F.col("y").alias("target"), F.col("fold").alias("part"))
     .write.partitionBy("part").parquet(folder))
    out = []
    for fold in folds:
        notes = {"status": "too_few_rows", "scores": f"{folder}/part={fold}"}
        if fold in fitted:
            notes |= {"status": "fallback" if best[fold] is None else "fitted", "config_id": best[fold],
                      "val_ics": [ics.get((fold, place)) for place in range(len(grid))], "importances": shares[fold].tolist()}
        out.append(FoldModel(fold, "rf", notes=notes))
    return out


def forest_walk_forward(spark: SparkSession, design: FoldDesign, grid: list[dict], n_trees: int, folder: str, together: int) -> TreeRun:
    """Runs every fold of ``design``, ``together`` at a time, and reads the run back.

    Scores and results lie below ``folder``. A run that finds folds of the same settings there, left by one that
    stopped, goes on with the others.
    """
    store, packed = ModelStore(spark, f"{folder}/folds", ("forest", grid, n_trees, SEED, design.spec, design.features, design.first_date)), []

    def fit(folds: list[int]) -> list[FoldModel]:
        packed[:] = packed or [pack(design, SHARDS)]
        return tune_folds(design, packed[0], folds, grid, n_trees, f"{folder}/scores/{uuid.uuid4().hex}")

    notes = {fold: model.notes for fold, model in complete(store, [f.fold for f in design.folds], fit, max(1, together)).items()}
    preds = (spark.read.schema(PRED_SCHEMA).parquet(*[note["scores"] for note in notes.values()]) if notes
             else spark.createDataFrame([], PRED_SCHEMA))
    fitted = {fold: note for fold, note in notes.items() if "val_ics" in note}
    logs = [(fold, place, "rf", ic, place == note["config_id"], repr(setting))
            for fold, note in fitted.items() for place, (ic, setting) in enumerate(zip(note["val_ics"], grid))]
    shares = [(fold, "rf", name, share) for fold, note in fitted.items() for name, share in zip(design.features, note["importances"])]
    return TreeRun(preds, spark.createDataFrame(logs, LOG_SCHEMA), spark.createDataFrame(shares, IMPORTANCE_SCHEMA),
                   {fold: note["status"] for fold, note in notes.items()})
