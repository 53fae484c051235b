"""Walk-forward training rows packed into blocks of single-precision numbers.

The panel is shuffled and packed once: a block holds the rows of a few consecutive trading days that fall
into one shard. The window of every fold is a run of whole blocks, so folds share them, a fold's scaling
follows from the blocks' means and variances, and no later pass looks at single rows.

Features that all rows of a day have in common, such as those of the market factors, are kept once a day; a row
holds its day and its own features only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import finite_or_null
from ..session import materialize, ship_package
from .design import FoldBounds, FoldDesign
from .linear import block_length

PIECES = "block int, shard int, piece int, n int, day binary, x binary, y binary"


@dataclass
class Layout:
    """Where the features of packed rows are: ``own`` ones with each row, the others by day in ``days``, which has a
    column for every feature."""

    own: np.ndarray
    days: np.ndarray

    def read(self, row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Days, own features and targets of a piece."""
        return (np.frombuffer(row["day"], "<i4"), np.frombuffer(row["x"], "<f4").reshape(row["n"], len(self.own)),
                np.frombuffer(row["y"], "<f4"))

    def features(self, day: np.ndarray, own: np.ndarray) -> np.ndarray:
        """All features of rows."""
        x = self.days.take(day, axis=0)
        x[:, self.own] = own
        return x


class ScaledRows:
    """Rows whose features are put together and scaled as they are read, by a slice or by numbers."""

    def __init__(self, layout: Layout, day: np.ndarray, own: np.ndarray, factor: np.ndarray, shift: np.ndarray):
        self.day, self.own, self.factor, self.shift = day, own, factor[layout.own], shift[layout.own]
        self.layout = Layout(layout.own, layout.days * factor + shift)

    def __getitem__(self, at) -> np.ndarray:
        return self.layout.features(self.day[at], self.own[at] * self.factor + self.shift)


@dataclass
class Packed:
    """``pieces (block, shard, piece, n, day, x, y)``, with features as (feature - centre) / spread, and the number of
    rows, means and variances of each block."""

    pieces: DataFrame
    length: int
    centre: np.ndarray
    spread: np.ndarray
    blocks: dict[int, tuple[int, np.ndarray, np.ndarray]]
    layout: Layout | None = None

    def window(self, fold: FoldBounds, role: str) -> range:
        first, last = fold.window(role)
        return range(first // self.length, last // self.length + 1)

    def moments(self, window: range) -> tuple[int, np.ndarray, np.ndarray]:
        """Rows, means and population variances of the blocks in ``window`` together."""
        parts = [self.blocks[b] for b in window if b in self.blocks]
        n = sum(part[0] for part in parts)
        if not n:
            return 0, np.zeros(len(self.centre)), np.ones(len(self.centre))
        mean = sum(count * m for count, m, _ in parts) / n
        return n, mean, sum(count * (v + (m - mean) ** 2) for count, m, v in parts) / n


def pack(design: FoldDesign, shards: int) -> Packed:
    """The design's rows with a known target, dealt to ``shards`` shards by a hash of their key."""
    ship_package(design.rows.sparkSession)
    p, length = len(design.features), block_length(design.spec)
    rows = design.rows.where(finite_or_null("y").isNotNull()).select(
        F.floor(F.col("t") / length).cast("int").alias("block"),
        F.pmod(F.xxhash64("universe", "portfolio", "trade_date"), F.lit(shards)).cast("int").alias("shard"),
        "trade_date", "universe", "portfolio", F.col("t").cast("int").alias("t"), "x", "y")
    each = [F.get("x", F.lit(i)) for i in range(p)]
    found = rows.groupBy("block").agg(F.count("*").alias("n"), F.array(*map(F.avg, each)).alias("mean"),
                                      F.array(*map(F.var_pop, each)).alias("variance")).collect()
    packed = Packed(rows, length, np.zeros(p), np.ones(p),
                    {r["block"]: (r["n"], np.array(r["mean"]), np.array(r["variance"])) for r in found})
    _, centre, variance = packed.moments(range(max(packed.blocks, default=0) + 1))
    spread = np.where(variance > 0, np.sqrt(variance), 1.0)
    common = [F.when(F.min(e).eqNullSafe(F.max(e)) & (F.count(e) == F.count("*")), F.min(e)) for e in each]
    by_day = {r["t"]: np.array(r["x"], float if None not in r["x"] else object)
              for r in rows.groupBy("t").agg(F.array(*common).alias("x")).collect()}  # as long as the calendar
    own = np.array([i for i in range(p) if any(x[i] is None for x in by_day.values())], int)
    days = np.zeros((max(by_day, default=-1) + 1, p), "<f4")
    for t, x in by_day.items():
        shared = np.setdiff1d(np.arange(p), own)
        days[t, shared] = (x[shared].astype(float) - centre[shared]) / spread[shared]

    def pieces(batches):
        last, count = None, 0
        for batch in batches:
            keys = np.stack([np.asarray(batch["block"]), np.asarray(batch["shard"])], 1)
            x = np.asarray(batch["x"].flatten()).reshape(-1, p)[:, own]
            x = ((x - centre[own]) / spread[own]).astype("<f4")
            day = np.asarray(batch["t"]).astype("<i4")
            y = np.asarray(batch["y"]).astype("<f4")
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            out = []
            for start, end in zip(edges[:-1], edges[1:]):
                if start < end:
                    key = tuple(keys[start].tolist())
                    count = count + 1 if key == last else 0
                    last = key
                    out.append((*key, count, end - start, *(part[start:end].tobytes() for part in (day, x, y))))
            if out:
                columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int32()] * 4 + [pa.binary()] * 3)]
                yield pa.RecordBatch.from_arrays(columns, ["block", "shard", "piece", "n", "day", "x", "y"])

    packed.pieces = materialize(
        rows.repartition("block", "shard").sortWithinPartitions("block", "shard", "trade_date", "universe", "portfolio")
        .select("block", "shard", "t", "x", "y").mapInArrow(pieces, PIECES))
    packed.centre, packed.spread, packed.layout = centre, spread, Layout(own, days)
    return packed
