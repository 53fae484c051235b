"""Production scoring: models fitted once for each fold and stored, and every later day scored by the newest one."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..models import linear as lm
from ..models.store import FoldModel, ModelStore, complete, score_stored
from ..operators.folds import SplitSpec, ordinal_calendar
from ..operators.windows import forward_compound_excess
from ..session import materialize
from ..sources.roles import select_features
from ..sources.schemas import ASSET_KEY, PANEL_KEY
from ..sources.tables import read_table

FOLDS_TOGETHER = 256


def score_new_days(spark: SparkSession, root: str, store: str | None = None, table: str = "model_panel",
                   spec: SplitSpec = SplitSpec(), horizon: int = 21, alpha: float = 0.01) -> DataFrame:
    """Scores of every day of ``table`` that follows the first fold's purge window: (trade_date, universe, portfolio,
    fold, score).

    Each fold scores the ``step`` days after its purge window, the last one as many as there are. Its ridge model is
    fitted on the rows of its train and validation windows whose outcome was known by the end of the purge window, and
    kept in the folder ``store`` (a new one by default). A later run with more days fits only new folds and scores
    the old days as before. Scores are NULL where a fold had no row to learn from.
    """
    if spec.test != spec.step:
        raise ValueError("every day needs one fold: the test window must be as long as the step")
    panel = read_table(spark, root, table)
    features = select_features(panel)
    calendar = materialize(ordinal_calendar(panel))
    dates = [row["trade_date"] for row in calendar.orderBy("t").collect()]  # one row for each trading day
    lead = spec.train + spec.val + spec.purge
    folds = list(range(1, max(0, math.ceil((len(dates) - lead) / spec.step)) + 1))
    x = F.array(*[F.col(f"`{name}`").cast("double") for name in features]).alias("x")

    def fit(missing: list[int]) -> list[FoldModel]:
        first, last = (missing[0] - 1) * spec.step, (missing[-1] - 1) * spec.step + lead - 1
        rows = panel.where(F.col("trade_date").between(F.lit(dates[first]), F.lit(dates[last])))
        by_asset = Window.partitionBy(*ASSET_KEY).orderBy("trade_date")
        rows = (forward_compound_excess(rows, ASSET_KEY, "trade_date", "ret", "rf", horizon, "y")
                .withColumn("known_on", F.lead("trade_date", horizon).over(by_asset)).where("y is not null")
                .select("trade_date", "known_on", x, "y"))
        known = calendar.select(F.col("trade_date").alias("known_on"), F.col("t").alias("known_t"))
        rows = materialize(rows.join(calendar, "trade_date").join(known, "known_on"))
        # A fold whose fitting window starts at s takes a row at t if s <= t and its outcome is known in time; both
        # hold for whole blocks of days, so rows are reduced once for each pair of first and last block.
        block, fitted = lm.block_length(spec), spec.train + spec.val
        until = F.greatest("t", F.col("known_t") - spec.purge)
        blocks = len(dates) // block + 1
        shift = lm.feature_shift(rows, len(features))
        factors = lm.group_factors(rows.withColumn(
            "block", (F.floor(F.col("t") / block) * blocks + F.floor(until / block)).cast("int")), shift, len(features))
        since, until = F.floor(F.col("block") / blocks), F.col("block") % blocks
        step = spec.step // block
        earliest = F.greatest(F.ceil((until - fitted // block + 1) / step), F.lit(missing[0] - 1)).cast("int")
        latest = F.least(F.floor(since / step), F.lit(missing[-1] - 1)).cast("int")
        members = (factors.withColumns({"earliest": earliest, "latest": latest}).where("earliest <= latest")
                   .select(F.explode(F.sequence(F.col("earliest") + 1, F.col("latest") + 1)).alias("fold"), F.lit("train").alias("role"), "factor")
                   .where(F.col("fold").isin(missing)))
        found = lm.ridge_coefficients(members, shift, [alpha], len(features), standardize=True, stages=("tune",), min_rows=1)
        fits = {row["fold"]: row for row in found.collect()}
        return [lm.stored_model(fold, fits.get(fold)) for fold in missing]

    settings = ("ridge", spec, horizon, alpha, features, dates[:1])
    models = complete(ModelStore(spark, store, settings), folds, fit, FOLDS_TOGETHER) if folds else {}
    later = panel.where(F.col("trade_date") >= F.lit(dates[lead])) if folds else panel.where(F.lit(False))
    tests = later.join(F.broadcast(calendar), "trade_date").select(
        *PANEL_KEY, (F.floor((F.col("t") - lead) / spec.step) + 1).cast("int").alias("fold"), x)
    return score_stored(tests, models, ["trade_date", "universe", "portfolio", "fold"])
