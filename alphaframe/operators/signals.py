"""Signal diagnostics: rank correlation (IC) of model scores with forward returns.

Inputs are long score tables ``(model, trade_date, universe, portfolio, fold, score)`` joined to
the forward target. Every IC is a Spearman correlation computed as a Pearson correlation of
average ranks over complete pairs. A day's cross-section is ranked in one task; groups that pool
days are ranked by ranges (:mod:`.ranking`), so no model has to fit in one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .correlation import pair_ranks, spearman

log = logging.getLogger(__name__)

SCORE_KEY = ["model", "trade_date", "universe", "portfolio"]


def attach_target(scores: DataFrame, target: DataFrame) -> DataFrame:
    """Left-join the forward target on (trade_date, universe, portfolio); missing means NULL."""
    return scores.join(target.select("universe", "trade_date", "portfolio", "target"),
                       on=["trade_date", "universe", "portfolio"], how="left")


def cross_sectional_ranks(scored: DataFrame) -> DataFrame:
    """Average ranks of score and target within each (model, trade_date) over complete pairs."""
    ranked = pair_ranks(scored, ["model", "trade_date"], "score", "target",
                        "score_rank", "target_rank")
    counts = ranked.groupBy("model", "trade_date").agg(F.count(F.lit(1)).alias("n_pairs"))
    return ranked.join(counts, ["model", "trade_date"]).select(
        *SCORE_KEY, "score_rank", "target_rank", "n_pairs")


def daily_ic(scored: DataFrame, degenerate_as_zero: bool = False) -> DataFrame:
    """One row per (model, trade_date) present in the scores: ``ic`` and ``n_pairs``.

    Dates without a usable cross-section keep their row: ``ic`` is NULL there, or 0.0 when
    ``degenerate_as_zero`` (the convention whose zeros enter the mean and rolling IC).
    """
    ics = spearman(scored, ["model", "trade_date"], "score", "target")
    dates = scored.select("model", "trade_date").distinct()
    out = dates.join(ics, ["model", "trade_date"], "left").select(
        "model", "trade_date", "ic", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"))
    if degenerate_as_zero:
        out = out.withColumn("ic", F.coalesce("ic", F.lit(0.0)))
    return out


def rolling_ic(ic: DataFrame, window: int = 126, min_periods: int = 20,
               strict: bool = False) -> DataFrame:
    """Trailing mean of ``ic`` over each model's last ``window`` dates (rows) including today.

    With ``strict`` the mean needs all ``window`` rows present and non-NULL; otherwise it needs
    ``min_periods`` non-NULL values. Each model's series has one row per date, so a partition
    is bounded by the calendar.
    """
    frame = Window.partitionBy("model").orderBy("trade_date").rowsBetween(1 - window, 0)
    n = F.count("ic").over(frame)
    need = window if strict else min_periods
    return ic.withColumn("ic_roll", F.when(n >= need, F.avg("ic").over(frame)))


def signal_diagnostics(scored: DataFrame, window: int = 126, min_periods: int = 20) -> DataFrame:
    """Daily IC (degenerate dates 0.0), its rolling mean and the model's overall mean IC."""
    ic = daily_ic(scored, degenerate_as_zero=True)
    out = rolling_ic(ic, window, min_periods)
    whole = Window.partitionBy("model")
    return out.withColumn("mean_ic", F.avg("ic").over(whole)).select(
        "model", "trade_date", "ic", "ic_roll", "mean_ic")


def mean_ic(diagnostics: DataFrame) -> DataFrame:
    return diagnostics.groupBy("model").agg(F.first("mean_ic").alias("mean_ic"))


def leakage_flag(diagnostics: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Flag models whose mean IC is implausibly large (a sign of look-ahead); logs each one."""
    out = (mean_ic(diagnostics)
           .withColumn("suspicious", F.coalesce(F.abs("mean_ic") > threshold, F.lit(False)))
           .orderBy(F.desc("mean_ic"), "model"))
    for row in out.where("suspicious").select("model", "mean_ic").collect():
        log.warning("model %s has mean IC %.4f above %.2f: check for look-ahead leakage",
                    row["model"], row["mean_ic"], threshold)
    return out


def best_rolling_model(diagnostics: DataFrame) -> DataFrame:
    """The model with the largest mean non-NULL rolling IC (ties to the first name)."""
    means = (diagnostics.groupBy("model").agg(F.avg("ic_roll").alias("mean_ic_roll"))
             .where(F.col("mean_ic_roll").isNotNull()))
    return means.orderBy(F.desc("mean_ic_roll"), "model").limit(1)


def pooled_ic(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """Spearman over all complete pairs of each group (e.g. per model, or per fold and model).

    Groups present in the scores without any pair keep a row with NULL ``ic`` and 0 pairs.
    """
    ics = spearman(scored, group_cols, "score", "target")
    groups = scored.select(*group_cols).distinct()
    return groups.join(ics, group_cols, "left").select(
        *group_cols, "ic", F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"))


def ic_by_universe(scored: DataFrame) -> DataFrame:
    """Mean daily IC within each universe's own cross-section."""
    daily = spearman(scored, ["model", "universe", "trade_date"], "score", "target")
    groups = scored.select("model", "universe").distinct()
    agg = daily.groupBy("model", "universe").agg(F.avg("ic").alias("mean_ic"),
                                                 F.count("ic").alias("n_days"))
    return groups.join(agg, ["model", "universe"], "left").select(
        "model", "universe", "mean_ic", F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"))


def ic_histogram(ic: DataFrame, bins: int = 60) -> DataFrame:
    """Counts of non-NULL daily IC per model in ``bins`` equal-width bins from min to max.

    Every bin appears, empty or not; the last bin is closed on the right. A model whose IC
    values are all equal gets the range widened by 0.5 on each side.
    """
    vals = ic.where(F.col("ic").isNotNull()).select("model", "ic")
    rng = vals.groupBy("model").agg(F.min("ic").alias("lo0"), F.max("ic").alias("hi0"))
    rng = (rng.withColumn("lo", F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5)
                          .otherwise(F.col("lo0")))
           .withColumn("hi", F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5)
                       .otherwise(F.col("hi0")))
           .withColumn("w", (F.col("hi") - F.col("lo")) / bins))
    binned = vals.join(rng, "model").withColumn(
        "bin", F.least(F.lit(bins), F.floor((F.col("ic") - F.col("lo")) / F.col("w")).cast("int") + 1))
    counts = binned.groupBy("model", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = (rng.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
            .withColumn("lower", F.col("lo") + (F.col("bin") - 1) * F.col("w"))
            .withColumn("upper", F.col("lo") + F.col("bin") * F.col("w")))
    return grid.join(counts, ["model", "bin"], "left").select(
        "model", "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def newey_west_tstat(ic: DataFrame, max_lag: int = 6, order_col: str = "trade_date") -> DataFrame:
    """Autocorrelation-robust t-statistic of each model's mean IC over its series ordered by
    ``order_col`` (daily IC by date, or fold IC by fold).

    NULLs are dropped before lagging; lag l's autocovariance divides by T - l; the lag cap is
    min(max_lag, T - 1). NULL when T < 3 or the long-run variance is not positive.
    """
    x = ic.where(F.col("ic").isNotNull()).select("model", order_col, "ic")
    w = Window.partitionBy("model")
    ordered = Window.partitionBy("model").orderBy(order_col)
    x = (x.withColumn("T", F.count(F.lit(1)).over(w))
         .withColumn("d", F.col("ic") - F.avg("ic").over(w)))
    for lag in range(1, max_lag + 1):
        x = x.withColumn(f"p{lag}", F.col("d") * F.lag("d", lag).over(ordered))
    agg = x.groupBy("model").agg(
        F.count(F.lit(1)).alias("T"), F.avg("ic").alias("mean_ic"),
        F.avg(F.col("d") * F.col("d")).alias("g0"),
        *[F.sum(f"p{lag}").alias(f"s{lag}") for lag in range(1, max_lag + 1)])
    big_l = F.least(F.lit(max_lag), F.col("T") - 1)
    s = F.col("g0")
    for lag in range(1, max_lag + 1):
        gamma = F.try_divide(F.coalesce(F.col(f"s{lag}"), F.lit(0.0)), F.col("T") - lag)
        s = s + F.when(big_l >= lag, 2.0 * (1.0 - lag / (big_l + 1.0)) * gamma).otherwise(0.0)
    agg = agg.withColumn("S", s)
    models = ic.select("model").distinct()
    out = models.join(agg, "model", "left")
    return out.select(
        "model", "mean_ic",
        F.when((F.col("T") >= 3) & (F.col("S") > 0),
               F.col("mean_ic") / F.sqrt(F.col("S") / F.col("T"))).alias("tstat"),
        F.coalesce("T", F.lit(0)).cast("long").alias("n_days"))


def r2_oos(scored: DataFrame, group_cols: list[str] = ["model"]) -> DataFrame:
    """1 - SSE / SST with SST about the evaluated pairs' own mean target."""
    pairs = scored.where(F.col("score").isNotNull() & F.col("target").isNotNull())
    agg = pairs.groupBy(*group_cols).agg(
        F.sum((F.col("target") - F.col("score")) ** 2).alias("sse"),
        (F.var_pop("target") * F.count(F.lit(1))).alias("sst"),
        F.count(F.lit(1)).alias("n_pairs"))
    groups = scored.select(*group_cols).distinct()
    return groups.join(agg, group_cols, "left").select(
        *group_cols, (1.0 - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2_oos"),
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"))


def forecast_mse(scored: DataFrame) -> DataFrame:
    """Mean squared error per (model, fold) and per model over all its pairs (fold NULL)."""
    err = scored.withColumn(
        "se", F.when(F.col("score").isNotNull() & F.col("target").isNotNull(),
                     (F.col("score") - F.col("target")) ** 2))
    agg = (err.rollup("model", "fold")
           .agg(F.avg("se").alias("mse"), F.count("se").alias("n_pairs"),
                F.grouping_id().alias("_g")))
    return agg.where(F.col("model").isNotNull() & (F.col("_g") < 3)).select(
        "model", "fold", "mse", F.col("n_pairs").cast("long").alias("n_pairs"))
