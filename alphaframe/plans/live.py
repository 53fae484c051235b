"""The portfolio to hold now: a model fitted on the latest known outcomes scores the latest trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import linear as lm
from ..operators import portfolio as pf
from ..operators.features import FEATURES
from ..operators.folds import ordinal_calendar
from ..operators.windows import forward_compound_excess
from ..session import materialize
from ..sources.schemas import ASSET_KEY, PANEL_KEY
from ..sources.tables import read_table


def live_portfolio(spark: SparkSession, root: str, window: int = 1260, horizon: int = 21,
                   alpha: float = 0.01, top_frac: float = 0.1) -> DataFrame:
    """Scores and target weights of every asset on the latest day of ``model_panel``.

    A ridge model on z-scored features is fitted on ``window`` trading days; the ``horizon`` days between
    them and the latest day are left out, since their outcomes are not known yet. The highest-scored tenth
    is held long and the lowest short, with equal weights. Raises when the panel has too few days.
    """
    panel = read_table(spark, root, "model_panel")
    need = window + horizon + 1
    latest = [row[0] for row in panel.select("trade_date").distinct()
              .orderBy(F.desc("trade_date")).limit(need).collect()]
    if len(latest) < need:
        raise ValueError(f"the panel has {len(latest)} trading days; the live portfolio needs {need}")
    today, fit_end, fit_start = latest[0], latest[horizon + 1], latest[-1]

    recent = forward_compound_excess(panel.where(F.col("trade_date") >= F.lit(fit_start)), ASSET_KEY,
                                     "trade_date", "ret", "rf", horizon, "y")
    rows = materialize(recent.where((F.col("trade_date") <= F.lit(fit_end)) | (F.col("trade_date") == F.lit(today)))
                       .select(*PANEL_KEY, F.array(*FEATURES).alias("x"), "y"))
    fit = rows.where(F.col("trade_date") <= F.lit(fit_end))
    shift = lm.feature_shift(fit, len(FEATURES))
    factor = lm.block_factors(fit, ordinal_calendar(fit), shift, window, len(FEATURES))
    coefs = lm.ridge_coefficients(factor.select(F.lit(1).alias("fold"), F.lit("train").alias("role"), "factor"),
                                  shift, [alpha], len(FEATURES), standardize=True, stages=("tune",))
    scored = materialize(lm.score(rows.where(F.col("trade_date") == F.lit(today)).withColumn("fold", F.lit(1)),
                                  coefs.select("fold", "c0", "w")).select(*PANEL_KEY, "score"))
    legs = pf.leg_weights(pf.leg_members(scored, ["trade_date"], pf.decile_k(top_frac, F.col("n"))), ["trade_date"])
    return scored.join(legs, PANEL_KEY, "left").select(
        "trade_date", "universe", "portfolio", "score", F.coalesce("leg", F.lit("none")).alias("leg"),
        F.coalesce("weight", F.lit(0.0)).alias("weight"))
