"""Class-score metrics: softmax probabilities, predicted class, cross-entropy and accuracy.

All array work is done with Spark's higher-order functions, inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import first_argmax, has_no_null, softmax, valid_logits


def score_classes(scored: DataFrame) -> DataFrame:
    """Softmax probabilities and the 0-based first-largest class of each row's logits."""
    ok = valid_logits(F.col("logits"))
    return scored.select("row_id", F.when(ok, softmax(F.col("logits"))).alias("probs"),
                         F.when(ok, first_argmax(F.col("logits"))).alias("predicted"))


def _counted(scored: DataFrame) -> DataFrame:
    lg, oh = F.col("logits"), F.col("one_hot")
    usable = (lg.isNotNull() & oh.isNotNull() & (F.size(lg) == F.size(oh))
              & has_no_null(lg) & has_no_null(oh) & (F.size(lg) > 0))
    return scored.where(usable)


def _per_fold_and_total(rows: DataFrame, value: str, name: str) -> DataFrame:
    agg = rows.rollup("fold").agg(F.avg(value).alias(name), F.count(F.lit(1)).alias("n_rows"),
                                  F.grouping("fold").alias("_total"))
    return agg.select("fold", name, F.col("n_rows").cast("long").alias("n_rows"))


def cross_entropy(scored: DataFrame, eps: float = 1e-12) -> DataFrame:
    """Mean of -sum(one_hot * ln(softmax(logits) + eps)) per fold and overall (fold NULL)."""
    rows = _counted(scored)
    probs = softmax(F.col("logits"))
    loss = -F.aggregate(F.zip_with(F.col("one_hot"), probs, lambda y, p: y * F.log(p + eps)),
                        F.lit(0.0), lambda acc, v: acc + v)
    return _per_fold_and_total(rows.withColumn("_loss", loss), "_loss", "cross_entropy")


def accuracy(scored: DataFrame) -> DataFrame:
    """Share of rows whose first-largest logit is the first-largest one-hot entry."""
    rows = _counted(scored)
    hit = (first_argmax(F.col("logits")) == first_argmax(F.col("one_hot"))).cast("double")
    return _per_fold_and_total(rows.withColumn("_hit", hit), "_hit", "accuracy")
