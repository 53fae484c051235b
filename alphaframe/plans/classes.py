"""Classification-score queries over a table of scored rows (logits and one-hot labels)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import classes as cl
from ..sources.tables import read_table


def score_classes(spark: SparkSession, root: str) -> DataFrame:
    """Softmax probabilities and predicted class of every scored row."""
    return cl.score_classes(read_table(spark, root, "class_logits"))


def cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Mean softmax cross-entropy per fold and overall."""
    return cl.cross_entropy(read_table(spark, root, "class_logits"))


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Classification accuracy per fold and overall."""
    return cl.accuracy(read_table(spark, root, "class_logits"))


VALID_ROWS_SQL = """
WITH v AS (
  SELECT * FROM class_logits
  WHERE logits IS NOT NULL AND one_hot IS NOT NULL AND len(logits) = len(one_hot)
    AND len(logits) > 0
    AND len(list_filter(logits, lambda x: x IS NULL)) = 0
    AND len(list_filter(one_hot, lambda x: x IS NULL)) = 0)"""

SCORE_CLASSES_SQL = """
WITH ok AS (
  SELECT row_id, logits,
         logits IS NOT NULL AND len(logits) >= 2 AND len(list_filter(logits, lambda x: x IS NULL)) = 0
           AS usable
  FROM class_logits),
e AS (SELECT row_id, usable, logits,
             list_transform(logits, lambda z: exp(z - list_max(logits))) AS ex FROM ok)
SELECT row_id,
       CASE WHEN usable THEN list_transform(ex, lambda v: v / list_sum(ex)) END AS probs,
       CASE WHEN usable THEN CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) END
         AS predicted
FROM e"""

CROSS_ENTROPY_SQL = VALID_ROWS_SQL + """,
p AS (SELECT fold, one_hot,
             list_transform(logits, lambda z: exp(z - list_max(logits))) AS ex FROM v),
l AS (SELECT fold, -list_sum(list_transform(list_zip(one_hot, ex),
                   lambda t: t[1] * ln(t[2] / list_sum(ex) + 1e-12))) AS loss FROM p)
SELECT fold, avg(loss) AS cross_entropy, count(*) AS n_rows FROM l GROUP BY ROLLUP (fold)"""

ACCURACY_SQL = VALID_ROWS_SQL + """
SELECT fold,
       avg(CASE WHEN list_position(logits, list_max(logits))
                     = list_position(one_hot, list_max(one_hot)) THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(*) AS n_rows
FROM v GROUP BY ROLLUP (fold)"""
