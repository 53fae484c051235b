"""Connected components of an edge table, by alternating star contractions.

Every round points each node's neighbours at the smallest node known nearby, so chains shorten by
about half. Edges stay in tables from round to round; nothing is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``edges (a, b)``; component is the smallest node reached.

    Null ends and loops link nothing; repeated edges count once.
    """
    edge = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
                        (F.col("a").isNotNull() & F.col("b").isNotNull()).alias("known"))
    now, state = materialize(edge.where("known and a > b").select("a", "b").distinct()), None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        far = (both.join(least, "a").where("b > a")
               .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = far.groupBy("a").agg(F.min("b").alias("least"))
        near = far.join(least, "a")
        now = materialize(near.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                          .union(least).distinct())
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
