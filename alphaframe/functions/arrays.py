"""Array expressions for class scores: softmax and first-maximum index, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_no_null(arr: Column) -> Column:
    return F.forall(arr, lambda x: x.isNotNull())


def softmax(arr: Column) -> Column:
    """exp(z - max z) / sum exp(z - max z), element-wise, in the input order."""
    m = F.array_max(arr)
    exps = F.transform(arr, lambda z: F.exp(z - m))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, e: acc + e)
    return F.transform(exps, lambda e: e / total)


def first_argmax(arr: Column) -> Column:
    """0-based index of the first largest element (ties go to the lower index)."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def valid_logits(arr: Column) -> Column:
    """Usable class scores: present, at least two entries, no NULL entry."""
    return arr.isNotNull() & (F.size(arr) >= 2) & has_no_null(arr)
