"""Reading the raw tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; a table with a declared schema is held against it."""
    table = spark.read.parquet(table_path(root, name))
    return conform(table, name) if name in SCHEMAS else table


def conform(table: DataFrame, name: str, only: list[str] | None = None) -> DataFrame:
    """The table's declared columns in their declared types.

    Compares the table's own schema with the declared one (or the columns in ``only``) and raises while the
    plan is built, naming every column that is absent. Stores may hold the scores of any set of models.
    """
    own = {field.name: field.dataType for field in table.schema}
    declared = [field for field in SCHEMAS[name] if only is None or field.name in only]
    absent = [f"{field.name} {field.dataType.simpleString()}" for field in declared
              if field.name not in own and not field.name.startswith("pred_")]
    if absent:
        raise KeyError(f"{name} lacks {', '.join(absent)}; it has {', '.join(own)}")
    types = {field.name: field.dataType for field in declared}
    return table.select(*[F.col(c) if own[c] == types.get(c, own[c]) else F.col(c).cast(types[c]).alias(c)
                          for c in own if c in types or c.startswith("pred_") or only is not None])
