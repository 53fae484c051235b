"""Declared schemas of the raw inputs. Reads never infer types from the files."""

from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

PORT_RETURNS = StructType([
    StructField("rec_id", LongType()),
    StructField("universe", StringType()),
    StructField("trade_date", DateType()),
    StructField("portfolio", StringType()),
    StructField("ret", DoubleType()),
    StructField("source", StringType()),
    StructField("loaded_at", TimestampType()),
    StructField("note", StringType()),
])

FACTOR_COLUMNS = ["mkt_rf", "smb", "hml", "rmw", "cma", "umd"]

FACTOR_DAILY = StructType(
    [StructField("trade_date", DateType())]
    + [StructField(c, DoubleType()) for c in FACTOR_COLUMNS + ["rf"]]
    + [StructField("published_at", TimestampType())]
)

PRED_STORE = StructType([
    StructField("run_tag", StringType()),
    StructField("trade_date", DateType()),
    StructField("universe", StringType()),
    StructField("portfolio", StringType()),
    StructField("fold", IntegerType()),
    StructField("pred_ridge", DoubleType()),
    StructField("pred_rf", DoubleType()),
    StructField("pred_nn", DoubleType()),
    StructField("pred_xgb", DoubleType()),
])

CLASS_LOGITS = StructType([
    StructField("row_id", LongType()),
    StructField("fold", IntegerType()),
    StructField("logits", ArrayType(DoubleType())),
    StructField("one_hot", ArrayType(DoubleType())),
])

SCHEMAS = {
    "port_returns": PORT_RETURNS,
    "factor_daily": FACTOR_DAILY,
    "pred_store": PRED_STORE,
    "class_logits": CLASS_LOGITS,
}

ASSET_KEY = ["universe", "portfolio"]
PANEL_KEY = ["universe", "trade_date", "portfolio"]
