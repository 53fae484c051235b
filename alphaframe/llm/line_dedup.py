"""Line-level deduplication: lines that many documents share stay in one of them only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import once

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A to Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE))
    ascii_only = F.length(bare) == F.octet_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Removes from ``text`` each line that at least ``min_docs`` documents hold, but for the largest doc_id.

    Lines are compared by ``line_key``; keys under ``min_chars`` characters always stay. The other
    lines keep their order. Adds ``n_lines`` (before) and ``n_dropped``, replacing columns of those
    names. A null or empty text is one empty line. Rows that repeat a doc_id count as one document, and
    rows without a doc_id stay as they are.
    """
    lines = docs.select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text"),
                        F.posexplode(F.split("text", "\n")).alias("_at", "_line"))
    key = line_key(F.col("_line"))
    lines = (lines.select("_doc", "_text", "_at", key.alias("_key"))
             .where((F.length("_key") >= min_chars) & F.col("_doc").isNotNull())
             .select("_doc", "_text", "_at", F.xxhash64("_key").alias("_h1"),
                     F.xxhash64(F.lit(1), "_key").alias("_h2")))
    shared = (lines.select("_h1", "_h2", "_doc").distinct().groupBy("_h1", "_h2")
              .agg(F.count("*").alias("_docs"), F.max("_doc").alias("_last"))
              .where(F.col("_docs") >= min_docs).drop("_docs"))
    dropped = (lines.join(shared, ["_h1", "_h2"]).where("_doc < _last")
               .groupBy("_doc", "_text").agg(F.collect_set("_at").alias("_dropped")))
    found = docs.withColumns({"_doc": F.col("doc_id"), "_text": F.xxhash64("text")}).join(
        dropped, ["_doc", "_text"], "left")
    parts = F.split("text", "\n")
    text = once(parts, lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_dropped")),
        lambda at: F.get(lines, at)), "\n"))
    return found.withColumns({
        "n_lines": F.when(F.col("text").isNull(), 1).otherwise(F.size(parts)).cast("long"),
        "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
        "text": F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(text),
    }).drop("_doc", "_text", "_dropped")
