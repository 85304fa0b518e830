"""Frequent items in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items a sketch tracks; an estimate is off by at most 3.5 / TRACKED of all rows.
TRACKED = 10_000


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Items holding about ``min_share`` of all rows or more: ``column, share`` (estimated).

    Every item with that share is reported, and none with less than four fifths of it. Null
    counts as an item. Sketches are built per task and merged.
    """
    if not 35 / TRACKED < min_share <= 1:
        raise ValueError(f"min_share must be over {35 / TRACKED} and at most 1")
    reported = 0.9 * min_share
    most = int(1 / (reported - 3.5 / TRACKED)) + 1
    summary = df.agg(F.expr(f"approx_top_k(`{column}`, {most}, {TRACKED})").alias("top"), F.count(F.lit(1)).alias("n"))
    shares = summary.select(F.inline("top"), "n").select(F.col("item").alias(column), (F.col("count") / F.col("n")).alias("share"))
    return shares.filter(F.col("share") >= reported)
