"""Approximate summaries of the price topic, computed with mergeable sketches.

Each sketch aggregates partially per task and merges after the shuffle, so memory per
group stays bounded however many ticks a hot symbol or partition holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import sketches
from tickwise.operators.quality import delay_seconds
from tickwise.operators.windows import DEFAULT_SIZE, DEFAULT_SLIDE, utc_date, window_column
from tickwise.plans.windows import topic_ticks

# Rank accuracy of the quantile sketches: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_close_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of close per symbol and UTC day."""
    ticks = topic_ticks(spark, folder)
    quantiles = ticks.groupBy("symbol", utc_date("ts").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("close", [0.5, 0.95], QUANTILE_ACCURACY).alias("_q"),
    )
    return quantiles.select(
        "symbol", "trade_date", "n", F.col("_q")[0].alias("p50_close"), F.col("_q")[1].alias("p95_close")
    )


def approx_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile of arrival delay per topic partition."""
    ticks = topic_ticks(spark, folder, keep=("timestamp",))
    quantiles = ticks.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(delay_seconds(ticks), [0.5, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return quantiles.select(
        "topic", "partition", "n", F.col("_q")[0].alias("p50_delay_s"), F.col("_q")[1].alias("p99_delay_s")
    )


def approx_distinct_symbols_per_window(
    spark: SparkSession, folder: str, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE
) -> DataFrame:
    """Per sliding window: exact tick count and estimated distinct non-null symbols."""
    ticks = topic_ticks(spark, folder)
    counted = ticks.groupBy(window_column("ts", size, slide).alias("window")).agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct("symbol", DISTINCT_RSD).cast("double").alias("approx_symbols"),
    )
    return counted.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n", "approx_symbols"
    )


def approx_heavy_hitter_symbols(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Symbols holding at least ``min_share`` of all ticks (null symbol counted as one)."""
    hitters = sketches.heavy_hitters(topic_ticks(spark, folder), "symbol", min_share)
    return hitters.select("symbol", F.col("share").alias("est_share"))
