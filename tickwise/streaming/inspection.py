"""What a stopped job still holds, read from its checkpoint without starting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.exact import FINE_DECIMAL, WIDE_DECIMAL, as_double


def unfinished_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that a moving-average job has begun but not published: ``sum_close`` and ``n`` so far.

    The checkpoint is only read; the job can be resumed afterwards.
    """
    # State holds the buffers of the job's aggregates in order: each sum with a flag, then the count.
    buffers = f"struct<whole:{WIDE_DECIMAL},no_whole:boolean,fine:{FINE_DECIMAL},no_fine:boolean,n:bigint>"
    held = spark.read.format("statestore").load(checkpoint).select("key.*", F.col("value").cast(buffers).alias("so_far"))
    return held.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "symbol",
        as_double(F.col("so_far")).alias("sum_close"),
        F.col("so_far.n").alias("n"),
    )
