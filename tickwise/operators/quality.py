"""Data-quality checks over messages and decoded ticks.

Checks that need an order (offset gaps, the arrival-order running maximum of the late-tick
audit) split the order into blocks first: a topic partition or the whole arrival sequence
can hold a third of all rows, and a window function over it would run in one task. Each
block is scanned on its own and blocks are stitched by a small scan over block summaries.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.windows import add_seconds, floor_time, window_column
from tickwise.sources.store import written


def sanity_rules() -> list[tuple[str, Column]]:
    """Bar rules of the sanity check: name and the condition that breaks it."""
    open_, high, low, close, volume = (F.col(c) for c in ("open", "high", "low", "close", "volume"))
    return [
        ("high_below_low", high < low),
        ("open_out_of_range", (open_ < low) | (open_ > high)),
        ("close_out_of_range", (close < low) | (close > high)),
        ("non_positive_price", (open_ <= 0) | (high <= 0) | (low <= 0) | (close <= 0)),
        ("negative_volume", volume < 0),
    ]


def broken_rules(ticks: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row per tick and sanity rule it breaks: ``key`` columns, symbol, ts, rule."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in sanity_rules()])
    return ticks.select(*key, "symbol", "ts", F.explode(F.array_compact(names)).alias("rule"))


def offset_gaps(messages: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Runs of offsets missing between each topic partition's first and last stored offset.

    Offsets are cut into blocks of ``block_size``; gaps inside a block come from a window
    over that block, gaps between blocks from a window over per-block extremes.
    """
    offsets = messages.select("topic", "partition", "offset").withColumn(
        "_block", F.floor(F.col("offset") / block_size)
    )
    inside = offsets.withColumn(
        "_prev", F.lag("offset").over(Window.partitionBy("topic", "partition", "_block").orderBy("offset"))
    ).filter(F.col("offset") - F.col("_prev") > 1)
    inside = inside.select("topic", "partition", (F.col("_prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))
    blocks = offsets.groupBy("topic", "partition", "_block").agg(
        F.min("offset").alias("_first"), F.max("offset").alias("_last")
    )
    between = blocks.withColumn(
        "_prev_last", F.lag("_last").over(Window.partitionBy("topic", "partition").orderBy("_block"))
    ).filter(F.col("_first") - F.col("_prev_last") > 1)
    between = between.select(
        "topic", "partition", (F.col("_prev_last") + 1).alias("gap_start"), (F.col("_first") - 1).alias("gap_end")
    )
    gaps = inside.unionByName(between)
    return gaps.select(
        "topic", "partition", "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("missing")
    )


def partition_skew(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, distinct keys, most frequent key and its share."""
    per_key = messages.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("_n"))
    top_order = F.struct((-F.col("_n")).alias("neg"), F.col("key"))
    keyed = F.col("key").isNotNull()
    summary = per_key.groupBy("topic", "partition").agg(
        F.sum("_n").alias("messages"),
        F.count("key").alias("keys"),
        F.min_by(F.when(keyed, F.struct("key", "_n")), F.when(keyed, top_order)).alias("_top"),
    )
    return summary.select(
        "topic",
        "partition",
        "messages",
        "keys",
        F.col("_top.key").alias("top_key"),
        (F.col("_top._n") / F.col("messages")).alias("top_key_share"),
    )


@F.pandas_udf(T.StringType())
def nfkc_upper_trimmed(symbols: pd.Series) -> pd.Series:
    """Unicode compatibility form (NFKC), surrounding white space removed, upper case.

    Upper-casing can leave a form that composes further, so the form is taken again after it.
    """
    form = lambda s: unicodedata.normalize("NFKC", s)
    return symbols.map(lambda s: None if s is None else form(form(s).strip().upper()).strip())


def symbol_variants(ticks: DataFrame) -> DataFrame:
    """Raw symbols whose normalized form is sent in two or more textual forms.

    Symbols are counted first, so normalization runs once per distinct symbol.
    """
    counts = ticks.filter(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    normalized = counts.withColumn("normalized", nfkc_upper_trimmed("symbol"))
    forms = normalized.withColumn("_forms", F.count(F.lit(1)).over(Window.partitionBy("normalized")))
    return forms.filter(F.col("_forms") >= 2).select("normalized", "symbol", "n")


def late_ticks(
    ticks: DataFrame,
    size: str = "10 minutes",
    slide: str = "5 minutes",
    watermark_delay_s: int = 60,
    bucket_s: int = 1,
) -> DataFrame:
    """Tick windows a watermark of ``watermark_delay_s`` closes before the tick arrives.

    Messages are ordered by arrival (``timestamp``, then partition, offset, topic). For each
    tick, H is the greatest payload time among ticks of strictly earlier messages; every
    window holding the tick that ends at or before H minus the delay was missed. The running
    maximum is computed per arrival bucket of ``bucket_s`` seconds and stitched across
    buckets, so no single task scans the whole sequence: a task holds one bucket's arrivals,
    and the stitching scans hold one row per bucket of an hour, then one row per hour.
    """
    order_cols = ["timestamp", "partition", "offset", "topic"]
    # Read twice below: the ticks are decoded once.
    staged = written(ticks.withColumn("_bucket", floor_time(F.col("timestamp"), bucket_s)), "late-ticks")
    earlier_buckets = _max_before(staged.groupBy("_bucket").agg(F.max("ts").alias("_bucket_max")))
    within = Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    running = staged.withColumn("_within", F.max("ts").over(within)).join(earlier_buckets, "_bucket")
    high = F.greatest(F.col("_within"), F.col("_before"))
    closed_before = add_seconds(high, -watermark_delay_s)
    windows = running.withColumn("_h", closed_before).filter(F.col("_h").isNotNull()).withColumn(
        "window", window_column("ts", size, slide)
    )
    missed = windows.filter(F.col("window.end") <= F.col("_h"))
    return missed.select(
        "topic",
        "partition",
        "offset",
        "symbol",
        "ts",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        ((F.unix_micros("_h") - F.unix_micros("window.end")) / 1e6).alias("lateness_seconds"),
    )


def _max_before(buckets: DataFrame, group_s: int = 3600) -> DataFrame:
    """Per bucket, the greatest ``_bucket_max`` of all earlier buckets, as ``_before``.

    A two-level scan: within each hour of buckets, then across hours, so the only window
    without a partition key runs over one row per hour.
    """
    earlier = Window.unboundedPreceding
    hours = buckets.withColumn("_group", floor_time(F.col("_bucket"), group_s))
    in_group = hours.withColumn(
        "_before_in_group",
        F.max("_bucket_max").over(Window.partitionBy("_group").orderBy("_bucket").rowsBetween(earlier, -1)),
    )
    groups = hours.groupBy("_group").agg(F.max("_bucket_max").alias("_group_max"))
    before_groups = groups.withColumn(
        "_before_group", F.max("_group_max").over(Window.orderBy("_group").rowsBetween(earlier, -1))
    ).select("_group", "_before_group")
    joined = in_group.join(before_groups, "_group")
    return joined.select("_bucket", F.greatest("_before_in_group", "_before_group").alias("_before"))


def delay_seconds(ticks: DataFrame) -> Column:
    """Arrival time minus payload time, in seconds."""
    return (F.unix_micros("timestamp") - F.unix_micros("ts")) / 1e6
