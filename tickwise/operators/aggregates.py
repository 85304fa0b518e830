"""Per-symbol window aggregates over flat ticks.

Every aggregate here is mergeable (sums, counts, extremes), so Spark aggregates partially on
the map side and shuffles one partial row per window and symbol: a hot symbol costs no more
shuffle than a quiet one. Prices are summed as exact decimals and divided once, as doubles,
at the end; an average is therefore the exact mean of the given decimal values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.exact import exact_difference, exact_mean, exact_sum, exact_total
from tickwise.operators.windows import (
    DEFAULT_SIZE,
    DEFAULT_SLIDE,
    floor_time,
    interval_seconds,
    window_column,
)


def window_aggregate(
    ticks: DataFrame,
    measures: dict[str, Column],
    size: str = DEFAULT_SIZE,
    slide: str = DEFAULT_SLIDE,
    time_col: str = "ts",
) -> DataFrame:
    """Aggregate ``measures`` per window and symbol, plus the tick count ``n``.

    The null symbol is a group of its own.
    """
    grouped = ticks.groupBy(window_column(time_col, size, slide).alias("window"), "symbol").agg(
        F.count(F.lit(1)).alias("n"), *[expr.alias(name) for name, expr in measures.items()]
    )
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "symbol",
        *measures.keys(),
        "n",
    )


def close_sums(ticks: DataFrame, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE, time_col="ts") -> DataFrame:
    """Exact close sum and tick count per window and symbol."""
    return window_aggregate(ticks, {"sum_close": exact_sum("close")}, size, slide, time_col)


def open_close_sums(ticks: DataFrame, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE, time_col="ts") -> DataFrame:
    """Exact open and close sums and tick count per window and symbol."""
    measures = {"sum_open": exact_sum("open"), "sum_close": exact_sum("close")}
    return window_aggregate(ticks, measures, size, slide, time_col)


def moving_average(ticks: DataFrame, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE, time_col="ts") -> DataFrame:
    """Simple moving average of close per window and symbol; every tick weighs the same."""
    sums = close_sums(ticks, size, slide, time_col)
    return sums.select(
        "window_start", "window_end", "symbol", exact_mean(F.col("sum_close"), F.col("n")).alias("avg_close"), "n"
    )


def average_profit(ticks: DataFrame, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE, time_col="ts") -> DataFrame:
    """Mean close minus mean open per window and symbol: a signed price difference."""
    sums = open_close_sums(ticks, size, slide, time_col)
    return sums.select(
        "window_start",
        "window_end",
        "symbol",
        exact_mean(exact_difference(F.col("sum_close"), F.col("sum_open")), F.col("n")).alias("avg_profit"),
        "n",
    )


def window_reduce(ticks: DataFrame, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE, time_col="ts") -> DataFrame:
    """A bar per window and symbol: total volume, highest high and lowest low."""
    measures = {
        "total_volume": F.sum("volume"),
        "max_high": F.max("high"),
        "min_low": F.min("low"),
    }
    return window_aggregate(ticks, measures, size, slide, time_col)


def vwap(ticks: DataFrame, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE, time_col="ts") -> DataFrame:
    """Volume-weighted average close per window and symbol; null when the volume sums to 0."""
    measures = {"total_volume": F.sum("volume"), "_turnover": F.sum(F.col("close") * F.col("volume"))}
    sums = window_aggregate(ticks, measures, size, slide, time_col)
    return sums.select(
        "window_start",
        "window_end",
        "symbol",
        "n",
        "total_volume",
        F.when(F.col("total_volume") != 0, F.col("_turnover") / F.col("total_volume")).alias("vwap"),
    )


def minute_batches(ticks: DataFrame, time_col: str = "ts") -> DataFrame:
    """Ticks per one-minute batch and symbol."""
    return window_aggregate(ticks, {}, "1 minute", "1 minute", time_col)


def pane_sums(ticks: DataFrame, pane: str = DEFAULT_SLIDE, time_col: str = "ts") -> DataFrame:
    """Exact close and open sums and counts per tumbling pane and symbol.

    Panes are the building blocks of every window whose size and slide are multiples of the
    pane: summing panes gives the window sums without touching ticks again.
    """
    seconds = interval_seconds(pane)
    return ticks.groupBy(floor_time(F.col(time_col), seconds).alias("pane_start"), "symbol").agg(
        exact_sum("close").alias("sum_close"),
        exact_sum("open").alias("sum_open"),
        F.count(F.lit(1)).alias("n"),
    )


def windows_from_panes(
    panes: DataFrame,
    sizes_minutes: list[int],
    slide: str = DEFAULT_SLIDE,
    totals: tuple[str, ...] = ("sum_close", "sum_open"),
) -> DataFrame:
    """Window sums for several window sizes from one pane table.

    Panes are brought together by symbol, and each window start that some pane gives rise to is
    laid out once. A window's sum is the running sum up to its end less the one up to its start,
    exact for decimals, so the work does not grow with the panes in a window. ``totals`` names
    the sums wanted. Output: ``window_minutes``, ``window_start``, ``window_end``, ``symbol``,
    the totals and ``n``.
    """
    slide_s = interval_seconds(slide)
    if any(minutes * 60 % slide_s for minutes in sizes_minutes):
        raise ValueError("window size must be a multiple of the slide (the pane width)")

    partitions = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pane = F.unix_seconds("pane_start")
    placed = panes.repartition(partitions, "symbol").select(
        "symbol", pane.alias("pane"), F.lag(pane).over(Window.partitionBy("symbol").orderBy("pane_start")).alias("last"), *totals, "n"
    )
    # The starts after the last pane whose longest window reaches this one; a repeated pane adds no start.
    first = F.greatest(F.col("pane") - max(sizes_minutes) * 60 + slide_s, F.col("last") + slide_s)
    starts = F.sequence(F.least(first, F.col("pane")), F.col("pane"), F.lit(slide_s))
    laid = placed.withColumn("start", F.explode(starts))
    own = lambda name: F.when(F.col("start") == F.col("pane"), F.col(name)).alias(name)
    repeated = F.coalesce(F.col("last") == F.col("pane"), F.lit(False)).alias("repeated")
    laid = laid.select("symbol", "start", repeated, *map(own, (*totals, "n")))

    def running(seconds: int) -> Column:
        """Sums over the panes that begin before ``start + seconds``."""
        frame = Window.partitionBy("symbol").orderBy("start").rangeBetween(Window.unboundedPreceding, seconds - 1)
        sums = [exact_total(name, frame).alias(name) for name in totals]
        return F.struct(*sums, F.coalesce(F.sum("n").over(frame), F.lit(0)).alias("n"))

    summed = laid.select("symbol", "start", "repeated", running(0).alias("before"), *[running(m * 60).alias(f"to_{m}") for m in sizes_minutes])

    def window_of(minutes: int) -> Column:
        to, before = F.col(f"to_{minutes}"), F.col("before")
        sums = [F.when(before["n"] == 0, to[name]).otherwise(exact_difference(to[name], before[name])).alias(name) for name in totals]
        return F.struct(F.lit(minutes).alias("window_minutes"), *sums, (to["n"] - before["n"]).alias("n"))

    windows = summed.filter(~F.col("repeated")).select("symbol", "start", F.inline(F.array(*map(window_of, sizes_minutes))))
    return windows.filter(F.col("n") > 0).select(
        "window_minutes",
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + F.col("window_minutes") * 60).alias("window_end"),
        "symbol",
        *totals,
        "n",
    )
