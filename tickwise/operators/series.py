"""Order-dependent per-symbol series: exponential moving average and drawdown.

A running computation over a symbol's ticks in time order looks like one window function
per symbol, but a hot symbol would then run in one task. Both operators here cut each
symbol's days into as many equal slices as its ticks need, compute each slice on its own, and
stitch slices with a scan over one summary row per slice. The stitching is exact: the EMA
is a linear recurrence, and a running maximum is associative.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.windows import utc_date
from tickwise.sources.store import written

# Order of ticks within a symbol: time, then message position.
TICK_ORDER = ("ts", "partition", "offset")


# Ticks per block of the EMA's running sums: (1-a)^-4096 stays far inside double range for
# spans up to 20 (about 1e178), and larger spans decay slower still.
EMA_BLOCK = 4096


# Ticks of a symbol's day that are put in order together, about.
SLICE_TICKS = 4096

_DAY_MICROS = 86_400_000_000


def sliced(ticks: DataFrame, columns: tuple[str, ...], slice_ticks: int = SLICE_TICKS) -> DataFrame:
    """``columns`` of the ticks with ``_day`` and ``_slice``, written once.

    A symbol's day is cut into 1, 2, 4, ... slices of equal time, so many that they hold
    ``slice_ticks`` ticks on average at most: a quiet day stays whole and a busy one is spread.
    """
    dated = written(ticks.select(*columns, utc_date("ts").alias("_day")), "sliced-ticks").alias("t")
    parts = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.count(F.lit(1)) / slice_ticks, F.lit(1.0)))))
    days = dated.groupBy("symbol", "_day").agg(parts.cast("long").alias("_parts")).alias("d")
    joined = dated.join(days, (F.col("t._day") == F.col("d._day")) & F.col("t.symbol").eqNullSafe(F.col("d.symbol")))
    in_day = F.pmod(F.unix_micros("t.ts"), F.lit(_DAY_MICROS))
    return joined.select("t.*", F.floor(in_day / (F.lit(_DAY_MICROS) / F.col("d._parts"))).alias("_slice"))


def _with_before(rows: DataFrame, keys: list[str], order: list[str], decay: float) -> DataFrame:
    """Compose the steps ``ema -> _add + decay ** _len * ema`` of each key's rows in time order.

    Adds ``_add_before`` and ``_len_before``, the same form for everything before a row, and
    ``_start``, the key's first close. Rows are sorted by Spark and scanned once, so a task keeps
    one running value, however many rows a key has.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, add, length, start = None, 0.0, 0, 0.0
        for batch in batches:
            adds, lengths, starts = [], [], []
            for key, own_add, own_length, close in zip(
                zip(*(batch[k] for k in keys)), batch["_add"].tolist(), batch["_len"].tolist(), batch["_first_close"].tolist()
            ):
                if key != now:
                    now, add, length, start = key, 0.0, 0, close
                adds.append(add)
                lengths.append(length)
                starts.append(start)
                add = own_add + decay**own_length * add
                length += own_length
            yield batch.assign(_add_before=adds, _len_before=lengths, _start=starts)

    fields = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    in_order = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return in_order.mapInPandas(scan, f"{fields}, _add_before double, _len_before long, _start double")


def exponential_moving_average(
    ticks: DataFrame, span: int = 20, slice_ticks: int = SLICE_TICKS, block_size: int = EMA_BLOCK
) -> DataFrame:
    """Per tick, the EMA of its symbol's close in time order: ema = a*close + (1-a)*previous.

    ``a = 2 / (span + 1)``; the first tick's EMA is its close. Ticks are cut into blocks of
    at most ``block_size`` (at most ``EMA_BLOCK``) within a slice. Inside a block the EMA started from zero is
    ``a (1-a)^p * sum_{j<=p} close_j (1-a)^-j``, a running sum in the JVM. The true EMA
    adds ``(1-a)^p`` times the EMA before the block. That comes from one summary row per block,
    composed within each day first and then over the days, so no task holds more than a
    symbol's blocks of one day. Block-local values and summaries are written once, under the
    shared checkpoint folder, when the function is called.
    """
    if not 0 < block_size <= EMA_BLOCK:
        raise ValueError(f"block_size must be between 1 and {EMA_BLOCK}")
    a = 2.0 / (span + 1)
    decay = 1.0 - a
    cut = sliced(ticks, ("topic", "partition", "offset", "symbol", "ts", "close"), slice_ticks)
    in_slice = Window.partitionBy("symbol", "_day", "_slice").orderBy(*TICK_ORDER)
    ranked = cut.withColumn("_rn", F.row_number().over(in_slice) - 1).withColumns(
        {"_block": F.floor(F.col("_rn") / block_size), "_p": F.col("_rn") % block_size + 1}
    )
    in_block = (
        Window.partitionBy("symbol", "_day", "_slice", "_block")
        .orderBy("_p")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scaled = F.sum(F.col("close") * F.pow(F.lit(decay), -F.col("_p"))).over(in_block)
    local = ranked.withColumn("_local", F.lit(a) * F.pow(F.lit(decay), F.col("_p")) * scaled)
    local = written(local, "ema-blocks")
    blocks = local.groupBy("symbol", "_day", "_slice", "_block").agg(
        F.max_by("_local", "_p").alias("_add"),
        F.count(F.lit(1)).alias("_len"),
        F.min_by("close", "_p").alias("_first_close"),
    )
    in_day = written(_with_before(blocks, ["symbol", "_day"], ["_slice", "_block"], decay), "ema-days")
    position = F.struct("_slice", "_block")
    days = in_day.groupBy("symbol", "_day").agg(
        F.max_by(F.col("_add") + F.pow(F.lit(decay), "_len") * F.col("_add_before"), position).alias("_add"),
        F.sum("_len").alias("_len"),
        F.first("_start").alias("_first_close"),
    )
    over_days = _with_before(days, ["symbol"], ["_day"], decay)
    power = lambda exponent: F.pow(F.lit(decay), exponent)
    day_before = F.col("d._add_before") + power(F.col("d._len_before")) * F.col("d._start")
    before = (
        in_day.alias("b")
        .join(over_days.alias("d"), (F.col("b._day") == F.col("d._day")) & F.col("b.symbol").eqNullSafe(F.col("d.symbol")))
        .select("b.symbol", "b._day", "b._slice", "b._block", (F.col("b._add_before") + power(F.col("b._len_before")) * day_before).alias("_before"))
    )
    joined = local.alias("t").join(
        before.alias("b"),
        (F.col("t._day") == F.col("b._day"))
        & (F.col("t._slice") == F.col("b._slice"))
        & (F.col("t._block") == F.col("b._block"))
        & F.col("t.symbol").eqNullSafe(F.col("b.symbol")),
    )
    ema = F.col("t._local") + power(F.col("t._p")) * F.col("b._before")
    return joined.select("t.topic", "t.partition", "t.offset", "t.symbol", "t.ts", ema.alias("ema"))


def max_drawdown(ticks: DataFrame, slice_ticks: int = SLICE_TICKS) -> DataFrame:
    """Per symbol and UTC day, the largest fall of close from its running peak.

    drawdown = (peak - close) / peak while the peak is positive, else 0; the peak includes
    the tick itself. The running peak is the larger of the slice's running maximum and
    the maximum of all earlier slices of that day.
    """
    cut = sliced(ticks, ("symbol", "ts", "partition", "offset", "close"), slice_ticks)
    highest = cut.groupBy("symbol", "_day", "_slice").agg(F.max("close").alias("_highest"))
    earlier = Window.partitionBy("symbol", "_day").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    prefix = highest.withColumn("_before", F.max("_highest").over(earlier)).drop("_highest")
    within = (
        Window.partitionBy("symbol", "_day", "_slice")
        .orderBy(*TICK_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = cut.withColumn("_running", F.max("close").over(within)).alias("r")
    joined = running.join(
        prefix.alias("p"),
        (F.col("r._slice") == F.col("p._slice"))
        & (F.col("r._day") == F.col("p._day"))
        & F.col("r.symbol").eqNullSafe(F.col("p.symbol")),
    )
    peak = F.greatest(F.col("r._running"), F.col("p._before"))
    drawdown = F.when(peak > 0, (peak - F.col("r.close")) / peak).otherwise(F.lit(0.0))
    return joined.groupBy(F.col("r.symbol").alias("symbol"), F.col("r._day").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("n"), F.max(drawdown).alias("max_drawdown")
    )
