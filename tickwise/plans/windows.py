"""Batch window jobs over the decoded price topic.

Every job reads the topic table in ``folder``, decodes it (``topic_ticks``) and computes
per-symbol window analytics. Windows default to 10 minutes sliding by 5, on payload time;
the ``arrival_*`` jobs window on broker arrival time, the time a message was fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.exact import exact_difference, exact_mean, exact_sum, exact_total
from tickwise.operators import aggregates, ranking
from tickwise.operators.decoding import decode_ticks
from tickwise.operators.windows import (
    DEFAULT_SIZE,
    DEFAULT_SLIDE,
    add_seconds,
    floor_time,
    interval_seconds,
    utc_date,
    utc_hour,
    window_starts_of_pane,
    with_windows,
)
from tickwise.plans.reference_sql import sliding_windows, with_ticks
from tickwise.session import run_folder
from tickwise.sources import store
from tickwise.sources.tables import read_instruments, read_messages


def topic_ticks(spark: SparkSession, folder: str, payload_time: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted ticks of the stored topic with their message position.

    With ``payload_time=False``, messages with a bad payload time are kept too and ``ts``
    is the broker arrival time. ``keep`` carries further message columns along.
    """
    return decode_ticks(read_messages(spark, folder), payload_time=payload_time, keep=keep)


def moving_average(spark: SparkSession, folder: str, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE) -> DataFrame:
    """Per symbol and window, the simple moving average of close and the tick count."""
    return aggregates.moving_average(topic_ticks(spark, folder), size, slide)


def average_profit(spark: SparkSession, folder: str, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE) -> DataFrame:
    """Per symbol and window, mean close minus mean open and the tick count."""
    return aggregates.average_profit(topic_ticks(spark, folder), size, slide)


def max_profit_symbol(spark: SparkSession, folder: str, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE) -> DataFrame:
    """Per window, the symbol with the greatest average profit."""
    return ranking.max_profit_symbol(average_profit(spark, folder, size, slide))


def wide_window_max_profit(spark: SparkSession, folder: str) -> DataFrame:
    """The max-profit symbol over 10-hour windows sliding by 5 hours."""
    return max_profit_symbol(spark, folder, "10 hours", "5 hours")


def window_reduce(spark: SparkSession, folder: str, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE) -> DataFrame:
    """Per symbol and window: total volume, highest high, lowest low and tick count."""
    return aggregates.window_reduce(topic_ticks(spark, folder), size, slide)


def vwap_per_window(spark: SparkSession, folder: str, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE) -> DataFrame:
    """Per symbol and window: tick count, total volume and volume-weighted average close."""
    return aggregates.vwap(topic_ticks(spark, folder), size, slide)


def top_k_profit_symbols(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` most profitable symbols of each window, by position."""
    return ranking.top_k_symbols(average_profit(spark, folder), k)


def profit_rank_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Every symbol of each window ranked by average profit (ties share a rank)."""
    return ranking.profit_rank(average_profit(spark, folder))


def max_profit_win_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, how many windows it won, its best winning profit and first win."""
    return ranking.win_counts(max_profit_symbol(spark, folder))


def window_assignment(spark: SparkSession, folder: str, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE) -> DataFrame:
    """Every tick once per window holding its time."""
    windowed = with_windows(topic_ticks(spark, folder), "ts", size, slide)
    return windowed.select("topic", "partition", "offset", "window_start", "window_end", "symbol", "ts")


def minute_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks per one-minute arrival batch and symbol; payload time plays no part."""
    return aggregates.minute_batches(topic_ticks(spark, folder, payload_time=False))


def arrival_time_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """The moving average with windows on broker arrival time."""
    return aggregates.moving_average(topic_ticks(spark, folder, payload_time=False))


def arrival_time_max_profit(spark: SparkSession, folder: str) -> DataFrame:
    """The max-profit symbol per window with windows on broker arrival time."""
    profits = aggregates.average_profit(topic_ticks(spark, folder, payload_time=False))
    return ranking.max_profit_symbol(profits)


def moving_average_change(spark: SparkSession, folder: str, slide: str = DEFAULT_SLIDE) -> DataFrame:
    """Change of each symbol's moving average from the window one slide earlier.

    A symbol's rows are ordered by window start; the previous row counts only when it
    starts exactly one slide earlier. A symbol has one row per active window, a number
    bounded by the time span, not by its tick count.
    """
    averages = moving_average(spark, folder, slide=slide)
    order = Window.partitionBy("symbol").orderBy("window_start")
    previous = averages.select(
        "*",
        F.lag("window_start").over(order).alias("_prev_start"),
        F.lag("avg_close").over(order).alias("prev_avg_close"),
    )
    adjacent = previous.filter(F.col("_prev_start") == add_seconds(F.col("window_start"), -interval_seconds(slide)))
    change = F.col("avg_close") - F.col("prev_avg_close")
    return adjacent.select(
        "window_start",
        "window_end",
        "symbol",
        "avg_close",
        "prev_avg_close",
        change.alias("change"),
        F.when(F.col("prev_avg_close") != 0, change / F.col("prev_avg_close")).alias("pct_change"),
    )


def active_windows(ticks: DataFrame, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE) -> DataFrame:
    """Distinct (symbol, window_start) pairs holding a tick, from per-pane presence."""
    panes = ticks.select("symbol", floor_time(F.col("ts"), interval_seconds(slide)).alias("pane_start")).distinct()
    starts = window_starts_of_pane(F.col("pane_start"), interval_seconds(size), interval_seconds(slide))
    return panes.select("symbol", F.explode(starts).alias("window_start")).distinct()


def idle_window_gaps(spark: SparkSession, folder: str, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE) -> DataFrame:
    """Per symbol, each run of quiet windows between its first and last active window."""
    slide_s = interval_seconds(slide)
    active = active_windows(topic_ticks(spark, folder), size, slide)
    order = Window.partitionBy("symbol").orderBy("window_start")
    with_prev = active.withColumn("_prev", F.lag("window_start").over(order))
    gap = (F.unix_seconds("window_start") - F.unix_seconds("_prev")) / slide_s - 1
    runs = with_prev.filter(F.col("_prev").isNotNull() & (gap >= 1))
    return runs.select(
        "symbol",
        add_seconds(F.col("_prev"), slide_s).alias("first_idle_start"),
        add_seconds(F.col("window_start"), -slide_s).alias("last_idle_start"),
        gap.cast("long").alias("idle_windows"),
    )


def moving_average_with_idle(
    spark: SparkSession, folder: str, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE
) -> DataFrame:
    """The moving average with every symbol in every window after its first tick.

    A symbol's grid runs from the first window holding its earliest tick to the last
    window holding the latest tick of any symbol; quiet windows carry ``n = 0`` and a null
    average. The grid has symbols x windows rows: bound the input's time range.
    """
    return fill_idle_windows(moving_average(spark, folder, size, slide), size, slide)


def fill_idle_windows(averages: DataFrame, size: str, slide: str) -> DataFrame:
    """Add ``n = 0`` rows for the quiet windows of each symbol's window grid.

    The grid is derived from the aggregated rows alone: a symbol's first window is its
    earliest row, and the last window of all is the latest row of any symbol. The
    latest-row maximum runs over one row per symbol, which are dealt out again before the
    grid is made.
    """
    size_s, slide_s = interval_seconds(size), interval_seconds(slide)
    spans = averages.groupBy("symbol").agg(
        F.min("window_start").alias("_first"), F.max("window_start").alias("_last_of_symbol")
    )
    spans = spans.withColumn("_last", F.max("_last_of_symbol").over(Window.partitionBy()))
    grid = spans.repartition("symbol").select(
        "symbol",
        F.explode(F.sequence("_first", "_last", F.make_dt_interval(secs=F.lit(slide_s)))).alias("window_start"),
    ).alias("g")
    rows = averages.alias("a")
    joined = grid.join(
        rows,
        (F.col("g.window_start") == F.col("a.window_start")) & F.col("g.symbol").eqNullSafe(F.col("a.symbol")),
        "left",
    )
    return joined.select(
        F.col("g.window_start").alias("window_start"),
        add_seconds(F.col("g.window_start"), size_s).alias("window_end"),
        F.col("g.symbol").alias("symbol"),
        F.col("a.avg_close").alias("avg_close"),
        F.coalesce(F.col("a.n"), F.lit(0)).alias("n"),
    )


def multi_window_moving_average(
    spark: SparkSession, folder: str, panes_path: str | None = None, sizes: tuple[int, ...] = (10, 30, 60)
) -> DataFrame:
    """Moving averages for several window sizes sliding by 5 minutes, from 5-minute panes.

    The pane table (symbol, pane start, close sum, open sum, count) is written to
    ``panes_path``, by default a new folder in shared storage, and every size is derived from it.
    """
    panes = pane_table(spark, folder, panes_path)
    sums = aggregates.windows_from_panes(panes, list(sizes), totals=("sum_close",))
    return sums.select(
        F.col("window_minutes").cast("int"),
        "window_start",
        "window_end",
        "symbol",
        exact_mean(F.col("sum_close"), F.col("n")).alias("avg_close"),
        "n",
    )


def multi_window_average_profit(
    spark: SparkSession, folder: str, panes_path: str | None = None, sizes: tuple[int, ...] = (10, 30, 60)
) -> DataFrame:
    """Average profit for several window sizes sliding by 5 minutes, from 5-minute panes."""
    panes = pane_table(spark, folder, panes_path)
    sums = aggregates.windows_from_panes(panes, list(sizes))
    return sums.select(
        F.col("window_minutes").cast("int"),
        "window_start",
        "window_end",
        "symbol",
        exact_mean(exact_difference(F.col("sum_close"), F.col("sum_open")), F.col("n")).alias("avg_profit"),
        "n",
    )


def pane_table(spark: SparkSession, folder: str, panes_path: str | None = None) -> DataFrame:
    """5-minute pane sums of the topic, written to ``panes_path`` and read back.

    A pane table that already exists there is reused as it is.
    """
    panes_path = panes_path or run_folder(spark, "panes")
    if not store.path_exists(spark, panes_path):
        store.write_new(aggregates.pane_sums(topic_ticks(spark, folder)), panes_path)
    return spark.read.parquet(panes_path)


def symbol_activity_summary(spark: SparkSession, folder: str, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE) -> DataFrame:
    """One row per symbol: ticks, first and last time, mean close, volume, active windows."""
    ticks = topic_ticks(spark, folder)
    slide_s = interval_seconds(slide)
    panes = ticks.groupBy("symbol", floor_time(F.col("ts"), slide_s).alias("pane_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        exact_sum("close").alias("sum_close"),
        F.sum("volume").alias("total_volume"),
    )
    per_symbol = panes.groupBy("symbol").agg(
        F.sum("n").alias("n"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        exact_total("sum_close").alias("sum_close"),
        F.sum("total_volume").alias("total_volume"),
    )
    starts = window_starts_of_pane(F.col("pane_start"), interval_seconds(size), slide_s)
    windows = panes.select("symbol", F.explode(starts).alias("window_start")).groupBy("symbol").agg(
        F.count_distinct("window_start").alias("active_windows")
    )
    joined = per_symbol.join(windows, per_symbol.symbol.eqNullSafe(windows.symbol))
    return joined.select(
        per_symbol.symbol,
        "n",
        "first_ts",
        "last_ts",
        exact_mean(F.col("sum_close"), F.col("n")).alias("avg_close"),
        "total_volume",
        "active_windows",
    )


def hourly_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and UTC hour of day: ticks, total volume and days with a tick."""
    ticks = topic_ticks(spark, folder)
    per_day = ticks.groupBy("symbol", utc_hour("ts").alias("hour_of_day"), utc_date("ts").alias("_day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("volume").alias("total_volume")
    )
    return per_day.groupBy("symbol", "hour_of_day").agg(
        F.sum("n").alias("n"), F.sum("total_volume").alias("total_volume"), F.count(F.lit(1)).alias("days")
    ).select("symbol", F.col("hour_of_day").cast("int"), "n", "total_volume", "days")


def daily_ohlcv_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily open, high, low, close and volume per symbol and UTC date.

    Open is the first tick's open and close the last tick's close, by time and then by
    message position; all are mergeable aggregates, so a hot symbol-day is no hot task.
    """
    ticks = topic_ticks(spark, folder)
    order = F.struct("ts", "partition", "offset")
    bars = ticks.groupBy("symbol", utc_date("ts").alias("trade_date")).agg(
        F.min_by("open", order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n"),
    )
    return bars.select("symbol", "trade_date", "open", "high", "low", "close", "volume", "n")


def daily_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of close against seconds since midnight, per symbol and day.

    Spark's regression aggregates update co-moments incrementally, which stays accurate
    where textbook sums of squares would cancel.
    """
    ticks = topic_ticks(spark, folder)
    x = F.pmod(F.unix_micros("ts"), F.lit(86_400_000_000)) / 1e6
    fitted = ticks.groupBy("symbol", utc_date("ts").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col("close"), x).alias("slope"),
        F.regr_intercept(F.col("close"), x).alias("intercept"),
        F.var_pop(x).alias("_var_x"),
    )
    degenerate = (F.col("n") < 2) | (F.col("_var_x") == 0)
    return fitted.select(
        "symbol",
        "trade_date",
        "n",
        F.when(~degenerate, F.col("slope")).alias("slope"),
        F.when(~degenerate, F.col("intercept")).alias("intercept"),
    )


def exchange_average_profit(spark: SparkSession, folder: str, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE) -> DataFrame:
    """Average profit per window, listing venue and currency.

    Ticks are first summed per window and symbol, so the join with the instrument list
    handles one row per window and symbol instead of one per tick. The listing side is
    small; Spark broadcasts it when its measured size is under the broadcast threshold and
    falls back to a shuffle join otherwise.
    """
    sums = aggregates.open_close_sums(topic_ticks(spark, folder), size, slide)
    listings = read_instruments(spark, folder).select("symbol", "exchange", "currency").distinct()
    joined = sums.join(listings, "symbol")
    grouped = joined.groupBy("window_start", "window_end", "exchange", "currency").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.sum("n").alias("n"),
        exact_total("sum_close").alias("sum_close"),
        exact_total("sum_open").alias("sum_open"),
    )
    return grouped.select(
        "window_start",
        "window_end",
        "exchange",
        "currency",
        "symbols",
        "n",
        exact_mean(exact_difference(F.col("sum_close"), F.col("sum_open")), F.col("n")).alias("avg_profit"),
    )


# Reference statements (DuckDB) of the jobs above, over the same tables.

_MA_SELECT = """SELECT window_start, window_end, symbol,
    CAST(sum(CAST("close" AS DECIMAL(27,10))) AS DOUBLE) / count(*) AS avg_close, count(*) AS n"""
_PROFIT_SELECT = """SELECT window_start, window_end, symbol,
    CAST(sum(CAST("close" AS DECIMAL(27,10))) - sum(CAST("open" AS DECIMAL(27,10))) AS DOUBLE) / count(*) AS avg_profit,
    count(*) AS n"""


def _winner(profits: str) -> str:
    return f"""SELECT window_start, window_end, symbol, avg_profit FROM {profits}
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY avg_profit DESC, symbol ASC NULLS FIRST) = 1"""


MOVING_AVERAGE_SQL = with_ticks(f"{_MA_SELECT} FROM {sliding_windows('ticks')} GROUP BY ALL")
AVERAGE_PROFIT_SQL = with_ticks(f"{_PROFIT_SELECT} FROM {sliding_windows('ticks')} GROUP BY window_start, window_end, symbol")
PROFITS_CTE = f"profits AS ({_PROFIT_SELECT} FROM {sliding_windows('ticks')} GROUP BY window_start, window_end, symbol)"
AVERAGES_CTE = f"averages AS ({_MA_SELECT} FROM {sliding_windows('ticks')} GROUP BY ALL)"
MAX_PROFIT_SYMBOL_SELECT = _winner("profits")
MAX_PROFIT_SYMBOL_SQL = with_ticks(MAX_PROFIT_SYMBOL_SELECT, PROFITS_CTE)
WIDE_WINDOW_MAX_PROFIT_SQL = with_ticks(
    _winner("profits"),
    f"profits AS ({_PROFIT_SELECT} FROM {sliding_windows('ticks', 600, 300)} GROUP BY window_start, window_end, symbol)",
)
ARRIVAL_TIME_MOVING_AVERAGE_SQL = with_ticks(f"{_MA_SELECT} FROM {sliding_windows('arrival_ticks')} GROUP BY ALL")
ARRIVAL_TIME_MAX_PROFIT_SQL = with_ticks(
    _winner("profits"),
    f"profits AS ({_PROFIT_SELECT} FROM {sliding_windows('arrival_ticks')} GROUP BY window_start, window_end, symbol)",
)
WINDOW_REDUCE_SQL = with_ticks(
    f"""SELECT window_start, window_end, symbol, sum(volume) AS total_volume, max(high) AS max_high,
    min(low) AS min_low, count(*) AS n FROM {sliding_windows('ticks')} GROUP BY ALL"""
)
VWAP_PER_WINDOW_SQL = with_ticks(
    f"""SELECT window_start, window_end, symbol, count(*) AS n, sum(volume) AS total_volume,
    CASE WHEN sum(volume) <> 0 THEN sum("close" * volume) / sum(volume) END AS vwap
    FROM {sliding_windows('ticks')} GROUP BY window_start, window_end, symbol"""
)
WINDOW_ASSIGNMENT_SQL = with_ticks(
    f"""SELECT topic, "partition", "offset", window_start, window_end, symbol, ts FROM {sliding_windows('ticks')}"""
)
MINUTE_BATCHES_SQL = with_ticks(
    """SELECT time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMP '1970-01-01') AS window_start,
    time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMP '1970-01-01') + INTERVAL 1 MINUTE AS window_end, symbol, count(*) AS n
    FROM arrival_ticks GROUP BY ALL"""
)
TOP_K_PROFIT_SYMBOLS_SQL = with_ticks(
    """SELECT window_start, window_end,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY avg_profit DESC, symbol ASC NULLS FIRST) AS INTEGER) AS position,
    symbol, avg_profit FROM profits QUALIFY position <= 3""",
    f"profits AS ({_PROFIT_SELECT} FROM {sliding_windows('ticks')} GROUP BY window_start, window_end, symbol)",
)
PROFIT_RANK_PER_WINDOW_SQL = with_ticks(
    """SELECT window_start, window_end, symbol, avg_profit,
    CAST(rank() OVER (PARTITION BY window_start ORDER BY avg_profit DESC) AS INTEGER) AS rank FROM profits""",
    f"profits AS ({_PROFIT_SELECT} FROM {sliding_windows('ticks')} GROUP BY window_start, window_end, symbol)",
)
MAX_PROFIT_WIN_COUNTS_SQL = with_ticks(
    """SELECT symbol, count(*) AS windows_won, max(avg_profit) AS best_profit, min(window_start) AS first_win
    FROM winners GROUP BY symbol""",
    f"""profits AS ({_PROFIT_SELECT} FROM {sliding_windows('ticks')} GROUP BY window_start, window_end, symbol),
    winners AS ({_winner('profits')})""",
)
MOVING_AVERAGE_CHANGE_SQL = with_ticks(
    """SELECT m.window_start, m.window_end, m.symbol, m.avg_close, p.avg_close AS prev_avg_close,
    m.avg_close - p.avg_close AS change,
    CASE WHEN p.avg_close <> 0 THEN (m.avg_close - p.avg_close) / p.avg_close END AS pct_change
    FROM averages m JOIN averages p
      ON p.symbol IS NOT DISTINCT FROM m.symbol AND p.window_start = m.window_start - INTERVAL 5 MINUTE""",
    f"averages AS ({_MA_SELECT} FROM {sliding_windows('ticks')} GROUP BY ALL)",
)
IDLE_WINDOW_GAPS_SQL = with_ticks(
    """SELECT symbol, prev + INTERVAL 5 MINUTE AS first_idle_start, window_start - INTERVAL 5 MINUTE AS last_idle_start,
    CAST(epoch(window_start - prev) / 300 - 1 AS BIGINT) AS idle_windows
    FROM (SELECT symbol, window_start, lag(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS prev FROM active)
    WHERE prev IS NOT NULL AND window_start - prev > INTERVAL 5 MINUTE""",
    f"active AS (SELECT DISTINCT symbol, window_start FROM {sliding_windows('ticks')})",
)
MOVING_AVERAGE_WITH_IDLE_SELECT = """SELECT g.window_start, g.window_start + INTERVAL 10 MINUTE AS window_end, g.symbol,
    a.avg_close, coalesce(a.n, 0) AS n
    FROM (SELECT s.symbol, unnest(generate_series(s.first_start, l.last_start, INTERVAL 5 MINUTE)) AS window_start
          FROM (SELECT symbol, min(window_start) AS first_start FROM averages GROUP BY symbol) s,
               (SELECT max(window_start) AS last_start FROM averages) l) g
    LEFT JOIN averages a ON a.symbol IS NOT DISTINCT FROM g.symbol AND a.window_start = g.window_start"""
MOVING_AVERAGE_WITH_IDLE_SQL = with_ticks(MOVING_AVERAGE_WITH_IDLE_SELECT, AVERAGES_CTE)


def _multi_window(select_measure: str) -> str:
    parts = " UNION ALL ".join(
        f"""SELECT {m} AS window_minutes, window_start, window_end, symbol, "open", "close"
        FROM {sliding_windows('ticks', m, 5)}"""
        for m in (10, 30, 60)
    )
    return with_ticks(
        f"""SELECT CAST(window_minutes AS INTEGER) AS window_minutes, window_start, window_end, symbol,
        {select_measure}, count(*) AS n FROM ({parts}) GROUP BY window_minutes, window_start, window_end, symbol"""
    )


MULTI_WINDOW_MOVING_AVERAGE_SQL = _multi_window(
    """CAST(sum(CAST("close" AS DECIMAL(27,10))) AS DOUBLE) / count(*) AS avg_close"""
)
MULTI_WINDOW_AVERAGE_PROFIT_SQL = _multi_window(
    """CAST(sum(CAST("close" AS DECIMAL(27,10))) - sum(CAST("open" AS DECIMAL(27,10))) AS DOUBLE) / count(*) AS avg_profit"""
)
SYMBOL_ACTIVITY_SUMMARY_SQL = with_ticks(
    f"""SELECT t.symbol, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts,
    CAST(sum(CAST("close" AS DECIMAL(27,10))) AS DOUBLE) / count(*) AS avg_close, sum(volume) AS total_volume,
    any_value(w.active_windows) AS active_windows
    FROM ticks t JOIN (SELECT symbol, count(DISTINCT window_start) AS active_windows FROM {sliding_windows('ticks')} GROUP BY symbol) w
      ON w.symbol IS NOT DISTINCT FROM t.symbol
    GROUP BY t.symbol"""
)
HOURLY_ACTIVITY_PROFILE_SQL = with_ticks(
    """SELECT symbol, CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS n, sum(volume) AS total_volume,
    count(DISTINCT CAST(ts AS DATE)) AS days FROM ticks GROUP BY ALL"""
)
DAILY_OHLCV_BARS_SQL = with_ticks(
    """SELECT symbol, CAST(ts AS DATE) AS trade_date,
    first("open" ORDER BY ts, "partition", "offset") AS "open", max(high) AS high, min(low) AS low,
    last("close" ORDER BY ts, "partition", "offset") AS "close", sum(volume) AS volume, count(*) AS n
    FROM ticks GROUP BY ALL"""
)
DAILY_TREND_FIT_SQL = with_ticks(
    """SELECT symbol, trade_date, n,
    CASE WHEN n >= 2 AND var_x > 0 THEN slope END AS slope, CASE WHEN n >= 2 AND var_x > 0 THEN intercept END AS intercept
    FROM (SELECT symbol, CAST(ts AS DATE) AS trade_date, count(*) AS n,
            regr_slope("close", epoch(ts - date_trunc('day', ts))) AS slope,
            regr_intercept("close", epoch(ts - date_trunc('day', ts))) AS intercept,
            var_pop(epoch(ts - date_trunc('day', ts))) AS var_x
          FROM ticks GROUP BY ALL)"""
)
EXCHANGE_AVERAGE_PROFIT_SQL = with_ticks(
    f"""SELECT window_start, window_end, exchange, currency, count(DISTINCT w.symbol) AS symbols, count(*) AS n,
    CAST(sum(CAST("close" AS DECIMAL(27,10))) - sum(CAST("open" AS DECIMAL(27,10))) AS DOUBLE) / count(*) AS avg_profit
    FROM {sliding_windows('ticks')} w JOIN (SELECT DISTINCT symbol, exchange, currency FROM instruments) i ON i.symbol = w.symbol
    GROUP BY window_start, window_end, exchange, currency"""
)
