"""Batch jobs that follow each symbol through time: sessions, signals, market breadth, price checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.exact import compare_means, exact_sum, exact_total
from tickwise.operators.decoding import decode_file_lines
from tickwise.operators.windows import floor_time
from tickwise.plans.reference_sql import sliding_windows, with_ticks
from tickwise.plans.history import FILE_DECODED_CTES
from tickwise.plans.windows import DAILY_OHLCV_BARS_SQL, daily_ohlcv_bars, topic_ticks
from tickwise.sources.store import written
from tickwise.sources.tables import read_file_lines, read_instruments

PANE_SECONDS = 300


def session_gaps_per_symbol(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Trading sessions per symbol, split wherever no tick comes for more than ``gap_seconds``.

    Ticks within one stretch of that length are always of one session, so they are summed up
    first and sessions are told apart over one row per symbol and stretch.
    """
    stretches = topic_ticks(spark, folder).groupBy("symbol", floor_time(F.col("ts"), gap_seconds).alias("stretch")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n"), F.sum("volume").alias("volume")
    )
    in_time = Window.partitionBy("symbol").orderBy("stretch")
    pause = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(in_time))
    opened = stretches.withColumn("opens", (pause > gap_seconds * 1_000_000).cast("int"))
    numbered = opened.withColumn("session", F.coalesce(F.sum("opens").over(in_time), F.lit(0)))
    return numbered.groupBy("symbol", "session").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n").alias("n"),
        F.sum("volume").alias("total_volume"),
    ).drop("session")


def crossover_backtest(spark: SparkSession, folder: str, short_panes: int = 2, long_panes: int = 12) -> DataFrame:
    """Trades of a crossover rule: buy when the short moving average rises above the long one.

    Averages cover ``short_panes`` and ``long_panes`` panes of five minutes that end together.
    Prices are the symbol's last close before that end. One row per buy with the next sell, which
    is null while the position is open. Ticks are summed into panes once; signals are found
    over one row per symbol and pane.
    """
    latest = F.max(F.struct("ts", "topic", "partition", "offset", "close"))
    panes = topic_ticks(spark, folder).groupBy("symbol", floor_time(F.col("ts"), PANE_SECONDS).alias("pane")).agg(
        exact_sum("close").alias("total"), F.count(F.lit(1)).alias("n"), latest.alias("latest")
    )
    # An average ends with every pane, and with the quiet ones after it that the short average reaches.
    pause = F.unix_seconds(F.lead("pane").over(Window.partitionBy("symbol").orderBy("pane"))) - F.unix_seconds("pane")
    reach = F.least(F.lit(short_panes), (pause / PANE_SECONDS).cast("int"))
    spread = panes.withColumn("reach", reach).select("*", F.explode(F.sequence(F.lit(1), F.col("reach"))).alias("k"))
    own = lambda name: F.when(F.col("k") == 1, F.col(name)).alias(name)
    at = (F.unix_seconds("pane") + F.col("k") * PANE_SECONDS).alias("at")
    spread = spread.select("symbol", at, own("total"), own("n"), own("latest"))
    last = lambda count: Window.partitionBy("symbol").orderBy("at").rangeBetween((1 - count) * PANE_SECONDS, 0)
    short, long = last(short_panes), last(long_panes)
    ends = spread.select(
        "symbol",
        F.timestamp_seconds("at").alias("end"),
        exact_total("total", short).alias("short_sum"),
        F.sum("n").over(short).alias("short_n"),
        exact_total("total", long).alias("long_sum"),
        F.sum("n").over(long).alias("long_n"),
        F.max("latest").over(short).alias("latest"),
    )
    side = compare_means(F.col("short_sum"), F.col("short_n"), F.col("long_sum"), F.col("long_n"))
    in_time = Window.partitionBy("symbol").orderBy("end")
    sides = ends.select("symbol", "end", F.col("latest.close").alias("price"), side.alias("side")).filter("side != 0")
    # Sides alternate at crossings, so the crossing after a buy is its sell.
    crossings = sides.withColumn("before", F.lag("side").over(in_time)).filter("side != before")
    trades = crossings.select(
        "symbol",
        "side",
        F.col("end").alias("buy_time"),
        F.col("price").alias("buy_price"),
        F.lead("end").over(in_time).alias("sell_time"),
        F.lead("price").over(in_time).alias("sell_price"),
    ).filter("side > 0")
    return trades.drop("side").withColumn("profit", F.col("sell_price") - F.col("buy_price"))


def daily_market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols that rose, fell, stood still or are new, per trading date and venue.

    A daily bar is compared with the symbol's previous bar. Rows with a null ``exchange`` are the
    whole market, unlisted symbols included.
    """
    bars = daily_ohlcv_bars(spark, folder)
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    moved = written(bars.select("symbol", "trade_date", "volume", "close", before.alias("before")), "daily-moves")
    listings = read_instruments(spark, folder).select("symbol", "exchange").distinct()
    everywhere = moved.withColumn("exchange", F.lit(None).cast("string"))
    by_venue = moved.join(listings, "symbol").select(everywhere.columns)
    return by_venue.unionByName(everywhere).groupBy("trade_date", "exchange").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if(F.col("close") > F.col("before")).alias("advancing"),
        F.count_if(F.col("close") < F.col("before")).alias("declining"),
        F.count_if(F.col("close") == F.col("before")).alias("unchanged"),
        F.count_if(F.col("before").isNull()).alias("new_symbols"),
        F.sum("volume").alias("total_volume"),
    )


def feed_price_comparison(spark: SparkSession, folder: str, bucket_seconds: int = 60) -> DataFrame:
    """Every tick of the file feed beside the topic's latest price of its symbol at that time.

    Both feeds are laid on one time line per symbol, cut into buckets: within a bucket the
    latest topic tick is a running maximum, and what came before the bucket is one row per
    bucket, so a hot symbol is spread over its buckets.
    """
    match = F.struct("ts", "timestamp", "offset", "partition", "topic", "close")
    topic = topic_ticks(spark, folder, keep=("timestamp",)).select("symbol", "ts", match.alias("match"))
    files = decode_file_lines(read_file_lines(spark, folder)).filter(F.col("reason").isNull())
    line = files.select("symbol", "ts", F.struct("path", "line_no", "close").alias("line"))
    rows = written(
        topic.unionByName(line, allowMissingColumns=True).withColumn("bucket", floor_time(F.col("ts"), bucket_seconds)),
        "feed-comparison",
    )
    # Topic ticks come before file ticks of the same time.
    so_far = Window.partitionBy("symbol", "bucket").orderBy("ts", F.col("line").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    lines = rows.withColumn("inside", F.max("match").over(so_far)).filter(F.col("line").isNotNull())
    earlier = Window.partitionBy("symbol").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy("symbol", "bucket")
        .agg(F.max("match").alias("last"))
        .select(F.col("symbol").alias("of"), F.col("bucket").alias("at"), F.max("last").over(earlier).alias("before"))
    )
    joined = lines.join(carried, F.col("symbol").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
    found = joined.select("line", "symbol", "ts", F.coalesce("inside", "before").alias("found"))
    price, other = F.col("line.close"), F.col("found.close")
    return found.select(
        "line.path",
        "line.line_no",
        "symbol",
        "ts",
        price.alias("close"),
        other.alias("topic_close"),
        ((F.unix_micros("ts") - F.unix_micros("found.ts")) / 1e6).alias("age_seconds"),
        F.when(other != 0, (price - other) / other).alias("relative_difference"),
    )


# Reference statements (DuckDB) of the jobs above, over the same tables.

SESSION_GAPS_PER_SYMBOL_SQL = with_ticks(
    """SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n, sum(volume) AS total_volume
    FROM (SELECT *, sum(opens) OVER (PARTITION BY symbol ORDER BY ts, topic, "partition", "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
          FROM (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY symbol ORDER BY ts, topic, "partition", "offset")
                                    > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens FROM ticks))
    GROUP BY symbol, session"""
)
CROSSOVER_BACKTEST_SQL = with_ticks(
    """SELECT symbol, end_at AS buy_time, price AS buy_price, sell_time, sell_price, sell_price - price AS profit
    FROM (SELECT *, lead(end_at) OVER w AS sell_time, lead(price) OVER w AS sell_price
          FROM (SELECT *, lag(side) OVER (PARTITION BY symbol ORDER BY end_at) AS before FROM sides) WHERE side <> before
          WINDOW w AS (PARTITION BY symbol ORDER BY end_at))
    WHERE side > 0""",
    f"""short AS (SELECT symbol, window_end AS end_at, sum(CAST("close" AS DECIMAL(27,10))) AS total, count(*) AS n,
        arg_max("close", (ts, topic, "partition", "offset")) AS price FROM {sliding_windows('ticks')} GROUP BY symbol, window_end),
    long AS (SELECT symbol, window_end AS end_at, sum(CAST("close" AS DECIMAL(27,10))) AS total, count(*) AS n
        FROM {sliding_windows('ticks', 60, 5)} GROUP BY symbol, window_end),
    sides AS (SELECT * FROM (SELECT s.symbol, s.end_at, s.price,
          sign(CAST(s.total AS DECIMAL(28,10)) * CAST(l.n AS DECIMAL(9,0)) - CAST(l.total AS DECIMAL(28,10)) * CAST(s.n AS DECIMAL(9,0))) AS side
        FROM short s JOIN long l ON l.symbol IS NOT DISTINCT FROM s.symbol AND l.end_at = s.end_at) WHERE side <> 0)""",
)
DAILY_MARKET_BREADTH_SQL = f"""WITH bars AS ({DAILY_OHLCV_BARS_SQL}),
moved AS (SELECT *, lag("close") OVER (PARTITION BY symbol ORDER BY trade_date) AS before FROM bars),
placed AS (SELECT trade_date, exchange, "close", before, volume
           FROM moved JOIN (SELECT DISTINCT symbol, exchange FROM instruments) USING (symbol)
           UNION ALL SELECT trade_date, NULL, "close", before, volume FROM moved)
SELECT trade_date, exchange, count(*) AS symbols, count(CASE WHEN "close" > before THEN 1 END) AS advancing,
  count(CASE WHEN "close" < before THEN 1 END) AS declining, count(CASE WHEN "close" = before THEN 1 END) AS unchanged,
  count(CASE WHEN before IS NULL THEN 1 END) AS new_symbols, sum(volume) AS total_volume
FROM placed GROUP BY trade_date, exchange"""
FEED_PRICE_COMPARISON_SQL = with_ticks(
    """SELECT path, line_no, symbol, ts, "close", topic_close, epoch_us(ts - topic_ts) / 1e6 AS age_seconds,
    CASE WHEN topic_close <> 0 THEN ("close" - topic_close) / topic_close END AS relative_difference
    FROM (SELECT f.path, f.line_no, any_value(f.symbol) AS symbol, any_value(f.ts) AS ts, any_value(f."close") AS "close",
            arg_max(t."close", (t.ts, t."timestamp", t."offset", t."partition", t.topic)) AS topic_close, max(t.ts) AS topic_ts
          FROM file_ticks f LEFT JOIN ticks t ON t.symbol IS NOT DISTINCT FROM f.symbol AND t.ts <= f.ts
          GROUP BY f.path, f.line_no)""",
    FILE_DECODED_CTES,
)
