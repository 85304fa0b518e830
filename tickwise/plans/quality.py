"""Batch data-quality jobs over the stored price topic and the instrument list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import quality
from tickwise.operators.decoding import decode_file_lines, decode_messages, decode_rejects as rejects_of
from tickwise.operators.windows import utc_date, window_column
from tickwise.plans import history
from tickwise.plans.reference_sql import with_ticks
from tickwise.plans.windows import topic_ticks
from tickwise.schemas import MESSAGE_KEY
from tickwise.session import run_folder
from tickwise.sources.tables import read_file_lines, read_instruments, read_messages


def decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that fail decoding, each with the first rule it breaks and its value."""
    return rejects_of(read_messages(spark, folder))


def price_sanity_check(spark: SparkSession, folder: str, review_path: str | None = None) -> DataFrame:
    """One row per decoded tick and bar rule it breaks, from the review table they are written to.

    The table goes to ``review_path``, by default a new folder in shared storage.
    """
    review_path = review_path or run_folder(spark, "price_review")
    flagged = quality.broken_rules(topic_ticks(spark, folder), MESSAGE_KEY)
    flagged.write.mode("errorifexists").parquet(review_path)
    return spark.read.parquet(review_path)


def unknown_symbol_check(spark: SparkSession, folder: str) -> DataFrame:
    """Feed symbols with no instrument row of exactly the same text (null included)."""
    per_symbol = topic_ticks(spark, folder).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    listed = read_instruments(spark, folder).select("symbol").distinct()
    return per_symbol.join(listed, "symbol", "left_anti").select("symbol", "n", "first_ts", "last_ts")


def delisted_symbol_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks of symbols whose every listing ended before the tick's UTC date."""
    listings = read_instruments(spark, folder).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_listings"),
        F.count("delisted_on").alias("_ended"),
        F.max("delisted_on").alias("delisted_on"),
    )
    ended = listings.filter(F.col("_listings") == F.col("_ended")).select("symbol", "delisted_on")
    ticks = topic_ticks(spark, folder)
    joined = ticks.join(ended, "symbol").filter(F.col("delisted_on") < utc_date("ts"))
    return joined.select(*MESSAGE_KEY, "symbol", "ts", "delisted_on")


def reject_rate_by_window(spark: SparkSession, folder: str, window: str = "5 minutes") -> DataFrame:
    """Per arrival window and reject reason: rejected messages, all messages and share."""
    decoded = decode_messages(read_messages(spark, folder))
    counts = decoded.groupBy(window_column("timestamp", window, window).alias("window"), "reason").agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = counts.withColumn("total", F.sum("n").over(Window.partitionBy("window")))
    return totals.filter(F.col("reason").isNotNull()).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "reason",
        "n",
        "total",
        (F.col("n") / F.col("total")).alias("share"),
    )


def offset_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of offsets missing between each partition's first and last stored offset."""
    return quality.offset_gaps(read_messages(spark, folder))


def partition_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: messages, distinct keys and the most frequent key's share."""
    return quality.partition_skew(read_messages(spark, folder))


def arrival_delay_stats(spark: SparkSession, folder: str, late_after_s: float = 60.0) -> DataFrame:
    """Per symbol: ticks, least, mean and greatest arrival delay, and ticks later than 60 s."""
    ticks = topic_ticks(spark, folder, keep=("timestamp",))
    delay = quality.delay_seconds(ticks)
    return ticks.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(delay).alias("min_delay_s"),
        F.avg(delay).alias("avg_delay_s"),
        F.max(delay).alias("max_delay_s"),
        F.count(F.when(delay > late_after_s, 1)).alias("late_count"),
    )


def symbol_variant_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw symbols whose normalized form (NFKC, trimmed, upper case) has several raw forms."""
    return quality.symbol_variants(topic_ticks(spark, folder))


def duplicate_payload_report(spark: SparkSession, folder: str) -> DataFrame:
    """Message values delivered more than once, compared byte for byte."""
    messages = read_messages(spark, folder).filter(F.col("value").isNotNull() & (F.col("value") != ""))
    per_value = messages.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )
    return per_value.filter(F.col("copies") >= 2)


def resent_tick_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """(symbol, ts) keys sent with two or more different bars."""
    ticks = topic_ticks(spark, folder)
    per_bar = ticks.groupBy("symbol", "ts", "open", "high", "low", "close", "volume").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_key = per_bar.groupBy("symbol", "ts").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_n").alias("messages"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    return per_key.filter(F.col("versions") >= 2)


def quarantine_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender (topic partition or landed file) and reject reason: rejects and their share.

    ``source`` is ``topic/<topic>/<partition>`` or ``file/<path>``; ``total`` counts all
    decoded messages or non-blank lines of that source, accepted or not.
    """
    topic = decode_messages(read_messages(spark, folder)).select(
        F.concat_ws("/", F.lit("topic"), F.col("topic"), F.col("partition").cast("string")).alias("source"), "reason"
    )
    files = decode_file_lines(read_file_lines(spark, folder)).select(
        F.concat(F.lit("file/"), F.col("path")).alias("source"), "reason"
    )
    counts = topic.unionByName(files).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.withColumn("total", F.sum("n").over(Window.partitionBy("source")))
    return totals.filter(F.col("reason").isNotNull()).select(
        "source", "reason", "n", "total", (F.col("n") / F.col("total")).alias("share")
    )


def late_tick_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks a 1-minute watermark excludes from a sliding window, with their lateness."""
    return quality.late_ticks(topic_ticks(spark, folder, keep=("timestamp",)))


# Reference statements (DuckDB) of the jobs above, over the same tables.

DECODE_REJECTS_SQL = with_ticks('SELECT topic, "partition", "offset", reason, value FROM decoded WHERE reason IS NOT NULL')
PRICE_SANITY_CHECK_SQL = with_ticks(
    """SELECT topic, "partition", "offset", symbol, ts, rule FROM (
      SELECT *, unnest(list_filter([
        CASE WHEN high < low THEN 'high_below_low' END,
        CASE WHEN "open" < low OR "open" > high THEN 'open_out_of_range' END,
        CASE WHEN "close" < low OR "close" > high THEN 'close_out_of_range' END,
        CASE WHEN "open" <= 0 OR high <= 0 OR low <= 0 OR "close" <= 0 THEN 'non_positive_price' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END], lambda r: r IS NOT NULL)) AS rule FROM ticks)"""
)
UNKNOWN_SYMBOL_CHECK_SQL = with_ticks(
    """SELECT symbol, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts FROM ticks t
    WHERE NOT EXISTS (SELECT 1 FROM instruments i WHERE i.symbol = t.symbol) GROUP BY symbol"""
)
DELISTED_SYMBOL_TICKS_SQL = with_ticks(
    """SELECT t.topic, t."partition", t."offset", t.symbol, t.ts, l.delisted_on FROM ticks t
    JOIN (SELECT symbol, max(delisted_on) AS delisted_on FROM instruments GROUP BY symbol
          HAVING count(*) = count(delisted_on)) l ON l.symbol = t.symbol
    WHERE l.delisted_on < CAST(t.ts AS DATE)"""
)
REJECT_RATE_BY_WINDOW_SQL = with_ticks(
    """SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, reason, n, total, n / total AS share
    FROM (SELECT window_start, reason, n, sum(n) OVER (PARTITION BY window_start) AS total
          FROM (SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp", TIMESTAMP '1970-01-01') AS window_start, reason,
                       count(*) AS n FROM decoded GROUP BY ALL))
    WHERE reason IS NOT NULL"""
)
OFFSET_GAP_AUDIT_SQL = """SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM (SELECT topic, "partition", "offset", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM tick_messages) WHERE "offset" - prev > 1"""
PARTITION_SKEW_REPORT_SQL = """SELECT topic, "partition", sum(n) AS messages, count(key) AS keys,
  arg_min(key, (-n, key)) FILTER (WHERE key IS NOT NULL) AS top_key,
  max(n) FILTER (WHERE key IS NOT NULL) / sum(n) AS top_key_share
FROM (SELECT topic, "partition", key, count(*) AS n FROM tick_messages GROUP BY ALL) GROUP BY topic, "partition\""""
ARRIVAL_DELAY_STATS_SQL = with_ticks(
    """SELECT symbol, count(*) AS n, min(d) AS min_delay_s, avg(d) AS avg_delay_s, max(d) AS max_delay_s,
    count(*) FILTER (WHERE d > 60) AS late_count
    FROM (SELECT symbol, epoch("timestamp" - ts) AS d FROM ticks) GROUP BY symbol"""
)
DUPLICATE_PAYLOAD_REPORT_SQL = """SELECT value, count(*) AS copies, count(DISTINCT "partition") AS partitions,
  timezone('UTC', min("timestamp")) AS first_arrival, timezone('UTC', max("timestamp")) AS last_arrival
FROM tick_messages WHERE value IS NOT NULL AND value <> '' GROUP BY value HAVING count(*) >= 2"""
RESENT_TICK_CONFLICTS_SQL = with_ticks(
    """SELECT symbol, ts, count(DISTINCT ("open", high, low, "close", volume)) AS versions, count(*) AS messages,
    min("close") AS min_close, max("close") AS max_close FROM ticks GROUP BY symbol, ts
    HAVING count(DISTINCT ("open", high, low, "close", volume)) >= 2"""
)
LATE_TICK_AUDIT_SQL = with_ticks(
    f"""SELECT topic, "partition", "offset", symbol, ts, window_start, window_end,
    epoch(h - window_end) AS lateness_seconds
    FROM (SELECT *, max(ts) OVER (ORDER BY "timestamp", "partition", "offset", topic
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS h FROM ticks) t,
    LATERAL (SELECT time_bucket(INTERVAL 5 MINUTE, t.ts, TIMESTAMP '1970-01-01') - i * INTERVAL 5 MINUTE AS window_start,
                    time_bucket(INTERVAL 5 MINUTE, t.ts, TIMESTAMP '1970-01-01') - i * INTERVAL 5 MINUTE + INTERVAL 10 MINUTE AS window_end
             FROM range(2) r(i)) w
    WHERE h IS NOT NULL AND window_end <= h"""
)
QUARANTINE_BY_SOURCE_SQL = with_ticks(
    """SELECT source, reason, n, total, n / total AS share
    FROM (SELECT source, reason, n, sum(n) OVER (PARTITION BY source) AS total
          FROM (SELECT source, reason, count(*) AS n FROM (
                  SELECT 'topic/' || topic || '/' || CAST("partition" AS VARCHAR) AS source, reason FROM decoded
                  UNION ALL SELECT 'file/' || path, reason FROM file_decoded) GROUP BY ALL))
    WHERE reason IS NOT NULL""",
    history.FILE_DECODED_CTES,
)
