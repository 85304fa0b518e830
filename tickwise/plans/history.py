"""Batch jobs that land, clean and merge tick history into tables.

Jobs that produce tables write them under ``output`` (a fresh folder under the shared
checkpoint folder when not given) and return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.text import tick_line
from tickwise.operators.windows import floor_time, utc_date
from tickwise.operators.decoding import (
    DECODED_TICK_COLUMNS,
    archive_ticks as archive_ticks_of,
    decode_archive,
    decode_file_lines,
    decode_messages,
)
from tickwise.plans.reference_sql import decode_sql, payload_instant, with_ticks
from tickwise.schemas import LINE_KEY, MESSAGE_KEY, TICK_COLUMNS, TICK_SCHEMA
from tickwise.session import run_folder
from tickwise.sources import store
from tickwise.sources.tables import read_archive, read_file_lines, read_messages

SOURCE_NAMES = ("archive", "files", "topic")


def split_write(decoded: DataFrame, key: tuple[str, ...], raw: str, output: str) -> None:
    """Write decoded rows once, as ``table=ticks`` and ``table=quarantine`` partitions.

    Input is parsed once; the quarantine keeps the reason and the raw text.
    """
    staged = decoded.select(
        *key,
        *TICK_COLUMNS,
        "reason",
        F.when(F.col("reason").isNotNull(), F.col(raw)).alias(raw),
        F.when(F.col("reason").isNull(), F.lit("ticks")).otherwise(F.lit("quarantine")).alias("table"),
    )
    store.write_new(staged, output, ("table",))


def read_split(spark: SparkSession, output: str, table: str) -> DataFrame:
    return spark.read.parquet(output).filter(F.col("table") == table).drop("table")


def decode_ticks_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Decode the stored topic into a ticks table and a quarantine table; return the ticks."""
    output = output or run_folder(spark, "decode_ticks")
    split_write(decode_messages(read_messages(spark, folder)), MESSAGE_KEY, "value", output)
    return read_split(spark, output, "ticks").select(*DECODED_TICK_COLUMNS)


def file_feed_decode(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Decode landed tick files into a ticks table and a quarantine table; return the ticks."""
    output = output or run_folder(spark, "file_feed_decode")
    split_write(decode_file_lines(read_file_lines(spark, folder)), LINE_KEY, "line", output)
    return read_split(spark, output, "ticks").select(*LINE_KEY, *TICK_COLUMNS)


def archive_ticks_load(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Flatten the typed archive into ticks; rows with a bad time or no bar are quarantined."""
    output = output or run_folder(spark, "archive_ticks_load")
    decoded = decode_archive(read_archive(spark, folder)).withColumnRenamed("time_text", "timestamp")
    split_write(decoded, (), "timestamp", output)
    return read_split(spark, output, "ticks").select(*TICK_COLUMNS)


def tick_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Each decoded tick as the feed's record text; lines are also written to a text folder."""
    output = output or run_folder(spark, "tick_lines")
    decoded = decode_messages(read_messages(spark, folder)).filter(F.col("reason").isNull())
    lines = decoded.select(
        *MESSAGE_KEY,
        tick_line(F.col("symbol"), F.col("time_text"), *[F.col(c) for c in ("close", "high", "low", "open", "volume")]).alias(
            "line"
        ),
    )
    store.write_new(lines, f"{output}/positions")
    written = spark.read.parquet(f"{output}/positions")
    written.select("line").write.mode("errorifexists").text(f"{output}/text")
    return written


# Decoded ticks as exported, with the trade date they are partitioned by.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        *TICK_SCHEMA.fields,
        T.StructField("trade_date", T.DateType()),
    ]
)


def export_by_date(ticks: DataFrame, path: str) -> None:
    """Write ticks under one folder per UTC trade date, replacing only the dates present.

    Each task writes the dates it holds; no shuffle gathers a whole date into one task.
    """
    dated = ticks.withColumn("trade_date", utc_date("ts"))
    store.overwrite_partitions(dated, path, ("trade_date",))


def ticks_partitioned_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write decoded ticks partitioned by trade date and return the folder read back."""
    output = output or run_folder(spark, "ticks_partitioned_export")
    export_by_date(decode_ticks_job(spark, folder, f"{output}/decoded"), f"{output}/by_date")
    return spark.read.schema(EXPORT_SCHEMA).parquet(f"{output}/by_date")


def dedupe(ticks: DataFrame) -> DataFrame:
    """One row per distinct tick (all seven fields equal, null symbol equal to null)."""
    return ticks.groupBy(*TICK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ticks of the topic with the number of accepted messages carrying each."""
    topic = decode_messages(read_messages(spark, folder)).filter(F.col("reason").isNull())
    return dedupe(topic.select(*TICK_COLUMNS))


def source_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted ticks of the archive, the topic and the files, tagged with their source."""
    archive = archive_ticks_of(read_archive(spark, folder)).withColumn("source", F.lit("archive"))
    topic = (
        decode_messages(read_messages(spark, folder))
        .filter(F.col("reason").isNull())
        .select(*TICK_COLUMNS)
        .withColumn("source", F.lit("topic"))
    )
    files = (
        decode_file_lines(read_file_lines(spark, folder))
        .filter(F.col("reason").isNull())
        .select(*TICK_COLUMNS)
        .withColumn("source", F.lit("files"))
    )
    return archive.unionByName(topic).unionByName(files)


def unify(tagged: DataFrame) -> DataFrame:
    """Distinct ticks across sources: sorted source names and copies over all inputs."""
    return tagged.groupBy(*TICK_COLUMNS).agg(
        F.sort_array(F.collect_set("source")).alias("sources"), F.count(F.lit(1)).alias("copies")
    )


def unified_tick_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One deduplicated history from archive, topic and files, written as a table."""
    output = output or run_folder(spark, "unified_tick_history")
    history = unify(source_ticks(spark, folder)).withColumn("trade_date", utc_date("ts"))
    # Each date goes to as many files as its size asks for, not to one per task.
    store.write_new(history.hint("rebalance", "trade_date"), output, ("trade_date",))
    return spark.read.parquet(output).select(*TICK_COLUMNS, "sources", "copies")


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and symbol: distinct ticks only in the topic, only in the files, in both."""
    tagged = source_ticks(spark, folder).filter(F.col("source") != "archive")
    per_tick = tagged.groupBy(*TICK_COLUMNS).agg(
        F.max(F.col("source") == "topic").alias("_in_topic"), F.max(F.col("source") == "files").alias("_in_files")
    )
    hours = per_tick.groupBy(floor_time(F.col("ts"), 3600).alias("hour_start"), "symbol").agg(
        F.count(F.when(F.col("_in_topic") & ~F.col("_in_files"), 1)).alias("topic_only"),
        F.count(F.when(F.col("_in_files") & ~F.col("_in_topic"), 1)).alias("files_only"),
        F.count(F.when(F.col("_in_topic") & F.col("_in_files"), 1)).alias("both"),
    )
    return hours


# Reference statements (DuckDB) of the jobs above, over the same tables.

CLEANED_LINE_SQL = r"""regexp_replace(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), '^\s+|\s+$', '', 'g')"""
FILE_DECODED_CTES = f"""file_decoded AS (
  SELECT *, CASE WHEN reason_without_time IS NULL AND ts IS NULL THEN 'bad_time' ELSE reason_without_time END AS reason
  FROM ({decode_sql('clean', f"(SELECT path, line_no, {CLEANED_LINE_SQL} AS clean FROM tick_file_lines)", 'path, line_no, clean')})
  WHERE length(clean) > 0 OR clean IS NULL
),
file_ticks AS (SELECT path, line_no, symbol, ts, "open", high, low, "close", volume FROM file_decoded WHERE reason IS NULL)"""
ARCHIVE_DECODED_CTES = f"""archive_decoded AS (
  SELECT symbol, {payload_instant('"timestamp"')} AS ts,
    coalesce(CAST(priceData."open" AS DOUBLE), 0.0) AS "open", coalesce(CAST(priceData.high AS DOUBLE), 0.0) AS high,
    coalesce(CAST(priceData.low AS DOUBLE), 0.0) AS low, coalesce(CAST(priceData."close" AS DOUBLE), 0.0) AS "close",
    coalesce(CAST(priceData.volume AS DOUBLE), 0.0) AS volume, priceData IS NULL AS no_price
  FROM price_archive
),
archive_ticks AS (SELECT symbol, ts, "open", high, low, "close", volume FROM archive_decoded WHERE ts IS NOT NULL AND NOT no_price)"""
TICK_COLUMNS_SQL = 'symbol, ts, "open", high, low, "close", volume'
SOURCE_TICKS_CTE = f"""tagged AS (
  SELECT {TICK_COLUMNS_SQL}, 'archive' AS source FROM archive_ticks
  UNION ALL SELECT {TICK_COLUMNS_SQL}, 'topic' FROM ticks
  UNION ALL SELECT {TICK_COLUMNS_SQL}, 'files' FROM file_ticks
)"""

DECODE_TICKS_SQL = with_ticks(f'SELECT topic, "partition", "offset", {TICK_COLUMNS_SQL} FROM ticks')
FILE_FEED_DECODE_SQL = with_ticks(f"SELECT path, line_no, {TICK_COLUMNS_SQL} FROM file_ticks", FILE_DECODED_CTES)
ARCHIVE_TICKS_LOAD_SQL = with_ticks(f"SELECT {TICK_COLUMNS_SQL} FROM archive_ticks", ARCHIVE_DECODED_CTES)
TICK_LINES_SQL = with_ticks(
    """SELECT topic, "partition", "offset",
    'StockData{symbol=''' || coalesce(symbol, 'null') || ''', timeStamp=''' || coalesce(time_text, 'null')
    || ''', priceData=PriceData{close=' || CAST("close" AS VARCHAR) || ', high=' || CAST(high AS VARCHAR)
    || ', low=' || CAST(low AS VARCHAR) || ', open=' || CAST("open" AS VARCHAR)
    || ', volume=' || CAST(volume AS VARCHAR) || '}}' AS line FROM ticks"""
)
TICKS_PARTITIONED_EXPORT_SQL = with_ticks(f'SELECT topic, "partition", "offset", {TICK_COLUMNS_SQL}, CAST(ts AS DATE) AS trade_date FROM ticks')
DEDUPE_TICKS_SQL = with_ticks(f"SELECT {TICK_COLUMNS_SQL}, count(*) AS copies FROM ticks GROUP BY ALL")
UNIFIED_TICK_HISTORY_SQL = with_ticks(
    f"SELECT {TICK_COLUMNS_SQL}, list_sort(list(DISTINCT source)) AS sources, count(*) AS copies FROM tagged GROUP BY ALL",
    f"{FILE_DECODED_CTES},\n{ARCHIVE_DECODED_CTES},\n{SOURCE_TICKS_CTE}",
)
FEED_RECONCILIATION_SQL = with_ticks(
    """SELECT date_trunc('hour', ts) AS hour_start, symbol,
    count(*) FILTER (WHERE in_topic AND NOT in_files) AS topic_only,
    count(*) FILTER (WHERE in_files AND NOT in_topic) AS files_only,
    count(*) FILTER (WHERE in_topic AND in_files) AS both
    FROM (SELECT symbol, ts, bool_or(source = 'topic') AS in_topic, bool_or(source = 'files') AS in_files
          FROM tagged WHERE source <> 'archive' GROUP BY symbol, ts, "open", high, low, "close", volume)
    GROUP BY ALL""",
    f"{FILE_DECODED_CTES},\n{ARCHIVE_DECODED_CTES},\n{SOURCE_TICKS_CTE}",
)
