"""Batch jobs over each symbol's ticks in time order, and merges into keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import series
from tickwise.operators.aggregates import moving_average as moving_average_of
from tickwise.plans import history
from tickwise.plans.history import source_ticks
from tickwise.plans.reference_sql import sliding_windows, with_ticks
from tickwise.plans.windows import topic_ticks
from tickwise.schemas import TICK_COLUMNS
from tickwise.session import run_folder
from tickwise.sources.store import written
from tickwise.streaming import tables
from tickwise.streaming.runs import moving_average_table_upsert


def exponential_moving_average(spark: SparkSession, folder: str, span: int = 20) -> DataFrame:
    """Per tick, its symbol's exponential moving average of close (N = 20), in time order."""
    return series.exponential_moving_average(topic_ticks(spark, folder), span)


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and UTC day, the largest fall of close from a running peak."""
    return series.max_drawdown(topic_ticks(spark, folder))


def ticks_table_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge the topic's ticks into a table keyed by (symbol, ts) and return the table.

    The whole topic is one batch here. Later batches, in arrival order, merge into the same
    table, and merging a batch again changes nothing.
    """
    table = f"{output or run_folder(spark, 'ticks_table_upsert')}/ticks"
    tables.merge_ticks(spark, topic_ticks(spark, folder, keep=("timestamp",)), table)
    return tables.read_merged_ticks(spark, table)


def history_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Moving averages over the whole deduplicated history: archive, topic and files.

    Each distinct tick counts once, however many sources or copies carry it.
    """
    distinct_ticks = source_ticks(spark, folder).select(*TICK_COLUMNS).distinct()
    return moving_average_of(distinct_ticks)


def backfill_moving_average(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Backfill the moving-average results table that the stream fills, from all history.

    The stream runs first and fills the table; the backfill then writes every window of
    the history, replacing keys the stream had written. Returns the table.
    """
    output = output or run_folder(spark, "backfill_moving_average")
    moving_average_table_upsert(spark, folder, output)
    table = f"{output}/moving_average_table"
    # The merge reads its rows several times.
    averages = written(history_moving_average(spark, folder), "history-averages")
    tables.upsert_moving_averages(spark, averages, table)
    return tables.read_moving_averages(spark, table)


# Reference statements (DuckDB) of the jobs above, over the same tables.

EXPONENTIAL_MOVING_AVERAGE_SQL = with_ticks(
    """SELECT o.topic, o."partition", o."offset", o.symbol, o.ts, e.ema
    FROM ema e JOIN ordered o ON o.symbol IS NOT DISTINCT FROM e.symbol AND o.rn = e.rn""",
    """ordered AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, "partition", "offset") AS rn FROM ticks),
    ema AS (SELECT * FROM (WITH RECURSIVE steps(symbol, rn, ema) AS (
        SELECT symbol, rn, "close" FROM ordered WHERE rn = 1
        UNION ALL
        SELECT o.symbol, o.rn, (2.0 / 21) * o."close" + (1 - 2.0 / 21) * s.ema
        FROM steps s JOIN ordered o ON o.symbol IS NOT DISTINCT FROM s.symbol AND o.rn = s.rn + 1)
      SELECT * FROM steps))""",
)
MAX_DRAWDOWN_SQL = with_ticks(
    """SELECT symbol, trade_date, count(*) AS n,
    max(CASE WHEN peak > 0 THEN (peak - "close") / peak ELSE 0.0 END) AS max_drawdown
    FROM (SELECT symbol, CAST(ts AS DATE) AS trade_date, "close",
            max("close") OVER (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY ts, "partition", "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM ticks)
    GROUP BY ALL"""
)
TICKS_TABLE_UPSERT_SQL = with_ticks(
    """SELECT symbol, ts, w."open" AS "open", w.high AS high, w.low AS low, w."close" AS "close", w.volume AS volume,
    w.topic AS topic, w."partition" AS "partition", w."offset" AS "offset", versions
    FROM (SELECT symbol, ts, arg_max({'open': "open", 'high': high, 'low': low, 'close': "close", 'volume': volume,
                 'topic': topic, 'partition': "partition", 'offset': "offset", 'timestamp': "timestamp"},
                 ("timestamp", "offset", "partition")) AS w, count(*) AS versions
          FROM ticks GROUP BY symbol, ts)"""
)
BACKFILL_MOVING_AVERAGE_SQL = with_ticks(
    f"""SELECT window_start, window_end, symbol,
    CAST(sum(CAST("close" AS DECIMAL(27,10))) AS DOUBLE) / count(*) AS avg_close, count(*) AS n
    FROM {sliding_windows('(SELECT DISTINCT symbol, ts, "open", high, low, "close", volume FROM tagged)')} GROUP BY ALL""",
    f"{history.FILE_DECODED_CTES},\n{history.ARCHIVE_DECODED_CTES},\n{history.SOURCE_TICKS_CTE}",
)
