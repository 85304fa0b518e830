"""One-shot replays of the continuous jobs over a stored copy of the topic.

Each function streams the stored topic of ``folder`` through a job with an
``availableNow`` trigger (everything present, then stop), waits, and returns what the job
wrote, read back from its sink. Outputs and checkpoints go to a fresh folder under the
shared checkpoint folder unless ``output`` is given. In production the same jobs run on
``topic_stream`` with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tickwise.functions.exact import exact_mean
from tickwise.operators.decoding import DECODED_TICK_COLUMNS
from tickwise.operators.windows import DEFAULT_SLIDE, flatten_window, interval_seconds
from tickwise.plans import history, windows
from tickwise.plans.reference_sql import with_ticks
from tickwise.schemas import FILE_LINE_SCHEMA, LINE_KEY, MESSAGE_KEY, TICK_COLUMNS
from tickwise.session import run_folder
from tickwise.sources import replay
from tickwise.sources.tables import read_messages
from tickwise.sources.topic import file_line_stream, message_stream, table_stream
from tickwise.streaming import idle, jobs, matching, tables
from tickwise.streaming.inspection import unfinished_windows
from tickwise.streaming.jobs import AVAILABLE_NOW

#: Trigger of queries that run until they are stopped.
CONTINUOUS = {"processingTime": "0 seconds"}
#: Seconds to wait for the last batch count of a query that has ended.
LISTENER_SECONDS = 60


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; if one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    for query in queries:
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def process_and_stop(queries: list[StreamingQuery]) -> None:
    """Let queries that run side by side process all there is, then stop them together.

    They are taken in order, so a query comes after those whose output it reads.
    """
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def ingested(spark: SparkSession, output: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{output}/tables").filter(F.col("table") == table).drop("table")


class BatchCounts(StreamingQueryListener):
    """Appends the tick count of each micro-batch to a table as the batch ends.

    Counts come from the observed metric ``metric``, whose name must be the query's own.
    """

    def __init__(self, spark: SparkSession, metric: str, path: str):
        self.spark, self.metric, self.path = spark, metric, path
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        observed = event.progress.observedMetrics.get(self.metric)
        if observed is not None and event.progress.numInputRows:
            row = [(event.progress.batchId, observed["ticks"])]
            self.spark.createDataFrame(row, "batch_id long, ticks long").coalesce(1).write.mode("append").parquet(self.path)

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()


@contextmanager
def counted_batches(spark: SparkSession, path: str) -> Iterator[tuple[str, Callable[[StreamingQuery], bool]]]:
    """Record batch counts to ``path``; yields the metric's name and a wait for a query's last count."""
    metric = f"preview_{uuid.uuid4().hex}"
    listener = BatchCounts(spark, metric, path)
    spark.streams.addListener(listener)
    try:
        yield metric, lambda query: listener.ended[str(query.runId)].wait(LISTENER_SECONDS)
    finally:
        spark.streams.removeListener(listener)


def feed_preview_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Decode the topic, pass ticks keyed by symbol with a unit count, count ticks per batch.

    The counts are kept in ``output/batch_counts`` and add up to the rows returned.
    """
    output = output or run_folder(spark, "feed_preview_job")
    with counted_batches(spark, f"{output}/batch_counts") as (metric, counted):
        query = jobs.ingest_ticks(message_stream(spark, folder), output, AVAILABLE_NOW, observe_as=metric)
        await_all([query])
        counted(query)
    return ingested(spark, output, "ticks").select(*DECODED_TICK_COLUMNS, "n")


def tick_ingest_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Ingest the topic into a ticks table and a quarantine table; return the ticks table."""
    output = output or run_folder(spark, "tick_ingest_stream")
    await_all([jobs.ingest_ticks(message_stream(spark, folder), output)])
    return ingested(spark, output, "ticks").select(*DECODED_TICK_COLUMNS)


def analyzer(
    spark: SparkSession,
    folder: str,
    output: str,
    analyses: Callable[[DataFrame], list[StreamingQuery]],
    payload_time: bool = True,
) -> None:
    """Run an ingest of the topic and ``analyses`` of its ticks side by side until all is processed.

    The topic is read and decoded once, into ``output/preview`` with its quarantine and batch
    counts. The analyses stream from there; all queries start and stop together, and each
    resumes from its own checkpoint.
    """
    preview = f"{output}/preview"
    with counted_batches(spark, f"{preview}/batch_counts") as (metric, counted):
        ingest = jobs.ingest_ticks(message_stream(spark, folder), preview, CONTINUOUS, metric, payload_time)
        queries = [ingest]
        try:
            queries += analyses(jobs.ingested_ticks(spark, preview))
        finally:
            process_and_stop(queries)
        counted(ingest)


def _window_job(spark: SparkSession, folder: str, analysis: str, output: str | None) -> DataFrame:
    output = output or run_folder(spark, f"{analysis}_job")
    analyzer(spark, folder, output, lambda ticks: [jobs.window_job(ticks, analysis, output, CONTINUOUS)])
    return spark.read.parquet(f"{output}/{analysis}")


def moving_average_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Closed windows of the streaming moving average (10 minutes sliding by 5)."""
    return _window_job(spark, folder, "moving_average", output)


def max_profit_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Closed windows' most profitable symbol, streamed."""
    return _window_job(spark, folder, "max_profit", output)


def window_reduce_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Closed windows' volume, high and low bars per symbol, streamed."""
    return _window_job(spark, folder, "window_reduce", output)


def custom_window_reduce_job(
    spark: SparkSession, folder: str, output: str | None = None, measures: dict[str, Column] | None = None
) -> DataFrame:
    """Closed windows of any ``measures`` per symbol, streamed; by default ``jobs.bar_measures()``."""
    output = output or run_folder(spark, "custom_window_reduce_job")
    measures = jobs.bar_measures() if measures is None else measures

    def reduced(ticks: DataFrame) -> list[StreamingQuery]:
        return [jobs.append_rows(flatten_window(jobs.window_sums(ticks, measures=measures)), "measures", output, CONTINUOUS)]

    analyzer(spark, folder, output, reduced)
    return spark.read.parquet(f"{output}/measures")


def relative_strength_index_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Closed windows' relative strength index of close per symbol, streamed."""
    output = output or run_folder(spark, "relative_strength_index_job")
    analyzer(spark, folder, output, lambda ticks: [jobs.append_rows(jobs.relative_strength(ticks), "rsi", output, CONTINUOUS)])
    return spark.read.parquet(f"{output}/rsi")


def moving_average_over(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Run the moving-average job over the message files in ``source``, resuming if it ran.

    The checkpoint under ``output`` remembers which files were read, the window state and
    the watermark, so a second run only adds what is new.
    """
    messages = message_stream(spark, source, table="*")
    ticks = jobs.accepted_ticks(messages)
    await_all([jobs.window_job(ticks, "moving_average", output)])
    return spark.read.parquet(f"{output}/moving_average")


def _both_analyses(spark: SparkSession, output: str) -> DataFrame:
    """Moving averages and max profits as (analysis, window, symbol, value) rows."""
    values = {"moving_average": "avg_close", "max_profit": "avg_profit"}
    parts = [
        spark.read.parquet(f"{output}/{name}").select(
            F.lit(name).alias("analysis"), "window_start", "window_end", "symbol", F.col(value).alias("value")
        )
        for name, value in values.items()
    ]
    return parts[0].unionByName(parts[1])


def stream_fanout(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Preview, moving average and max profit from one read of the topic, run side by side."""
    output = output or run_folder(spark, "stream_fanout")
    names = ("moving_average", "max_profit")
    analyzer(spark, folder, output, lambda ticks: [jobs.window_job(ticks, name, output, CONTINUOUS) for name in names])
    return _both_analyses(spark, output)


def arrival_time_analyzer_job(
    spark: SparkSession, folder: str, output: str | None = None, start_minute: int = 3
) -> DataFrame:
    """The whole analyzer on arrival time, its windows counted from the minute the job starts.

    ``start_minute`` is that minute of the hour. Arrival times need no watermark delay.
    """
    output = output or run_folder(spark, "arrival_time_analyzer_job")
    offset = f"{start_minute * 60 % interval_seconds(DEFAULT_SLIDE)} seconds"

    def started(ticks: DataFrame) -> list[StreamingQuery]:
        return [jobs.window_job(ticks, name, output, CONTINUOUS, "0 seconds", offset) for name in ("moving_average", "max_profit")]

    analyzer(spark, folder, output, started, payload_time=False)
    return _both_analyses(spark, output)


def stream_dedupe_ticks(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """First copies of repeated ticks, streamed into a table of first copies."""
    output = output or run_folder(spark, "stream_dedupe_ticks")
    ticks = jobs.accepted_ticks(message_stream(spark, folder))
    table = f"{output}/first_copies"
    await_all([tables.first_copies_job(ticks, table, f"{output}/_checkpoints/first_copies")])
    return tables.read_first_copies(spark, table).select(*MESSAGE_KEY, *TICK_COLUMNS)


def _idle_job(spark: SparkSession, folder: str, output: str, measures: dict[str, Column], quiet: dict[str, float]) -> DataFrame:
    def completed(ticks: DataFrame) -> list[StreamingQuery]:
        rows = idle.with_quiet_windows(jobs.window_sums(ticks), measures, quiet)
        with idle.rocksdb_state(spark):
            return [jobs.append_rows(rows, "with_idle", output, CONTINUOUS)]

    analyzer(spark, folder, output, completed)
    return spark.read.parquet(f"{output}/with_idle")


def stream_idle_symbols(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Streaming moving average with quiet windows reported as ``n = 0`` rows."""
    measures = {"avg_close": exact_mean(F.col("sum_close"), F.col("n")), "n": F.col("n")}
    return _idle_job(spark, folder, output or run_folder(spark, "stream_idle_symbols"), measures, {"n": 0})


def stream_window_reduce_with_idle(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Streaming volume, high and low bars, with zero-volume rows for quiet windows."""
    output = output or run_folder(spark, "stream_window_reduce_with_idle")
    measures = {name: F.col(name) for name in ("total_volume", "max_high", "min_low", "n")}
    return _idle_job(spark, folder, output, measures, {"n": 0, "total_volume": 0.0})


#: When the replayed part of the topic begins, and the most messages that one batch takes.
REPLAY_FROM, REPLAY_BATCH = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc), 50_000


def replay_query(
    spark: SparkSession, folder: str, output: str, start: replay.Offsets | dt.datetime = REPLAY_FROM, most: int = REPLAY_BATCH
) -> StreamingQuery:
    """Start a replay of the stored topic from ``start`` into ``output``, or go on with the one there.

    ``start`` has the first offset of each topic partition, or is the arrival time to start at.
    The query runs until it is stopped; ticks and rejected messages carry their ``batch``.
    """
    messages = read_messages(spark, folder)
    if isinstance(start, dt.datetime):
        first = replay.offsets_at(messages, start)
    else:  # earlier offsets are no longer stored
        first = {key: max(start[key], at) for key, at in replay.first_offsets(messages).items() if key in start}
    checkpoint = f"{output}/_checkpoints/replay"
    ranges = replay.offset_range_stream(spark, first, replay.end_offsets(messages), most, checkpoint)
    # A batch that was noted but not finished is read again.
    left = replay.in_blocks(messages, replay.planned_offsets(spark, checkpoint, before=1) or first, most)
    return jobs.replay_ticks(ranges, left, output, checkpoint, CONTINUOUS)


def topic_replay_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    start: replay.Offsets | dt.datetime = REPLAY_FROM,
    most: int = REPLAY_BATCH,
) -> DataFrame:
    """Decode the topic again from a chosen offset in each partition, in batches of limited size."""
    output = output or run_folder(spark, "topic_replay_job")
    process_and_stop([replay_query(spark, folder, output, start, most)])
    return jobs.replayed_ticks(spark, output)


#: When the stopped job read its last message.
STOPPED_AT = dt.datetime(2026, 3, 4, 14, 30, tzinfo=dt.timezone.utc)


def unfinished_windows_of_stopped_job(
    spark: SparkSession, folder: str, output: str | None = None, stop: dt.datetime = STOPPED_AT
) -> DataFrame:
    """Run the moving-average job on what arrived before ``stop``, and list the windows it still holds."""
    output = output or run_folder(spark, "unfinished_windows_of_stopped_job")
    arrived = message_stream(spark, folder).filter(F.col("timestamp") < F.lit(stop))
    await_all([jobs.window_job(jobs.accepted_ticks(arrived), "moving_average", output)])
    return unfinished_windows(spark, f"{output}/_checkpoints/moving_average")


def live_feed_match_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Match each tick of the file feed with the topic; both are decoded first, with their quarantines."""
    output = output or run_folder(spark, "live_feed_match_job")
    lines = table_stream(spark, folder, "tick_file_lines", FILE_LINE_SCHEMA)
    await_all(
        [
            jobs.ingest_ticks(message_stream(spark, folder), f"{output}/topic"),
            matching.ingest_stored_lines(lines, f"{output}/files"),
        ]
    )
    ticks = matching.ingested_file_ticks(spark, f"{output}/files"), jobs.ingested_ticks(spark, f"{output}/topic")
    await_all([matching.match_job(*ticks, output)])
    return spark.read.parquet(f"{output}/matches")


def moving_average_table_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stream moving averages into a table updated in place by (window_start, symbol)."""
    output = output or run_folder(spark, "moving_average_table_upsert")
    ticks = jobs.accepted_ticks(message_stream(spark, folder))
    table = f"{output}/moving_average_table"
    await_all([tables.moving_average_table_job(ticks, table, f"{output}/_checkpoints/table")])
    return tables.read_moving_averages(spark, table)


def file_feed_stream_over(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Decode tick files as they land below ``landing``; resumes from the checkpoint."""
    await_all([jobs.ingest_file_lines(file_line_stream(spark, landing), output)])
    return ingested(spark, output, "ticks").select(*LINE_KEY, *TICK_COLUMNS)


# Reference statements (DuckDB) of the replays above, over the same tables. Streamed window
# jobs emit the windows a 1-minute watermark has closed: end <= greatest tick time - 1 minute.

_CLOSED = "window_end <= (SELECT max(ts) FROM ticks) - INTERVAL 1 MINUTE"

MOVING_AVERAGE_JOB_SQL = f"{windows.MOVING_AVERAGE_SQL} HAVING {_CLOSED}"
WINDOW_REDUCE_JOB_SQL = f"{windows.WINDOW_REDUCE_SQL} HAVING {_CLOSED}"
MAX_PROFIT_JOB_SQL = with_ticks(f"SELECT * FROM ({windows.MAX_PROFIT_SYMBOL_SELECT}) WHERE {_CLOSED}", windows.PROFITS_CTE)
MOVING_AVERAGE_TABLE_UPSERT_SQL = windows.MOVING_AVERAGE_SQL
STREAM_IDLE_SYMBOLS_SQL = with_ticks(
    f"SELECT * FROM ({windows.MOVING_AVERAGE_WITH_IDLE_SELECT}) WHERE {_CLOSED}", windows.AVERAGES_CTE
)
STREAM_FANOUT_SQL = with_ticks(
    f"""SELECT 'moving_average' AS analysis, window_start, window_end, symbol, avg_close AS value
    FROM averages WHERE {_CLOSED}
    UNION ALL
    SELECT 'max_profit', window_start, window_end, symbol, avg_profit FROM ({windows.MAX_PROFIT_SYMBOL_SELECT}) WHERE {_CLOSED}""",
    f"{windows.AVERAGES_CTE},\n{windows.PROFITS_CTE}",
)
TICK_INGEST_STREAM_SQL = history.DECODE_TICKS_SQL
FEED_PREVIEW_JOB_SQL = with_ticks(
    'SELECT topic, "partition", "offset", symbol, ts, "open", high, low, "close", volume, CAST(1 AS BIGINT) AS n FROM ticks'
)
STREAM_DEDUPE_TICKS_SQL = with_ticks(
    """SELECT f.topic AS topic, f."partition" AS "partition", f."offset" AS "offset",
    symbol, ts, "open", high, low, "close", volume
    FROM (SELECT symbol, ts, "open", high, low, "close", volume,
            arg_min({'topic': topic, 'partition': "partition", 'offset': "offset"}, ("timestamp", "partition", "offset")) AS f
          FROM ticks GROUP BY symbol, ts, "open", high, low, "close", volume)"""
)
STREAM_WINDOW_REDUCE_WITH_IDLE_SQL = with_ticks(
    f"""SELECT * FROM (
      SELECT g.window_start, g.window_start + INTERVAL 10 MINUTE AS window_end, g.symbol,
        coalesce(b.total_volume, 0.0) AS total_volume, b.max_high, b.min_low, coalesce(b.n, 0) AS n
      FROM (SELECT s.symbol, unnest(generate_series(s.first_start, l.last_start, INTERVAL 5 MINUTE)) AS window_start
            FROM (SELECT symbol, min(window_start) AS first_start FROM bars GROUP BY symbol) s,
                 (SELECT max(window_start) AS last_start FROM bars) l) g
      LEFT JOIN bars b ON b.symbol IS NOT DISTINCT FROM g.symbol AND b.window_start = g.window_start) WHERE {_CLOSED}""",
    f"""bars AS (SELECT window_start, symbol, sum(volume) AS total_volume, max(high) AS max_high, min(low) AS min_low,
        count(*) AS n FROM {windows.sliding_windows('ticks')} GROUP BY ALL)""",
)
CUSTOM_WINDOW_REDUCE_JOB_SQL = with_ticks(
    f"""SELECT window_start, window_end, symbol, arg_min("open", (ts, topic, "partition", "offset")) AS first_open,
    arg_max("close", (ts, topic, "partition", "offset")) AS last_close, sum("close" * volume) AS turnover,
    max(high - low) AS max_range, count(*) AS n FROM {windows.sliding_windows('ticks')}
    GROUP BY window_start, window_end, symbol HAVING {_CLOSED}"""
)
RELATIVE_STRENGTH_INDEX_JOB_SQL = with_ticks(
    f"""SELECT window_start, window_end, symbol, CASE WHEN sum(abs(change)) > 0
      THEN 100 * sum(greatest(change, 0)) / sum(abs(change)) END AS rsi, count(*) AS n
    FROM (SELECT *, CAST("close" AS DECIMAL(27,10)) - lag(CAST("close" AS DECIMAL(27,10)))
            OVER (PARTITION BY window_start, symbol ORDER BY ts, topic, "partition", "offset") AS change
          FROM {windows.sliding_windows('ticks')})
    GROUP BY window_start, window_end, symbol HAVING {_CLOSED}"""
)
ARRIVAL_TIME_ANALYZER_JOB_SQL = with_ticks(
    """SELECT 'moving_average' AS analysis, window_start, window_end, symbol, closed / n AS value FROM sums
    WHERE window_end <= (SELECT max(ts) FROM arrival_ticks)
    UNION ALL
    SELECT 'max_profit', window_start, window_end, symbol, profit / n FROM (
      SELECT * FROM sums QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY profit / n DESC, symbol ASC NULLS FIRST) = 1)
    WHERE window_end <= (SELECT max(ts) FROM arrival_ticks)""",
    f"""shifted AS (SELECT * REPLACE (ts - INTERVAL 3 MINUTE AS ts) FROM arrival_ticks),
    sums AS (SELECT window_start + INTERVAL 3 MINUTE AS window_start, window_end + INTERVAL 3 MINUTE AS window_end, symbol,
        CAST(sum(CAST("close" AS DECIMAL(27,10))) AS DOUBLE) AS closed,
        CAST(sum(CAST("close" AS DECIMAL(27,10))) - sum(CAST("open" AS DECIMAL(27,10))) AS DOUBLE) AS profit, count(*) AS n
      FROM {windows.sliding_windows('shifted')} GROUP BY window_start, window_end, symbol)""",
)
UNFINISHED_WINDOWS_SQL = with_ticks(
    f"""SELECT window_start, window_end, symbol, CAST(sum(CAST("close" AS DECIMAL(27,10))) AS DOUBLE) AS sum_close, count(*) AS n
    FROM {windows.sliding_windows('arrived')} GROUP BY window_start, window_end, symbol
    HAVING window_end > (SELECT max(ts) FROM arrived) - INTERVAL 1 MINUTE""",
    """arrived AS (SELECT * FROM ticks WHERE "timestamp" < TIMESTAMP '2026-03-04 14:30:00')""",
)
LIVE_FEED_MATCH_JOB_SQL = with_ticks(
    """SELECT f.path, f.line_no, f.symbol, f.ts, f."close",
      CASE WHEN count(t.ts) = 0 THEN 'missing' WHEN count(*) FILTER (WHERE t."open" = f."open" AND t.high = f.high
        AND t.low = f.low AND t."close" = f."close" AND t.volume = f.volume) > 0 THEN 'confirmed' ELSE 'conflicting' END AS status,
      count(t.ts) AS topic_ticks
    FROM file_ticks f LEFT JOIN ticks t ON t.symbol IS NOT DISTINCT FROM f.symbol AND t.ts = f.ts
    WHERE f.ts <= date_trunc('milliseconds', least((SELECT max(ts) FROM ticks), (SELECT max(ts) FROM file_ticks)) - INTERVAL 1 MINUTE)
    GROUP BY f.path, f.line_no, f.symbol, f.ts, f."close", f."open", f.high, f.low, f.volume""",
    history.FILE_DECODED_CTES,
)
