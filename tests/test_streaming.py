"""Streaming jobs: late ticks, restarts on one checkpoint, and agreement with batch jobs."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.test_golden import TICKS, message
from tickwise.plans import history, windows
from tickwise.schemas import MESSAGE_SCHEMA
from tickwise.sources.topic import message_stream
from tickwise.streaming import idle, jobs, runs
from tickwise.streaming.runs import await_all


def land(spark, folder: str, ticks, first_offset: int) -> None:
    rows = [message(first_offset + i, t) for i, t in enumerate(ticks)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run_windows(spark, source: str, output: str) -> None:
    messages = message_stream(spark, source, table="*")
    ticks = jobs.accepted_ticks(messages)
    await_all([jobs.window_job(ticks, name, output) for name in ("moving_average", "max_profit")])


def test_late_ticks_and_restart(spark, scratch):
    """Three runs on one checkpoint: a tick can miss one window and count in the next."""
    source, output = f"{scratch}/source", f"{scratch}/output"
    land(spark, source, TICKS, 0)
    run_windows(spark, source, output)
    first = spark.read.parquet(f"{output}/moving_average").collect()
    assert sorted((r.window_start.strftime("%H:%M"), r.symbol) for r in first) == [
        ("09:55", "AAA"), ("09:55", "BBB"), ("10:00", "AAA"), ("10:00", "BBB"), ("10:00", "CCC")
    ]
    # Made-up late ticks: 10:02 misses both its windows, 10:08 only its first.
    land(spark, source, [("AAA", "2024-01-01 10:02:00", 100, 200, 100, 200, 1), ("AAA", "2024-01-01 10:08:00", 10, 30, 10, 30, 1)], 100)
    run_windows(spark, source, output)
    assert spark.read.parquet(f"{output}/moving_average").count() == 5
    land(spark, source, [("ZZZ", "2024-01-01 11:00:00", 1, 1, 1, 1, 1)], 200)
    run_windows(spark, source, output)
    rows = {(r.window_start.strftime("%H:%M"), r.symbol): (r.avg_close, r.n) for r in spark.read.parquet(f"{output}/moving_average").collect()}
    assert len(rows) == 10
    assert rows[("10:05", "AAA")] == (21.5, 2)
    assert rows[("10:00", "AAA")] == (13.0, 3)
    winners = {r.window_start.strftime("%H:%M"): (r.symbol, r.avg_profit) for r in spark.read.parquet(f"{output}/max_profit").collect()}
    assert winners == {"09:55": ("AAA", 2.0), "10:00": ("BBB", 3.0), "10:05": ("AAA", 9.5), "10:10": ("BBB", -2.0)}


@pytest.fixture(scope="module")
def golden_folder(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("stream_golden")
    land(spark, str(folder / "tick_messages.parquet"), TICKS, 0)
    return str(folder)


def test_stream_equals_batch_on_closed_windows(spark, medium, scratch):
    streamed = runs.moving_average_job(spark, medium, f"{scratch}/job")
    last = windows.topic_ticks(spark, medium).agg(F.max("ts")).first()[0]
    closed = windows.moving_average(spark, medium).filter(F.col("window_end") <= F.lit(last) - F.expr("INTERVAL 1 MINUTE"))
    assert streamed.count() == closed.count() > 0
    assert streamed.exceptAll(closed).count() == 0


def test_ingest_resumes_without_loss_or_duplicates(spark, medium, scratch):
    source, output = f"{scratch}/source", f"{scratch}/output"
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{medium}/tick_messages.parquet")
    messages.filter(F.col("partition") < 4).write.parquet(source)
    await_all([jobs.ingest_ticks(message_stream(spark, source, table="*"), output)])
    messages.filter(F.col("partition") >= 4).write.mode("append").parquet(source)
    await_all([jobs.ingest_ticks(message_stream(spark, source, table="*"), output)])
    await_all([jobs.ingest_ticks(message_stream(spark, source, table="*"), output)])
    ticks = runs.ingested(spark, output, "ticks").select("topic", "partition", "offset")
    rejects = runs.ingested(spark, output, "quarantine")
    expected = history.decode_ticks_job(spark, medium, f"{scratch}/batch")
    assert ticks.count() == expected.count()
    assert ticks.exceptAll(expected.select("topic", "partition", "offset")).count() == 0
    assert ticks.count() + rejects.count() == messages.count()


def test_preview_counts_add_up(spark, golden_folder, scratch):
    rows = runs.feed_preview_job(spark, golden_folder, f"{scratch}/preview")
    counts = spark.read.parquet(f"{scratch}/preview/batch_counts")
    assert counts.agg(F.sum("ticks")).first()[0] == rows.count() == len(TICKS)
    assert {r.n for r in rows.collect()} == {1}


def test_every_batch_is_counted_however_few_reports_are_kept(spark, scratch):
    for i, tick in enumerate(TICKS):
        land(spark, f"{scratch}/source", [tick], i)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        with runs.counted_batches(spark, f"{scratch}/counts") as (metric, counted):
            messages = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/source")
            query = jobs.ingest_ticks(messages, f"{scratch}/out", observe_as=metric)
            await_all([query])
            assert counted(query)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    counts = spark.read.parquet(f"{scratch}/counts")
    assert counts.count() == counts.agg(F.sum("ticks")).first()[0] == len(TICKS)


def idle_rows(rows) -> set:
    return {(r.window_start.strftime("%H:%M"), r.symbol, r.n) for r in rows.collect()}


#: Latest tick 10:12, so windows ending by 10:11 are closed: 09:55 and 10:00.
CLOSED = {("09:55", "AAA", 2), ("09:55", "BBB", 1), ("10:00", "AAA", 3), ("10:00", "BBB", 2), ("10:00", "CCC", 1)}


def test_idle_stream_matches_batch_on_closed_windows(spark, golden_folder, scratch):
    assert idle_rows(runs.stream_idle_symbols(spark, golden_folder, scratch)) == CLOSED


def test_idle_stream_resumes_without_repeating_windows(spark, scratch):
    """The watermark closes quiet windows at the end of each run; the next run goes on from there."""
    source, output = f"{scratch}/feed/tick_messages.parquet", f"{scratch}/out"
    for i, tick in enumerate([TICKS[0], ("BBB", "2024-01-01 11:00:00", 1, 1, 1, 1, 1), ("AAA", "2024-01-01 11:30:00", 1, 1, 1, 1, 1)]):
        land(spark, source, [tick], i)
        stored = runs.stream_idle_symbols(spark, f"{scratch}/feed", output)
    rows = idle_rows(stored)
    assert stored.count() == len(rows)
    assert sorted(r for r in rows if r[2]) == [("09:55", "AAA", 1), ("10:00", "AAA", 1), ("10:55", "BBB", 1), ("11:00", "BBB", 1)]
    # The watermark ends at 11:29: AAA has every window from 09:55 to 11:15, BBB from 10:55.
    assert [sum(r[1] == s for r in rows) for s in ("AAA", "BBB")] == [17, 5]


def test_idle_state_stays_at_one_entry_per_symbol(spark, scratch):
    """A busy symbol moves the watermark on while the others keep quiet, in many batches."""
    source, output = f"{scratch}/feed/tick_messages.parquet", f"{scratch}/out"
    for i in range(6):
        hour = f"2024-01-01 {10 + i}:0"
        ticks = [("BUSY", f"{hour}{k}:00", 1, 1, 1, 1, 1) for k in range(3)] + [(f"Q{i}", f"{hour}0:30", 1, 1, 1, 1, 1)]
        land(spark, source, ticks, 10 * i)
        runs.stream_idle_symbols(spark, f"{scratch}/feed", output)
    progress = spark.read.format("statestore").option("operatorId", 0).option("stateVarName", "due").load(f"{output}/_checkpoints/with_idle")
    assert progress.count() == 6
    rows = spark.read.parquet(f"{output}/with_idle")
    assert rows.count() == rows.select("window_start", "symbol").distinct().count()
    # The watermark ends at 15:01, so the last closed window starts at 14:50; each symbol starts at x:55.
    counts = {r["symbol"]: r["count"] for r in rows.groupBy("symbol").count().collect()}
    assert counts == {"BUSY": 60, **{f"Q{i}": 60 - 12 * i for i in range(5)}}


class OneSymbol:
    """State of one symbol: a value and a set of timers that cannot be listed."""

    def __init__(self):
        self.value, self.timers = None, set()
        self.registerTimer, self.deleteTimer = self.timers.add, self.timers.remove

    def getValueState(self, name, schema):
        return self

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_next_timer_replaces_the_last_one_unlisted():
    state, processor = OneSymbol(), idle.QuietWindows(600, 300, {"n": 0})
    processor.init(state)
    counts = []
    for start in (0, 1200):
        closed = pd.DataFrame({"start": [start], "n": [5]})
        counts += [out["n"].tolist() for out in processor.handleInputRows(("AAA",), iter([closed]), None)]
        assert state.timers == {(start + 300 + 600) * 1000}
    assert counts == [[5], [0, 0, 0, 5]]


def test_partitioned_export_rewrites_one_date(spark, golden_folder, scratch):
    path = f"{scratch}/by_date"
    ticks = windows.topic_ticks(spark, golden_folder)
    history.export_by_date(ticks, path)
    history.export_by_date(ticks.limit(1), path)
    stored = spark.read.schema(history.EXPORT_SCHEMA).parquet(path)
    assert stored.count() == 1
    other = ticks.withColumn("ts", F.col("ts") + F.expr("INTERVAL 1 DAY"))
    history.export_by_date(other, path)
    assert spark.read.schema(history.EXPORT_SCHEMA).parquet(path).count() == 1 + len(TICKS)


def test_console_sink_runs_to_completion(spark, golden_folder):
    ticks = jobs.accepted_ticks(message_stream(spark, golden_folder))
    query = jobs.console(jobs.moving_average_rows(jobs.window_sums(ticks)), jobs.AVAILABLE_NOW)
    await_all([query])
    assert query.exception() is None
    assert sum(p["numInputRows"] for p in query.recentProgress) == len(TICKS)


def test_pane_roll_up_equals_direct_windows(spark, golden_folder, medium, scratch):
    for folder in (golden_folder, medium):
        ticks = jobs.accepted_ticks(message_stream(spark, folder))
        name = f"panes_{abs(hash(folder))}"
        query = (
            jobs.moving_average_rows(jobs.pane_window_sums(ticks, "30 minutes"))
            .writeStream.format("memory")
            .queryName(name)
            .outputMode("append")
            .option("checkpointLocation", f"{scratch}/{name}")
            .trigger(availableNow=True)
            .start()
        )
        await_all([query])
        rolled = spark.table(name)
        direct = windows.moving_average(spark, folder, size="30 minutes")
        assert rolled.count() > 0
        assert rolled.exceptAll(direct).count() == 0


def test_kafka_subscription_options():
    from tickwise.sources.topic import kafka_options

    options = kafka_options("broker:9092", "prices", starting_offsets="earliest", max_offsets_per_trigger=1000, min_partitions=64)
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "prices",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
    }
    assert not any(key.startswith(("group.id", "kafka.group.id", "key.deserializer", "enable.auto.commit")) for key in options)


def test_analyses_start_before_anything_is_ingested(spark, golden_folder, scratch):
    rows = runs.stream_fanout(spark, golden_folder, scratch)
    assert rows.filter("analysis = 'moving_average'").count() == len(CLOSED)
    assert spark.read.parquet(f"{scratch}/preview/batch_counts").agg(F.sum("ticks")).first()[0] == len(TICKS)
    assert not spark.streams.active


def test_reduce_with_the_bar_measures_of_the_caller(spark, golden_folder, scratch):
    measures = {"total_volume": F.sum("volume"), "max_high": F.max("high"), "min_low": F.min("low")}
    custom = runs.custom_window_reduce_job(spark, golden_folder, f"{scratch}/custom", measures)
    standard = runs.window_reduce_job(spark, golden_folder, f"{scratch}/standard")
    assert custom.count() == standard.count() > 0
    assert custom.select(standard.columns).exceptAll(standard).count() == 0


def test_arrival_windows_from_a_full_hour_equal_the_batch_jobs(spark, odd, scratch):
    streamed = runs.arrival_time_analyzer_job(spark, odd, scratch, start_minute=0)
    last = windows.topic_ticks(spark, odd, payload_time=False).agg(F.max("ts")).first()[0]
    for name, job, value in (
        ("moving_average", windows.arrival_time_moving_average, "avg_close"),
        ("max_profit", windows.arrival_time_max_profit, "avg_profit"),
    ):
        batch = job(spark, odd).filter(F.col("window_end") <= F.lit(last)).select("window_start", "symbol", value)
        got = streamed.filter(F.col("analysis") == name).select("window_start", "symbol", "value")
        assert got.count() == batch.count() > 0
        assert got.exceptAll(batch).count() == 0
