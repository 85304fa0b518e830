"""Answers from stored sums and from stream state, against computing them from the ticks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_golden import message
from tickwise.operators import aggregates
from tickwise.plans import windows
from tickwise.schemas import FILE_LINE_SCHEMA, MESSAGE_SCHEMA
from tickwise.streaming import runs

UTC = dt.timezone.utc


def test_looking_into_a_stopped_job_leaves_it_resumable(spark, small, scratch):
    """The job goes on to the same windows whether or not somebody has looked."""
    held = runs.unfinished_windows_of_stopped_job(spark, small, scratch).persist()
    published = spark.read.parquet(f"{scratch}/moving_average")
    keys = ["window_start", "symbol"]
    assert held.count() > 0
    assert held.select(keys).intersect(published.select(keys)).count() == 0
    arrived = windows.topic_ticks(spark, small, keep=("timestamp",)).filter(F.col("timestamp") < F.lit(runs.STOPPED_AT))
    assert held.count() + published.count() == aggregates.moving_average(arrived).count()
    again = runs.unfinished_windows_of_stopped_job(spark, small, scratch)
    assert again.exceptAll(held).count() == held.exceptAll(again).count() == 0


def test_feeds_match_once_across_a_restart(spark, scratch):
    """Made-up ticks: equal, changed and absent in the topic, a repeated line, and one still too new to tell."""
    tick = lambda symbol, time, close=2: (symbol, f"2024-01-01 {time}", 1, close, 3, 1, 5)
    parts = [
        ([tick("A", "10:00:00"), tick("A", "10:00:00", 9), tick("B", "10:01:00")], [tick("A", "10:00:00"), tick("A", "10:00:00"), tick("C", "10:01:30")]),
        ([tick("Z", "10:30:00")], [tick("B", "10:31:00", 7), tick("Z", "10:30:00", 8), tick("Z", "10:20:00")]),
    ]
    expected = [{(1, "confirmed", 2), (2, "confirmed", 2)}, {(1, "confirmed", 2), (2, "confirmed", 2), (3, "missing", 0), (6, "missing", 0)}]
    line = 0
    for number, ((topic, files), want) in enumerate(zip(parts, expected)):
        rows = [message(10 * number + i, t) for i, t in enumerate(topic)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/feed/tick_messages.parquet")
        values = [("f", line + i + 1, message(0, t)[4]) for i, t in enumerate(files)]
        line += len(files)
        spark.createDataFrame(values, FILE_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/feed/tick_file_lines.parquet")
        found = runs.live_feed_match_job(spark, f"{scratch}/feed", f"{scratch}/out").collect()
        assert len(found) == len(want)
        assert {(r["line_no"], r["status"], r["topic_ticks"]) for r in found} == want
