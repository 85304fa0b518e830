"""Model jobs by their purpose, result invariants, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.operators import aggregates
from tickwise.operators.decoding import decode_ticks
from tickwise.plans import trading, windows
from tickwise.schemas import MESSAGE_SCHEMA
from tickwise.sources.tables import read_messages
from tickwise.streaming import jobs


def land_ticks(spark, folder: str, ticks: list[tuple[str, float, float, float]]) -> None:
    """Store made-up ticks (symbol, seconds after the start, close, volume) as a topic."""
    start, rows = dt.datetime(2024, 1, 1, 10), []
    for i, (symbol, seconds, close, volume) in enumerate(ticks):
        time = start + dt.timedelta(seconds=seconds)
        bar = f'"open":{close},"high":{close},"low":{close},"close":{close},"volume":{volume}'
        value = f'{{"symbol":"{symbol}","timestamp":"{time.isoformat(sep=" ", timespec="seconds")}","priceData":{{{bar}}}}}'
        rows.append(("prices", 0, i, symbol, value, time, 1))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{folder}/tick_messages.parquet")


def test_results_ignore_row_order_and_partitioning(spark, odd):
    messages = read_messages(spark, odd)
    shuffled = messages.orderBy(F.rand(seed=3)).repartition(7)
    first = aggregates.moving_average(decode_ticks(messages))
    second = aggregates.moving_average(decode_ticks(shuffled))
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_window_counts_twice_the_ticks(spark, odd):
    ticks = decode_ticks(read_messages(spark, odd))
    total = aggregates.moving_average(ticks).agg(F.sum("n")).first()[0]
    assert total == 2 * ticks.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_moving_average_plan(spark, odd):
    plan = _plan(windows.moving_average(spark, odd))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "ReadSchema: struct<value:string>" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "HashAggregate" in plan


def test_max_profit_plan_has_two_shuffles(spark, odd):
    plan = _plan(windows.max_profit_symbol(spark, odd))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "EvalPython" not in plan


def test_sum_and_counts_partial_aggregate_before_shuffle(spark, odd):
    plan = _plan(windows.average_profit(spark, odd))
    assert "partial_sum" in plan and "partial_count" in plan


def test_panes_fan_out_to_windows_after_the_shuffle(spark, odd):
    """What is shuffled is one row per pane, not one per window that holds it."""
    panes = aggregates.pane_sums(decode_ticks(read_messages(spark, odd))).localCheckpoint()
    plan = _plan(aggregates.windows_from_panes(panes, [10, 30, 60]))
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")


def test_windows_are_differences_of_running_sums(spark, odd):
    """No pane is copied to every window that holds it, to be added up there."""
    panes = aggregates.pane_sums(decode_ticks(read_messages(spark, odd))).localCheckpoint()
    assert "HashAggregate" not in _plan(aggregates.windows_from_panes(panes, [10, 30, 60]))


def test_repeated_panes_count_as_often_as_they_are_stored(spark, odd):
    panes = aggregates.pane_sums(decode_ticks(read_messages(spark, odd))).localCheckpoint()
    columns = ("window_minutes", "window_start", "window_end", "symbol")
    once = aggregates.windows_from_panes(panes, [10, 60]).select(*columns, F.col("n") * 2, F.col("sum_close.whole") * 2)
    twice = aggregates.windows_from_panes(panes.unionAll(panes), [10, 60]).select(*columns, "n", F.col("sum_close.whole") * 1)
    assert once.count() == twice.count() > 0
    assert once.exceptAll(twice).count() == 0


def test_ticks_are_dealt_out_before_they_are_sorted_by_position(spark, odd):
    """A task sorts a share set by the number of partitions, not all ticks of the files it reads."""
    ticks = decode_ticks(read_messages(spark, odd))
    plan = _plan(jobs.window_sums(ticks, measures=jobs.bar_measures()))
    below = plan[plan.rindex("Sort [") :]
    assert "SortAggregate" not in below and "Exchange hashpartitioning(symbol" in below


def test_crossover_shuffles_panes_and_not_the_windows_that_hold_them(spark, odd):
    plan = _plan(trading.crossover_backtest(spark, odd))
    assert plan.count("Exchange") == 2 and plan.index("Generate explode") < plan.index("Exchange")


@pytest.mark.parametrize(
    "job,sql",
    [
        (windows.daily_ohlcv_bars, windows.DAILY_OHLCV_BARS_SQL),
        (windows.hourly_activity_profile, windows.HOURLY_ACTIVITY_PROFILE_SQL),
        (windows.daily_trend_fit, windows.DAILY_TREND_FIT_SQL),
        (windows.moving_average, windows.MOVING_AVERAGE_SQL),
    ],
)
def test_results_do_not_depend_on_session_time_zone(spark, small, job, sql):
    """Jobs built in a session far from UTC give the UTC results (plans fix their zone when built)."""
    from tests.frames import compare, duckdb_frame

    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        result = job(spark, small)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert not compare(result, duckdb_frame(sql, small))
