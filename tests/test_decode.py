"""Decoding rules: one message per rule, and agreement with a plain-Python statement of them."""

from __future__ import annotations

import datetime
import time

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.strict_json import classify
from tickwise.operators.decoding import decode_archive, decode_file_lines, decode_messages
from tickwise.schemas import FILE_LINE_SCHEMA, MESSAGE_SCHEMA

# Made-up messages for the test, one per accept or reject rule.
CASES = [
    ('{"symbol":"A","timestamp":"2024-01-01 10:00:00","priceData":{"close":1.5,"open":1}}', None),
    ('{"symbol":"A","timestamp":"2024-01-01 10:00:00","priceData":{"close":"1.5"}}', None),
    ('{"symbol":"A","timestamp":"2024-01-01 10:00:00","priceData":{"close":null}}', None),
    ('{"timestamp":"2024-01-01 10:00:00","priceData":{"close":1}}', None),
    ('{"symbol":"A","timestamp":"2024-01-01 10:00:00","priceData":{"volume":-5}}', None),
    ('  {"symbol":"A","timestamp":"2024-01-01T10:00:00.5+01:00","priceData":{}}  ', None),
    ('{"symbol":"A","x":1,"priceData":{"close":1}}', "unknown_field"),
    ('{"symbol":"A","priceData":{"bid":1}}', "unknown_field"),
    ('{"Symbol":"A","priceData":{"close":1}}', "unknown_field"),
    ('{"symbol":"A"}', "no_price"),
    ('{"symbol":"A","priceData":null}', "no_price"),
    ('{"symbol":"A","priceData":[1]}', "no_price"),
    ('{"symbol":"A","priceData":{"close":"abc"}}', "bad_number"),
    ('{"symbol":"A","priceData":{"close":"NaN"}}', "bad_number"),
    ('{"symbol":"A","priceData":{"close":"Infinity"}}', "bad_number"),
    ('{"symbol":"A","priceData":{"close":1e17}}', "bad_number"),
    ('{"symbol":"A","priceData":{"close":true}}', "bad_number"),
    ('{"symbol":"A","priceData":{"close":" 1.5"}}', "bad_number"),
    ('{"symbol":', "malformed"),
    ('[{"symbol":"A"}]', "malformed"),
    ("null", "malformed"),
    ("42", "malformed"),
    ("ok", "malformed"),
    ("{}x", "malformed"),
    ('{"a":1}] x', "malformed"),
    ('{"symbol":"A"} {"symbol":"B"}', "malformed"),
    ("{'symbol':'A','priceData':{'close':1}}", "malformed"),
    ('{"symbol":"A","priceData":{"close":NaN}}', "malformed"),
    ("", "empty"),
    ("   ", "empty"),
    (None, "empty"),
    ('{"symbol":"A","priceData":{"close":1}}', "bad_time"),
    ('{"symbol":"A","timestamp":"2026-02-30 10:00:00","priceData":{"close":1}}', "bad_time"),
    ('{"symbol":"A","timestamp":"2026-03-02 24:00:00","priceData":{"close":1}}', "bad_time"),
    ('{"symbol":"A","timestamp":"03/02/2026 10:00:00","priceData":{"close":1}}', "bad_time"),
    ('{"symbol":"A","timestamp":1772557675339,"priceData":{"close":1}}', "bad_time"),
    ('{"symbol":"A","timestamp":"2026-03-02 10:00:00+0100","priceData":{"close":1}}', "bad_time"),
]


def _messages(spark, values):
    rows = [("t", 0, i, None, v, datetime.datetime(2024, 1, 1), 1) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_each_rule(spark):
    decoded = decode_messages(_messages(spark, [v for v, _ in CASES])).orderBy("offset").collect()
    for row, (value, expected) in zip(decoded, CASES):
        assert row.reason == expected, value


def test_accepted_values(spark):
    row = decode_messages(
        _messages(spark, ['{"symbol":" a ","timestamp":"2024-01-01T10:00:00.123456789+01:30","priceData":{"close":"12.5","high":3}}'])
    ).collect()[0]
    assert row.reason is None
    assert row.symbol == " a "
    assert row.ts.replace(tzinfo=None) == datetime.datetime(2024, 1, 1, 8, 30, 0, 123456)
    assert (row.open, row.high, row.low, row.close, row.volume) == (0.0, 3.0, 0.0, 12.5, 0.0)


def test_arrival_time_mode_ignores_payload_time(spark):
    decoded = decode_messages(_messages(spark, ['{"symbol":"A","priceData":{"close":1}}']), payload_time=False)
    row = decoded.collect()[0]
    assert row.reason is None and row.ts is not None


@pytest.mark.parametrize("folder_fixture", ["odd", "medium"])
def test_agrees_with_plain_python(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    values = [r[0] for r in duckdb.sql(f"SELECT value FROM '{folder}/tick_messages.parquet'").fetchall()]
    decoded = decode_messages(_messages(spark, values)).orderBy("offset").collect()
    for row, value in zip(decoded, values):
        reason, tick = classify(value)
        assert (row.reason or "ok") == reason, value
        if tick:
            symbol, instant, prices = tick
            assert row.symbol == symbol
            assert row.ts.replace(tzinfo=None) == instant
            assert all(getattr(row, k) == v for k, v in prices.items())


def test_file_lines_are_cleaned_before_decoding(spark):
    good = '{"symbol":"A","timestamp":"2024-01-01 10:00:00","priceData":{"close":1}}'
    # Made-up landed lines: byte-order mark, carriage return, blank and comment lines.
    lines = [("f", 1, "﻿" + good + "\r"), ("f", 2, "\r"), ("f", 3, "   "), ("f", 4, "# header"), ("f", 5, " " + good + " ")]
    decoded = decode_file_lines(spark.createDataFrame(lines, FILE_LINE_SCHEMA)).orderBy("line_no").collect()
    assert [(r.line_no, r.reason) for r in decoded] == [(1, None), (4, "malformed"), (5, None)]


def test_archive_rows(spark):
    rows = [
        ("A", "2026-02-23 08:45:08", (3.44, 3.5, None, 3.4, 400.0)),
        ("A", None, (1.0, 1.0, 1.0, 1.0, 1.0)),
        ("A", "2026-02-23T08:45:08Z", None),
        (None, "N/A", (1.0, 1.0, 1.0, 1.0, 1.0)),
    ]
    archive = spark.createDataFrame(
        rows, "symbol string, timestamp string, priceData struct<close:float,high:float,low:float,open:float,volume:float>"
    )
    decoded = decode_archive(archive).collect()
    assert [r.reason for r in decoded] == [None, "bad_time", "no_price", "bad_time"]
    first = decoded[0]
    assert first.close == float(np.float32(3.44))
    assert first.low == 0.0


def test_decode_parses_once(spark):
    """The message parse appears once in the optimized plan, even with a filter on reason."""
    ticks = decode_messages(_messages(spark, [v for v, _ in CASES])).filter(F.col("reason").isNull())
    plan = ticks._jdf.queryExecution().executedPlan().toString()
    assert plan.count(" AS _msg#") == 1
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_fail_mode_stops_at_a_bad_message(spark):
    good = '{"symbol":"A","timestamp":"2024-01-01 10:00:00","priceData":{"close":1}}'
    assert decode_messages(_messages(spark, [good]), on_error="fail").count() == 1
    with pytest.raises(Exception, match="undecodable tick message at t/0/1: malformed"):
        decode_messages(_messages(spark, [good, "{"]), on_error="fail").collect()


def test_messages_are_dealt_out_only_when_the_session_says_so(spark):
    from tickwise.functions.decode import DECODE_PARTITIONS_KEY, spread

    messages = _messages(spark, [v for v, _ in CASES]).coalesce(1)
    assert spread(messages) is messages
    spark.conf.set(DECODE_PARTITIONS_KEY, "6")
    try:
        assert spread(messages).rdd.getNumPartitions() == 6
    finally:
        spark.conf.unset(DECODE_PARTITIONS_KEY)


def test_numbers_as_shortest_plain_decimals(spark):
    from pyspark.sql import functions as F

    from tickwise.functions.text import plain_number

    cases = {
        300.0: "300.0", 12.34: "12.34", 0.0: "0.0", 1.2e-22: "0.00000000000000000000012", 1e7: "10000000.0",
        -1.5e-5: "-0.000015", 123456789.125: "123456789.125", 9.007199254740993e15: "9007199254740992.0", -2.5e9: "-2500000000.0",
    }
    rows = spark.createDataFrame([(v,) for v in cases], "v double").select("v", plain_number(F.col("v")).alias("text"))
    assert {row["v"]: row["text"] for row in rows.collect()} == cases


def test_archive_load_quarantines_the_rest(spark, odd, scratch):
    from tickwise.plans.history import archive_ticks_load, read_split
    from tickwise.sources.tables import read_archive

    ticks = archive_ticks_load(spark, odd, f"{scratch}/archive")
    quarantine = read_split(spark, f"{scratch}/archive", "quarantine")
    assert ticks.count() + quarantine.count() == read_archive(spark, odd).count()
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {"bad_time", "no_price"}


def test_numbers_without_exponent_take_no_detour(spark):
    """Ordinary prices must not cost more than those written with an exponent."""
    from tickwise.functions.text import plain_number

    def seconds(value) -> float:
        times = []
        for _ in range(3):
            started = time.perf_counter()
            spark.range(0, 400_000, 1, 4).select(F.sum(F.length(plain_number(value)))).collect()
            times.append(time.perf_counter() - started)
        return min(times)

    assert seconds(F.col("id") / 100 + 1) < seconds((F.col("id") + 1) * 1e9)
