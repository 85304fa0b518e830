"""Hand-computed results on eight ticks around window edges, a tie and a quiet symbol."""

from __future__ import annotations

import datetime as dt

import pytest

from tickwise.plans import series, windows
from tickwise.schemas import MESSAGE_SCHEMA

# Made-up ticks for the test: (symbol, time, open, high, low, close, volume).
TICKS = [
    ("AAA", "2024-01-01 10:00:00", 10, 13, 9, 12, 100),
    ("BBB", "2024-01-01 10:01:00", 20, 22, 19, 21, 50),
    ("AAA", "2024-01-01 10:04:59", 12, 15, 11, 14, 200),
    ("AAA", "2024-01-01 10:05:00", 14, 14, 12, 13, 150),
    ("BBB", "2024-01-01 10:07:00", 21, 27, 21, 26, 70),
    ("CCC", "2024-01-01 10:09:00", 5, 5, 3, 4, 500),
    ("BBB", "2024-01-01 10:10:00", 26, 26, 23, 24, 30),
    ("CCC", "2024-01-01 10:12:00", 4, 4, 2, 2, 10),
]

# start, symbol, n, sum_open, sum_close, avg_close, avg_profit, total_volume, max_high, min_low, winner
EXPECTED = [
    ("09:55", "AAA", 2, 22, 26, 13.0, 2.0, 300, 15, 9, True),
    ("09:55", "BBB", 1, 20, 21, 21.0, 1.0, 50, 22, 19, False),
    ("10:00", "AAA", 3, 36, 39, 13.0, 1.0, 450, 15, 9, False),
    ("10:00", "BBB", 2, 41, 47, 23.5, 3.0, 120, 27, 19, True),
    ("10:00", "CCC", 1, 5, 4, 4.0, -1.0, 500, 5, 3, False),
    ("10:05", "AAA", 1, 14, 13, 13.0, -1.0, 150, 14, 12, False),
    ("10:05", "BBB", 2, 47, 50, 25.0, 1.5, 100, 27, 21, True),
    ("10:05", "CCC", 2, 9, 6, 3.0, -1.5, 510, 5, 2, False),
    ("10:10", "BBB", 1, 26, 24, 24.0, -2.0, 30, 26, 23, True),
    ("10:10", "CCC", 1, 4, 2, 2.0, -2.0, 10, 4, 2, False),
]


def message(i: int, tick) -> tuple:
    symbol, time, o, h, l, c, v = tick
    value = (
        f'{{"symbol":"{symbol}","timestamp":"{time}","priceData":'
        f'{{"open":{o},"high":{h},"low":{l},"close":{c},"volume":{v}}}}}'
    )
    arrival = dt.datetime.fromisoformat(time) + dt.timedelta(seconds=1)
    return ("prices", 0, i, symbol, value, arrival, 1)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("golden")
    rows = [message(i, t) for i, t in enumerate(TICKS)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(str(folder / "tick_messages.parquet"))
    return str(folder)


def start(hhmm: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-01 {hhmm}:00")


def by_key(rows, *fields):
    return {(r.window_start.replace(tzinfo=None), r.symbol): tuple(getattr(r, f) for f in fields) for r in rows}


def test_moving_average(spark, golden):
    got = by_key(windows.moving_average(spark, golden).collect(), "avg_close", "n")
    assert got == {(start(s), sym): (avg, n) for s, sym, n, _, _, avg, *_ in EXPECTED}


def test_average_profit(spark, golden):
    got = by_key(windows.average_profit(spark, golden).collect(), "avg_profit", "n")
    assert got == {(start(s), sym): (p, n) for s, sym, n, _, _, _, p, *_ in EXPECTED}


def test_window_reduce(spark, golden):
    got = by_key(windows.window_reduce(spark, golden).collect(), "total_volume", "max_high", "min_low", "n")
    assert got == {(start(s), sym): (tv, hi, lo, n) for s, sym, n, _, _, _, _, tv, hi, lo, _ in EXPECTED}


def test_max_profit_symbol_ties_and_negative_windows(spark, golden):
    got = {r.window_start.replace(tzinfo=None): (r.symbol, r.avg_profit) for r in windows.max_profit_symbol(spark, golden).collect()}
    assert got == {start(s): (sym, p) for s, sym, _, _, _, _, p, *rest in EXPECTED if rest[-1]}


def test_window_bounds(spark, golden):
    rows = windows.window_assignment(spark, golden).collect()
    assert len(rows) == 2 * len(TICKS)
    for r in rows:
        assert r.window_start <= r.ts < r.window_end
        assert r.window_end - r.window_start == dt.timedelta(minutes=10)


def test_idle_symbol_gets_zero_row(spark, golden):
    rows = windows.moving_average_with_idle(spark, golden).collect()
    quiet = [(r.window_start.replace(tzinfo=None), r.symbol, r.avg_close, r.n) for r in rows if r.n == 0]
    assert quiet == [(start("10:10"), "AAA", None, 0)]
    assert len(rows) == len(EXPECTED) + 1


def test_top_k_and_rank(spark, golden):
    top = windows.top_k_profit_symbols(spark, golden, k=2).collect()
    ten = sorted((r.position, r.symbol) for r in top if r.window_start.replace(tzinfo=None) == start("10:10"))
    assert ten == [(1, "BBB"), (2, "CCC")]
    ranks = {(r.window_start.replace(tzinfo=None), r.symbol): r.rank for r in windows.profit_rank_per_window(spark, golden).collect()}
    assert ranks[(start("10:10"), "BBB")] == ranks[(start("10:10"), "CCC")] == 1


def test_multi_window_equals_direct_windows(spark, golden, scratch):
    multi = windows.multi_window_moving_average(spark, golden, panes_path=f"{scratch}/panes").collect()
    for minutes in (10, 30, 60):
        direct = windows.moving_average(spark, golden, size=f"{minutes} minutes").collect()
        got = {(r.window_start, r.symbol): (r.avg_close, r.n) for r in multi if r.window_minutes == minutes}
        assert got == {(r.window_start, r.symbol): (r.avg_close, r.n) for r in direct}


def test_exponential_moving_average_first_tick_is_close(spark, golden):
    rows = sorted(series.exponential_moving_average(spark, golden).collect(), key=lambda r: (r.symbol, r.ts))
    first = {}
    for r in rows:
        first.setdefault(r.symbol, r.ema)
    assert first == {"AAA": 12.0, "BBB": 21.0, "CCC": 4.0}
    a = 2 / 21
    aaa = [r.ema for r in rows if r.symbol == "AAA"]
    assert aaa[1] == pytest.approx(a * 14 + (1 - a) * 12)
