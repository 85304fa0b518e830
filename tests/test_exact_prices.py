"""Prices with more than ten decimals, against exact fractions."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tickwise.functions import exact
from tickwise.plans import trading, windows
from tickwise.schemas import MESSAGE_SCHEMA
from tickwise.streaming import runs


def fraction(price: float) -> Fraction:
    return Fraction(Decimal(repr(price)))


PRICES = [0.0, 1e-12, -3e-12, 1.25, 9.999999999999999e15, 1234567.123456789, 0.1234567890123456, 1.000000000012345, 5e-20, -0.30000000000000004]


def test_sums_and_differences(spark):
    rows = [(i % 3, price) for i, price in enumerate(PRICES * 3)]
    frame = spark.createDataFrame(rows, "k int, price double")
    sums = frame.groupBy("k").agg(exact.exact_sum("price").alias("total"), F.count(F.lit(1)).alias("n"))
    for k, mean in sums.select("k", exact.exact_mean(F.col("total"), F.col("n"))).collect():
        prices = [fraction(price) for of, price in rows if of == k]
        assert mean == pytest.approx(float(sum(prices) / len(prices)), rel=1e-15, abs=0)
    gap = exact.as_double(exact.exact_difference(exact.exact_price(F.col("a")), exact.exact_price(F.col("b"))))
    pairs = [(a, b) for a in PRICES for b in PRICES]
    for a, b, got in spark.createDataFrame(pairs, "a double, b double").select("a", "b", gap).collect():
        assert got == pytest.approx(float(fraction(a) - fraction(b)), rel=1e-15, abs=0)


def test_means_compare_without_rounding(spark):
    draw, rows = random.Random(1), []
    for _ in range(300):
        scale = draw.choice([1.0, 1e-12, 1e-15, 1e9, 6e-11])
        a, b = (round(draw.choice([1.1, 1.2, 2.0]) * scale, 30) for _ in range(2))
        rows.append((a, draw.choice([1, 3, 7]), b, draw.choice([1, 3, 7])))
    frame = spark.createDataFrame(rows, "a double, n_a long, b double, n_b long")
    price = lambda name: exact.exact_price(F.col(name))
    sign = exact.compare_means(price("a"), F.col("n_a"), price("b"), F.col("n_b"))
    for a, n_a, b, n_b, got in frame.select("*", sign).collect():
        gap = fraction(a) / n_a - fraction(b) / n_b
        assert got == (gap > 0) - (gap < 0)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory) -> list[str]:
    """The same made-up ticks twice; the second time all prices are 10**12 times smaller."""
    draw, start, folders = random.Random(2), dt.datetime(2024, 1, 1, 10), []
    ticks = [(draw.choice(["AA", "AB", "BC"]), start + dt.timedelta(seconds=s), draw.randint(1, 99), draw.randint(1, 99)) for s in range(0, 14_400, 45)]
    for power in ("", "e-12"):
        folders.append(str(tmp_path_factory.mktemp("scaled")))
        rows = []
        for i, (symbol, time, opened, closed) in enumerate(ticks):
            bar = f'{{"open":{opened}{power},"close":{closed}{power},"high":1,"low":0,"volume":1}}'
            rows.append(("prices", 0, i, symbol, f'{{"symbol":"{symbol}","timestamp":"{time}","priceData":{bar}}}', time, 1))
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{folders[-1]}/tick_messages.parquet")
    return folders


@pytest.mark.parametrize("job, scaled", [
    (windows.moving_average, ["avg_close"]),
    (windows.max_profit_symbol, ["avg_profit"]),
    (windows.multi_window_moving_average, ["avg_close"]),
    (runs.moving_average_job, ["avg_close"]),
    (runs.relative_strength_index_job, []),
    (trading.crossover_backtest, ["buy_price", "sell_price", "profit"]),
])
def test_tiny_prices_change_nothing_but_the_scale(spark, feeds, job, scaled):
    usual, tiny = (job(spark, folder) for folder in feeds)
    place = [c for c in usual.columns if c not in scaled]
    rows = [sorted(frame.select(*[c for c in place if c != "rsi"], *scaled, *[c for c in place if c == "rsi"]).collect(), key=str) for frame in (usual, tiny)]
    assert len(rows[0]) == len(rows[1]) > 0
    for a, b in zip(*rows):
        for name in usual.columns:
            factor = 1e12 if name in scaled else 1
            assert (a[name] == b[name]) if a[name] is None or not isinstance(a[name], float) else a[name] == pytest.approx(b[name] * factor, rel=1e-9)
