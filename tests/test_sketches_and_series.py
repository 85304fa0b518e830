"""Approximate summaries within their stated bounds, and order-dependent series against pandas."""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pandas as pd
import pytest

from tickwise.plans import quality, series, sketches
from tickwise.plans.windows import topic_ticks


@pytest.fixture(scope="module")
def ticks_frame(spark, odd) -> pd.DataFrame:
    frame = topic_ticks(spark, odd, keep=("timestamp",)).toPandas()
    frame["key"] = frame["symbol"].fillna("\u0000null")
    return frame


def rank_ok(values: pd.Series, answer: float, q: float) -> bool:
    ordered = np.sort(values.to_numpy())
    n = len(ordered)
    target = math.ceil(q * n)
    positions = np.nonzero(ordered == answer)[0] + 1
    return len(positions) > 0 and np.min(np.abs(positions - target)) <= 0.01 * n


def test_close_quantiles_rank_bound(spark, odd, ticks_frame):
    result = sketches.approx_close_quantiles(spark, odd).toPandas()
    frame = ticks_frame.assign(trade_date=ticks_frame["ts"].dt.date)
    groups = dict(list(frame.groupby(["key", "trade_date"])))
    assert len(result) == len(groups)
    for row in result.itertuples():
        group = groups[(row.symbol if row.symbol is not None else "\u0000null", row.trade_date)]
        assert row.n == len(group)
        assert rank_ok(group["close"], row.p50_close, 0.5)
        assert rank_ok(group["close"], row.p95_close, 0.95)


def test_delay_percentiles_rank_bound(spark, odd, ticks_frame):
    result = sketches.approx_delay_percentiles(spark, odd).toPandas()
    delays = (ticks_frame["timestamp"] - ticks_frame["ts"]).dt.total_seconds()
    frame = ticks_frame.assign(delay=delays)
    for row in result.itertuples():
        group = frame[(frame["topic"] == row.topic) & (frame["partition"] == row.partition)]
        assert row.n == len(group)
        assert rank_ok(group["delay"], row.p50_delay_s, 0.5)
        assert rank_ok(group["delay"], row.p99_delay_s, 0.99)


def test_distinct_symbols_within_five_percent(spark, odd, ticks_frame):
    result = sketches.approx_distinct_symbols_per_window(spark, odd).toPandas()
    starts = ticks_frame["ts"].dt.floor("5min")
    pairs = pd.concat([ticks_frame.assign(window_start=starts), ticks_frame.assign(window_start=starts - pd.Timedelta("5min"))])
    exact = pairs.groupby("window_start")["symbol"].nunique()
    counts = pairs.groupby("window_start").size()
    assert len(result) == len(exact)
    for row in result.itertuples():
        start = pd.Timestamp(row.window_start).tz_localize(None)
        assert row.n == counts[start]
        assert abs(row.approx_symbols - exact[start]) <= 0.05 * exact[start]


def test_heavy_hitters_bounds(spark, odd, ticks_frame):
    result = sketches.approx_heavy_hitter_symbols(spark, odd).toPandas()
    shares = ticks_frame["key"].value_counts() / len(ticks_frame)
    reported = {("\u0000null" if s is None else s): e for s, e in zip(result["symbol"], result["est_share"])}
    assert set(shares[shares >= 0.01].index) <= set(reported)
    for key, estimate in reported.items():
        assert shares[key] >= 0.005
        assert abs(estimate - shares[key]) <= 0.005


def test_symbol_variants_against_python(spark, odd, ticks_frame):
    result = quality.symbol_variant_conflicts(spark, odd).toPandas()
    named = ticks_frame[ticks_frame["symbol"].notna()]
    counts = named["symbol"].value_counts()
    norm = {s: unicodedata.normalize("NFKC", s).strip().upper() for s in counts.index}
    forms = pd.Series(norm).groupby(pd.Series(norm)).transform("count")
    expected = {(norm[s], s, counts[s]) for s in counts.index if forms[s] >= 2}
    assert set(zip(result["normalized"], result["symbol"], result["n"])) == expected


def test_exponential_moving_average_against_pandas(spark, odd, ticks_frame):
    result = series.exponential_moving_average(spark, odd).toPandas()
    a = 2 / 21
    expected = {}
    for _, group in ticks_frame.sort_values(["ts", "partition", "offset"], kind="stable").groupby("key", sort=False):
        ema = None
        for row in group.itertuples():
            ema = row.close if ema is None else a * row.close + (1 - a) * ema
            expected[(row.topic, row.partition, row.offset)] = ema
    assert len(result) == len(expected)
    for row in result.itertuples():
        assert row.ema == pytest.approx(expected[(row.topic, row.partition, row.offset)], rel=1e-9, abs=1e-9)


def test_max_drawdown_against_pandas(spark, odd, ticks_frame):
    result = series.max_drawdown(spark, odd).toPandas()
    frame = ticks_frame.assign(trade_date=ticks_frame["ts"].dt.date).sort_values(["ts", "partition", "offset"], kind="stable")
    expected = {}
    for (key, day), group in frame.groupby(["key", "trade_date"], sort=False):
        peak = group["close"].cummax()
        drawdown = np.where(peak > 0, (peak - group["close"]) / peak.where(peak > 0, 1), 0.0)
        expected[(key, day)] = (len(group), float(drawdown.max()))
    assert len(result) == len(expected)
    for row in result.itertuples():
        n, worst = expected[("\u0000null" if row.symbol is None else row.symbol, row.trade_date)]
        assert row.n == n
        assert row.max_drawdown == pytest.approx(worst, abs=1e-12)


def test_ema_stitches_many_small_blocks(spark, odd, ticks_frame):
    from tickwise.operators import series as series_operators

    ticks = topic_ticks(spark, odd)
    result = series_operators.exponential_moving_average(ticks, slice_ticks=5, block_size=3).toPandas()
    a = 2 / 21
    expected = {}
    for _, group in ticks_frame.sort_values(["ts", "partition", "offset"], kind="stable").groupby("key", sort=False):
        ema = None
        for row in group.itertuples():
            ema = row.close if ema is None else a * row.close + (1 - a) * ema
            expected[(row.partition, row.offset)] = ema
    for row in result.itertuples():
        assert row.ema == pytest.approx(expected[(row.partition, row.offset)], rel=1e-9, abs=1e-9)


def test_offset_gaps_across_small_blocks(spark, odd):
    from tickwise.operators.quality import offset_gaps
    from tickwise.sources.tables import read_messages

    messages = read_messages(spark, odd)
    small = offset_gaps(messages, block_size=7).toPandas()
    offsets = messages.select("topic", "partition", "offset").toPandas().sort_values(["topic", "partition", "offset"])
    expected = set()
    for (topic, part), group in offsets.groupby(["topic", "partition"]):
        values = group["offset"].to_numpy()
        for prev, cur in zip(values[:-1], values[1:]):
            if cur - prev > 1:
                expected.add((topic, part, prev + 1, cur - 1, cur - prev - 1))
    assert set(map(tuple, small[["topic", "partition", "gap_start", "gap_end", "missing"]].itertuples(index=False))) == expected


def test_heavy_hitters_under_skew_with_pruning(spark):
    from pyspark.sql import functions as F

    from tickwise.operators.sketches import heavy_hitters

    # Made-up items: one holds a third of the rows, a few hold 1-3 %, thousands are rare.
    rows = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
        .when(F.col("id") % 50 == 1, F.lit("ONE"))
        .when(F.col("id") % 40 == 2, F.lit("TWO"))
        .when(F.col("id") % 400 == 5, F.lit("HALF"))
        .otherwise(F.concat(F.lit("R"), (F.col("id") % 5000).cast("string")))
        .alias("item")
    ).repartition(6)
    exact = rows.groupBy("item").count().toPandas().set_index("item")["count"] / 300_000
    found = heavy_hitters(rows, "item", min_share=0.01).toPandas().set_index("item")["share"]
    assert set(exact[exact >= 0.01].index) <= set(found.index)
    assert all(exact[item] >= 0.005 for item in found.index)
    assert all(abs(found[item] - exact[item]) <= 0.005 for item in found.index)


def test_normalized_symbols_are_fixed_points(spark, odd):
    from pyspark.sql import functions as F

    from tickwise.operators.quality import nfkc_upper_trimmed

    # U+0390 composes anew after upper-casing.
    made = spark.createDataFrame([("\u0390",), ("\u1fb7x",), (" \uff41b ",)], "symbol string")
    variants = quality.symbol_variant_conflicts(spark, odd).select("normalized").union(made.select(nfkc_upper_trimmed("symbol")))
    again = variants.select("normalized", nfkc_upper_trimmed("normalized").alias("twice"))
    assert again.filter(F.col("normalized") != F.col("twice")).count() == 0
