"""Correlated pairs among many series, found block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.sources.store import written

#: Most series in a block; a task compares two blocks.
BLOCK = 4096
#: Series of a block that are compared at a time, and points in time.
STRIP, STEPS = 1024, 1024
#: Share of its mean square below which a variance is only what rounding has left.
NO_VARIANCE = 1e-11


class _Block:
    """The values of a block's series, in order of time.

    Correlation ignores shift and scale, so every series is moved to its median and scaled to at
    most 1: its squares neither overflow nor cancel each other out.
    """

    def __init__(self, table: pa.Table):
        self.names = table["name"].combine_chunks()
        lists = table["points"].combine_chunks()
        points, lengths = lists.flatten(), lists.value_lengths().to_numpy()
        at, values = points.field("at").to_numpy(), points.field("value").to_numpy().copy()
        for of_series in np.split(values, np.cumsum(lengths)[:-1]):
            of_series -= np.median(of_series)
            of_series /= np.abs(of_series).max() or 1.0
        order = np.argsort(at, kind="stable")
        self.at, self.values, self.series = at[order], values[order], np.repeat(np.arange(len(lengths)), lengths)[order]

    def dense(self, times: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Values of series ``first`` to ``last`` at ``times`` (0 where absent), and where there is one."""
        low, high = np.searchsorted(self.at, times[0]), np.searchsorted(self.at, times[-1], "right")
        chosen = low + np.flatnonzero((self.series[low:high] >= first) & (self.series[low:high] < last))
        place = self.series[chosen] - first, np.searchsorted(times, self.at[chosen])
        values, there = np.zeros((2, last - first, len(times)))
        values[place], there[place] = self.values[chosen], 1.0
        return values, there


def _correlations(a: _Block, first: int, last: int, b: _Block, least: int) -> np.ndarray:
    """Correlation of series ``first`` to ``last`` of ``a`` with each of ``b``; NaN where there is none."""
    n, sum_a, sum_b, square_a, square_b, product = np.zeros((6, last - first, len(b.names)))
    times = np.union1d(a.at, b.at)
    for start in range(0, len(times), STEPS):
        some = times[start : start + STEPS]
        (x, in_x), (y, in_y) = a.dense(some, first, last), b.dense(some, 0, len(b.names))
        n += in_x @ in_y.T
        product += x @ y.T
        sum_a += x @ in_y.T
        sum_b += in_x @ y.T
        square_a += (x * x) @ in_y.T
        square_b += in_x @ (y * y).T
    covariance, deviations = n * product - sum_a * sum_b, 1.0
    for total, square in ((sum_a, square_a), (sum_b, square_b)):
        variance = n * square - total * total
        deviations = deviations * np.sqrt(np.where(variance > NO_VARIANCE * n * square, variance, np.nan))
    return np.where(n >= least, covariance / deviations, np.nan)


def _linker(min_corr: float, least: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def links(key: tuple, table: pa.Table) -> pa.Table:
        low, high = (k.as_py() for k in key)
        parts = [table.filter(pc.equal(table["block"], block)) for block in (low, high)]
        found = [pa.table({"a": pa.array([], pa.string()), "b": pa.array([], pa.string())})]
        if not all(part.num_rows for part in parts):
            return found[0]
        a, b = map(_Block, parts)
        for first in range(0, len(a.names), STRIP):
            last = min(first + STRIP, len(a.names))
            of_a, of_b = np.nonzero(_correlations(a, first, last, b, least) >= min_corr)
            once = (of_a + first < of_b) | (low != high)
            found.append(pa.table({"a": a.names.take(pa.array(of_a[once] + first)), "b": b.names.take(pa.array(of_b[once]))}))
        return pa.concat_tables(found)

    return links


def correlated_pairs(values: DataFrame, min_corr: float, least: int) -> DataFrame:
    """Pairs ``a, b`` of series whose correlation is ``min_corr`` or more.

    ``values`` has one row per series and time: ``name`` (text, never null), ``at`` (int) and ``value``.
    Two series are compared over the times that both have, at least ``least`` of them; a series
    that does not vary there correlates with nothing. Series are dealt out to blocks, and a task
    adds up the products of two blocks as matrices, so neither a pair nor a shared time is ever a row.
    """
    series = values.groupBy("name").agg(F.collect_list(F.struct("at", F.col("value").cast("double").alias("value"))).alias("points"))
    series = written(series.filter(F.size("points") >= least), "series")
    blocks = max(-(-series.count() // BLOCK), 4)
    block = F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int")
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    paired = series.withColumn("block", block).withColumn("other", F.explode(others))
    ends = paired.select("name", "points", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return ends.groupBy("low", "high").applyInArrow(_linker(min_corr, least), "a string, b string")
