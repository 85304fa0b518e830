"""Window jobs in which a symbol, once seen, has a row for every later window.

Spark's windowed state closes the windows that have ticks. Their rows go on to a state of their
own: one value per symbol, the next window due, and one timer at its end. A row that comes later
than due brings the quiet windows before it; a timer that fires brings those that the watermark
has closed without any row. No tick reaches this state, and it stays at one entry per symbol.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tickwise.operators.windows import DEFAULT_SIZE, DEFAULT_SLIDE, interval_seconds

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class QuietWindows(StatefulProcessor):
    """Completes a symbol's closed windows (``symbol, start`` in epoch seconds, and measures)."""

    def __init__(self, size: int, slide: int, quiet: dict[str, Any]):
        self.size, self.slide, self.quiet = size, slide, quiet

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.due = handle.getValueState("due", "start long")

    def _completed(self, symbol: str | None, first: int, last: int, rows: pd.DataFrame) -> pd.DataFrame:
        """Rows of all windows from ``first`` to ``last``; those not in ``rows`` are quiet."""
        starts = pd.Index(np.arange(first, last + 1, self.slide, dtype=np.int64), name="start")
        found = starts.isin(rows["start"])
        out = rows.drop(columns=["symbol", "closed_at"], errors="ignore").set_index("start").reindex(starts)
        for name, value in self.quiet.items():
            if name not in out:
                out[name] = value
            elif value is not None:
                out[name] = out[name].where(found, value).astype(type(value))
        out = out.reset_index()
        out.insert(0, "symbol", pd.Series([symbol] * len(out), dtype=object))
        return out[["symbol", "start", *self.quiet]]

    def _wait(self, due: int) -> None:
        """Expect the window that starts at ``due``, with one timer at its end."""
        self.due.update((due,))
        self.handle.registerTimer((due + self.size) * 1000)

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        closed = pd.concat(list(rows))
        due = self.due.get()
        if due:  # The only timer is at the end of the window due; listing timers takes far longer.
            self.handle.deleteTimer((due[0] + self.size) * 1000)
        first = due[0] if due else int(closed["start"].min())
        last = int(closed["start"].max())
        self._wait(last + self.slide)
        yield self._completed(key[0], first, last, closed)

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        due, passed = self.due.get()[0], timerValues.getCurrentWatermarkInMs() // 1000 - self.size
        last = due + (passed - due) // self.slide * self.slide
        if last >= due:
            self._wait(last + self.slide)
            yield self._completed(key[0], due, last, pd.DataFrame({"start": np.empty(0, np.int64)}))

    def close(self) -> None:
        pass


def with_quiet_windows(
    sums: DataFrame, measures: dict[str, Column], quiet: dict[str, Any], size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE
) -> DataFrame:
    """Closed windows of a windowed stream (``window``, ``symbol``) with those in which a symbol was quiet.

    ``measures`` are the columns to return; ``quiet`` has the value of each in a quiet window.
    Every window comes once, when the watermark passes its end. The query needs a RocksDB state
    store (see :func:`rocksdb_state`).
    """
    rows = sums.select(
        F.window_time("window").alias("closed_at"),
        "symbol",
        F.unix_seconds("window.start").alias("start"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    size_s, slide_s = interval_seconds(size), interval_seconds(slide)
    schema = ", ".join(f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in ("symbol", "start", *measures))
    processor = QuietWindows(size_s, slide_s, {name: quiet.get(name) for name in measures})
    completed = rows.groupBy("symbol").transformWithStateInPandas(processor, schema, "Append", "EventTime")
    return completed.select(
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + size_s).alias("window_end"),
        "symbol",
        *measures,
    )


class rocksdb_state:
    """Queries started inside keep their state in RocksDB, which state with timers needs."""

    def __init__(self, spark):
        self.conf = spark.conf

    def __enter__(self) -> None:
        self.before = self.conf.get(STATE_STORE_KEY)
        self.conf.set(STATE_STORE_KEY, ROCKSDB)

    def __exit__(self, *error) -> None:
        self.conf.set(STATE_STORE_KEY, self.before)
