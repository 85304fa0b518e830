"""Time windows: sliding windows, tumbling panes and gap-filled window grids.

Windows are ``[start, start + size)`` with starts on every multiple of ``slide`` counted
from the UTC epoch, so a tick lies in ``size / slide`` windows and one on a boundary starts
a window rather than ending one. Sizes, slides and offsets are Spark interval strings such as
``"10 minutes"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SIZE = "10 minutes"
DEFAULT_SLIDE = "5 minutes"


def interval_seconds(interval: str) -> int:
    """Whole seconds of an interval string such as ``"10 minutes"`` or ``"5 hours"``."""
    amount, unit = interval.split()
    unit = unit.lower().rstrip("s")
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(amount) * factor


def window_column(
    time_col: str = "ts", size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE, offset: str | None = None
) -> Column:
    """The ``window`` struct of each window holding the time; one row per window.

    With ``offset``, starts are counted from that long after the epoch.
    """
    return F.window(time_col, size, slide, offset)


def with_windows(
    df: DataFrame, time_col: str = "ts", size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE
) -> DataFrame:
    """One row per input row and window holding its time, with ``window_start``/``window_end``."""
    windowed = df.withColumn("window", window_column(time_col, size, slide))
    return flatten_window(windowed)


def flatten_window(df: DataFrame, column: str = "window") -> DataFrame:
    """Replace a ``window`` struct by ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != column]
    return df.select(
        F.col(f"{column}.start").alias("window_start"), F.col(f"{column}.end").alias("window_end"), *rest
    )


def floor_time(time_col: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding the time."""
    micros = F.unix_micros(time_col)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def window_starts_of_pane(pane_start: Column, size_s: int, slide_s: int) -> Column:
    """Starts of the ``size_s`` windows (sliding by ``slide_s``) that contain a pane.

    A pane is ``[p, p + slide_s)``; the windows containing it start at ``p``, ``p - slide``,
    ... down to ``p - size + slide``.
    """
    count = size_s // slide_s
    return F.transform(
        F.sequence(F.lit(0), F.lit(count - 1)),
        lambda k: F.timestamp_seconds(F.unix_seconds(pane_start) - k * slide_s),
    )


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    column = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(column) / 86_400_000_000).cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour of day (0-23) of an instant, whatever the session time zone."""
    column = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_micros(column) / 3_600_000_000), F.lit(24)).cast("int")


def add_seconds(ts: Column, seconds: int | Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds).cast("long") * 1_000_000)
