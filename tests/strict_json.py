"""A row-at-a-time statement of the tick decoding rules in plain Python, for tests.

It is deliberately simple and slow: the Spark decoder must agree with it message for
message.
"""

from __future__ import annotations

import datetime
import json
import math
import re

TOP = {"symbol", "timestamp", "priceData"}
PRICES = ("close", "high", "low", "open", "volume")
NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?\Z")
TIME = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\Z"
)


class _NotJson(Exception):
    pass


def _reject_constant(name):
    raise _NotJson(name)


def classify(value: str | None, payload_time: bool = True):
    """(reason, tick) for one message; reason "ok" with (symbol, instant, prices) when accepted."""
    if value is None or value.strip(" \t\n\r\f\v") == "":
        return "empty", None
    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except (ValueError, _NotJson):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    bar = obj.get("priceData")
    if set(obj) - TOP or (isinstance(bar, dict) and set(bar) - set(PRICES)):
        return "unknown_field", None
    if not isinstance(bar, dict):
        return "no_price", None
    prices = {}
    for name in PRICES:
        raw = bar.get(name)
        if raw is None:
            prices[name] = 0.0
            continue
        if isinstance(raw, bool):
            return "bad_number", None
        if isinstance(raw, (int, float)):
            number = float(raw)
        elif isinstance(raw, str) and NUMBER.match(raw):
            number = float(raw)
        else:
            return "bad_number", None
        if not math.isfinite(number) or abs(number) >= 1e16:
            return "bad_number", None
        prices[name] = number
    instant = parse_time(obj.get("timestamp"))
    if payload_time and instant is None:
        return "bad_time", None
    return "ok", (obj.get("symbol"), instant, prices)


def parse_time(text) -> datetime.datetime | None:
    """UTC instant (naive) of a payload time text, or None."""
    if not isinstance(text, str):
        return None
    match = TIME.match(text)
    if not match:
        return None
    year, month, day, hour, minute, second = (int(match.group(i)) for i in range(1, 7))
    fraction = match.group(7)
    micros = int((fraction[1:] + "000000")[:6]) if fraction else 0
    try:
        instant = datetime.datetime(year, month, day, hour, minute, second, micros)
    except ValueError:
        return None
    zone = match.group(8)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        instant -= sign * datetime.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return instant
