"""Text forms of ticks: the feed's record line and plain decimal numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_number(value: Column) -> Column:
    """Shortest plain decimal of a double: at least one digit after the point, no exponent.

    300.0 -> "300.0", 12.34 -> "12.34", 1.2E-22 -> "0.00000000000000000000012", 1.0E7 -> "10000000.0".
    Spark writes a double in as few digits as read back to it, large and small ones with an
    exponent; here the point is moved to where the exponent puts it.
    """
    text = value.cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    exponent = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)", 1), r"\.0$|\.", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    padded = F.rpad(digits, F.greatest(exponent + 2, F.length(digits)), "0")
    large = F.concat(F.left(padded, exponent + 1), F.lit("."), F.substring(padded, exponent + 2, F.length(padded)))
    # Most numbers have no exponent; looking for one in them costs more than all the rest.
    return F.when(text.contains("E"), F.concat(sign, F.when(exponent < 0, small).otherwise(large))).otherwise(text)


def _quoted_or_null(text: Column) -> Column:
    return F.concat(F.lit("'"), F.coalesce(text, F.lit("null")), F.lit("'"))


def tick_line(symbol: Column, time_text: Column, close, high, low, open_, volume) -> Column:
    """The feed's record text of a tick.

    ``StockData{symbol='S', timeStamp='T', priceData=PriceData{close=C, high=H, low=L,
    open=O, volume=V}}`` with the symbol and payload time as sent (the word null when
    absent) and numbers as plain decimals.
    """
    return F.concat(
        F.lit("StockData{symbol="),
        _quoted_or_null(symbol),
        F.lit(", timeStamp="),
        _quoted_or_null(time_text),
        F.lit(", priceData=PriceData{close="),
        plain_number(close),
        F.lit(", high="),
        plain_number(high),
        F.lit(", low="),
        plain_number(low),
        F.lit(", open="),
        plain_number(open_),
        F.lit(", volume="),
        plain_number(volume),
        F.lit("}}"),
    )
