"""Explicit schemas of the tick tables and of the flat tick frame.

Nothing is inferred: readers pass these schemas so that a batch read and a streaming read of
the same folder agree, and so a malformed file fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A message of the price topic as a message source delivers it (key and value as text).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One line of a landed tick file.
FILE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# The bar inside a stored tick, single precision as the feed's record type declares it.
PRICE_DATA_SCHEMA = T.StructType(
    [
        T.StructField("close", T.FloatType()),
        T.StructField("high", T.FloatType()),
        T.StructField("low", T.FloatType()),
        T.StructField("open", T.FloatType()),
        T.StructField("volume", T.FloatType()),
    ]
)

# A stored tick in the nested record form of the feed.
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("priceData", PRICE_DATA_SCHEMA),
    ]
)

INSTRUMENT_SCHEMA = T.StructType(
    [
        T.StructField("instrument_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("tick_size", T.DoubleType()),
        T.StructField("lot_size", T.IntegerType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

# Bar fields in the order the decoded tick frame carries them.
BAR_FIELDS = ("open", "high", "low", "close", "volume")

# The flat tick frame every window job consumes.
TICK_COLUMNS = ("symbol", "ts", *BAR_FIELDS)

TICK_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType())]
    + [T.StructField(name, T.DoubleType()) for name in BAR_FIELDS]
)

# Position of a message in the topic; unique per message.
MESSAGE_KEY = ("topic", "partition", "offset")

# Position of a line in the landed files; unique per line.
LINE_KEY = ("path", "line_no")
