"""Decoding rules for JSON tick messages, as Spark column expressions.

A message is accepted when it is exactly one JSON object whose keys are among ``symbol``,
``timestamp`` and ``priceData``, whose ``priceData`` is an object with keys among the five
bar fields, whose prices are JSON numbers (or strings holding one) that are finite and below
1e16 in magnitude, and whose ``timestamp`` is a text instant in the accepted form. A missing
or null price counts as 0.0. Every other message is rejected with the first rule it breaks,
in the order of ``REJECT_REASONS``.

The rules run inside the JVM: Spark's variant parser reads each message once and keeps JSON
types, so a quoted number, a JSON number and a boolean stay distinguishable. The parser
stops after the first JSON value, so the message is parsed inside brackets and must form a
one-element array; text after a closing bracket is caught by a second parse inside an object,
done only for the rare messages that contain ``]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys a tick message may carry at top level, and inside priceData (case-sensitive).
TOP_LEVEL_KEYS = ("symbol", "timestamp", "priceData")
PRICE_KEYS = ("close", "high", "low", "open", "volume")

# Rejection reasons, in the order they are tested.
REJECT_REASONS = ("empty", "malformed", "unknown_field", "no_price", "bad_number", "bad_time")

# A JSON number (RFC 8259); a quoted price must hold exactly one.
JSON_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?"

# Accepted payload time: yyyy-MM-dd, space or T, HH:mm:ss, optional fraction,
# optional Z or +-HH:mm offset; without an offset the time is UTC.
PAYLOAD_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"

# Prices of this magnitude or more are rejected.
PRICE_LIMIT = 1e16


def _full(pattern: str) -> str:
    # \z is the absolute end of input; $ would also match before a final line break.
    return "^" + pattern + r"\z"


def parse_payload_time(text: Column) -> Column:
    """Instant of a payload time text, or null when it is not in the accepted form.

    The form is checked first; Spark's cast then rejects impossible calendar dates and
    times (February 30, hour 24). Text without an offset is read as UTC, whatever the
    session time zone.
    """
    # On text of the accepted form an offset is a final Z or a sign six characters from the end.
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_full(PAYLOAD_TIME)), zoned.try_cast("timestamp"))


def is_blank(value: Column) -> Column:
    """Null, empty or only white space."""
    return value.isNull() | value.rlike(r"^\s*\z")


def _parsed_message(value: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))


def _single_value(value: Column, elements: Column) -> Column:
    """True when the bracketed parse holds at most one value and nothing trails it.

    Used together with a check that the first element is an object. ``elements`` are counted,
    since looking for a second one that is not there costs as much as parsing the message.
    """
    one_element = F.size(elements) <= 1
    closed_in_object = F.try_parse_json(F.concat(F.lit('{"m":'), value, F.lit("}"))).isNotNull()
    return one_element & (~value.contains("]") | closed_in_object)


def is_one_value(value: Column) -> Column:
    """Whether ``value`` is one JSON value with nothing after it."""
    parsed = _parsed_message(value)
    return _single_value(value, F.try_variant_get(parsed, "$", "array<variant>")) & parsed.isNotNull()


def _has_unknown_key(obj: Column, allowed: tuple[str, ...]) -> Column:
    return F.size(F.array_except(F.map_keys(obj), F.array(*[F.lit(k) for k in allowed]))) > 0


def _text_of(variant: Column) -> Column:
    """Text of a JSON value: a string's content, a number's digits, null for JSON null."""
    return F.try_variant_get(variant, "$", "string")


#: Session setting: number of partitions to deal messages out to before they are decoded.
DECODE_PARTITIONS_KEY = "tickwise.decodePartitions"


def spread(df):
    """Deal ``df`` out to as many partitions as the session's ``tickwise.decodePartitions`` says.

    A file is read by as many tasks as it has row groups, so a table of few large row groups
    keeps most cores idle while it is decoded. Without the setting nothing is shuffled.
    """
    partitions = df.sparkSession.conf.get(DECODE_PARTITIONS_KEY, None)
    return df.repartition(int(partitions)) if partitions else df


def decode_stages(df, value: str, payload_time: bool = True):
    """Add decoded tick columns and ``reason`` to ``df``, reading JSON from column ``value``.

    Added columns: ``symbol``, ``ts`` (payload instant), ``open``, ``high``, ``low``,
    ``close``, ``volume``, ``time_text`` (payload time as sent) and ``reason`` (null when
    accepted). With ``payload_time=False`` the payload time is not checked, so no message is
    rejected as ``bad_time``; callers then take time from elsewhere (arrival time).

    The message is parsed once. The decoded fields come out of a generator, so a later
    filter on ``reason`` cannot be pushed below it and re-run the parse.
    """
    raw = F.col(value)
    staged = spread(df).withColumn("_msg", F.try_variant_get(_parsed_message(raw), "$", "array<map<string,variant>>"))
    staged = staged.withColumn("_one", _single_value(raw, F.col("_msg"))).withColumn("_obj", F.get("_msg", F.lit(0)))
    staged = staged.withColumn(
        "_pd", F.try_variant_get(F.col("_obj").getItem("priceData"), "$", "map<string,string>")
    )
    staged = staged.select(
        "*",
        *[F.col("_pd").getItem(k).alias(f"_t_{k}") for k in PRICE_KEYS],
        _text_of(F.col("_obj").getItem("timestamp")).alias("_time_text"),
        _text_of(F.col("_obj").getItem("symbol")).alias("_symbol"),
    )
    # Values used twice (in the tick and in the reason) are computed once, here.
    number = _full(JSON_NUMBER)
    staged = staged.select(
        "*",
        parse_payload_time(F.col("_time_text")).alias("_ts"),
        *[F.col(f"_t_{k}").try_cast("double").alias(f"_p_{k}") for k in PRICE_KEYS],
        _any(
            [
                F.col(f"_t_{k}").isNotNull()
                & (~F.col(f"_t_{k}").rlike(number) | ~(F.abs(F.col(f"_t_{k}").try_cast("double")) < PRICE_LIMIT))
                for k in PRICE_KEYS
            ]
        ).alias("_bad_price"),
    )
    reason = (
        F.when(is_blank(raw), F.lit("empty"))
        .when(F.col("_obj").isNull() | ~F.col("_one"), F.lit("malformed"))
        .when(
            _has_unknown_key(F.col("_obj"), TOP_LEVEL_KEYS)
            | (F.col("_pd").isNotNull() & _has_unknown_key(F.col("_pd"), PRICE_KEYS)),
            F.lit("unknown_field"),
        )
        .when(F.col("_pd").isNull(), F.lit("no_price"))
        .when(F.col("_bad_price"), F.lit("bad_number"))
    )
    if payload_time:
        reason = reason.when(F.col("_ts").isNull(), F.lit("bad_time"))
    decoded = F.struct(
        F.col("_symbol").alias("symbol"),
        F.col("_ts").alias("ts"),
        *[F.coalesce(F.col(f"_p_{k}"), F.lit(0.0)).alias(k) for k in ("open", "high", "low", "close", "volume")],
        F.col("_time_text").alias("time_text"),
        reason.alias("reason"),
    )
    helper = ["_msg", "_one", "_obj", "_pd", "_time_text", "_symbol", "_ts", "_bad_price"]
    helper += [f"_t_{k}" for k in PRICE_KEYS] + [f"_p_{k}" for k in PRICE_KEYS]
    out = staged.select("*", F.inline(F.array(decoded)))
    return out.drop(*helper)


def _any(conditions: list[Column]) -> Column:
    result = conditions[0]
    for condition in conditions[1:]:
        result = result | condition
    return result
