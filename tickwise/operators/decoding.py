"""Decoding jobs: topic messages, landed file lines and archive rows into flat ticks.

Each decoder returns one frame with the decoded tick columns and a ``reason`` column that is
null for accepted rows. ``accepted`` and ``rejected`` split it; a caller that needs both
(a ticks table and a quarantine table) writes the split frame once and reads each part back,
so the messages are parsed only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.decode import decode_stages, parse_payload_time
from tickwise.schemas import BAR_FIELDS, MESSAGE_KEY, TICK_COLUMNS

DECODED_TICK_COLUMNS = (*MESSAGE_KEY, *TICK_COLUMNS)

# A byte-order mark at the start of a landed line.
BYTE_ORDER_MARK = "﻿"


def decode_messages(messages: DataFrame, payload_time: bool = True, on_error: str = "quarantine") -> DataFrame:
    """Messages with decoded tick columns and ``reason`` (null when accepted).

    With ``payload_time=False`` the payload time is not required: ``ts`` then holds the
    broker arrival time (``timestamp``), for jobs that window on arrival.
    ``on_error="fail"`` makes the first undecodable message fail the job, naming its
    position and reason, instead of setting it aside.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    decoded = decode_stages(messages, "value", payload_time=payload_time)
    if not payload_time:
        decoded = decoded.withColumn("ts", F.col("timestamp"))
    if on_error == "fail":
        message = F.concat(
            F.lit("undecodable tick message at "),
            F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")),
            F.lit(": "),
            F.col("reason"),
        )
        decoded = decoded.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(message)))
    return decoded


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNotNull())


def decode_ticks(messages: DataFrame, payload_time: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted ticks with their message position; repeated messages stay repeated.

    ``keep`` names further message columns to carry along, such as ``timestamp``.
    """
    return accepted(decode_messages(messages, payload_time)).select(*DECODED_TICK_COLUMNS, *keep)


def decode_rejects(messages: DataFrame) -> DataFrame:
    """Rejected messages with the first rule they break and the value as sent."""
    return rejected(decode_messages(messages)).select(*MESSAGE_KEY, "reason", "value")


def clean_line(line: Column) -> Column:
    """A landed line without a leading byte-order mark, trailing CR and surrounding spaces."""
    no_bom = F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")
    no_cr = F.regexp_replace(no_bom, r"\r\z", "")
    return F.regexp_replace(no_cr, r"^\s+|\s+\z", "")


def decode_file_lines(lines: DataFrame) -> DataFrame:
    """File lines with decoded tick columns and ``reason``; blank lines are dropped.

    Lines are cleaned first (byte-order mark, trailing carriage return, surrounding white
    space); a line empty after cleaning is skipped and appears nowhere.
    """
    cleaned = lines.withColumn("_clean", clean_line(F.col("line"))).filter(F.length("_clean") > 0)
    return decode_stages(cleaned, "_clean").drop("_clean")


def decode_archive(archive: DataFrame) -> DataFrame:
    """Archive rows as flat ticks with ``reason``: ``bad_time`` or ``no_price`` or null.

    The archive is already typed: prices are single-precision values, widened to double
    without change; a null field becomes 0.0. The time text follows the same accepted form
    as the topic's payload time.
    """
    ts = parse_payload_time(F.col("timestamp"))
    reason = F.when(ts.isNull(), F.lit("bad_time")).when(F.col("priceData").isNull(), F.lit("no_price"))
    return archive.select(
        "symbol",
        ts.alias("ts"),
        *[F.coalesce(F.col(f"priceData.{k}").cast("double"), F.lit(0.0)).alias(k) for k in BAR_FIELDS],
        F.col("timestamp").alias("time_text"),
        reason.alias("reason"),
    )


def archive_ticks(archive: DataFrame) -> DataFrame:
    """Accepted archive rows in the flat tick form; repeated rows kept."""
    return accepted(decode_archive(archive)).select(*TICK_COLUMNS)
