"""Each tick of the file feed matched with the price topic while both feeds arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators.decoding import decode_file_lines
from tickwise.schemas import BAR_FIELDS, FILE_LINE_SCHEMA, LINE_KEY, TICK_SCHEMA
from tickwise.sources.store import make_folder
from tickwise.streaming.jobs import AVAILABLE_NOW, WATERMARK, append_partitioned, append_rows, split_stream

DECODED_LINE_SCHEMA = T.StructType(
    [
        *[FILE_LINE_SCHEMA[name] for name in LINE_KEY],
        *TICK_SCHEMA.fields,
        *[T.StructField(name, T.StringType()) for name in ("reason", "line", "table")],
    ]
)


def ingest_stored_lines(lines: DataFrame, output: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Decode numbered file lines into ``output`` with ``table=ticks`` and ``table=quarantine`` parts."""
    return append_partitioned(split_stream(decode_file_lines(lines), LINE_KEY, "line"), output, trigger)


def ingested_file_ticks(spark: SparkSession, ingest: str) -> DataFrame:
    """The accepted ticks that :func:`ingest_stored_lines` writes, as a stream."""
    make_folder(spark, f"{ingest}/tables")
    return spark.readStream.schema(DECODED_LINE_SCHEMA).parquet(f"{ingest}/tables").filter(F.col("table") == "ticks")


def matched_lines(file_ticks: DataFrame, topic_ticks: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """One row per file tick with what the topic says of its symbol and time.

    Ticks of both feeds meet in one state per symbol and time, whichever comes first. It is given
    out once, when both watermarks have passed its time; the slower feed sets the pace. ``status``
    is ``missing`` if the topic has no such tick, ``confirmed`` if one has equal prices and volume,
    else ``conflicting``.
    """
    bar = F.struct(*BAR_FIELDS)
    line = F.struct(*LINE_KEY, bar.alias("bar"))
    sides = [
        file_ticks.withWatermark("ts", watermark).select("symbol", "ts", line.alias("line"), F.lit(None).cast(bar_type(topic_ticks)).alias("sent")),
        topic_ticks.withWatermark("ts", watermark).select("symbol", "ts", F.lit(None).cast(line_type(file_ticks)).alias("line"), bar.alias("sent")),
    ]
    met = sides[0].union(sides[1]).groupBy("symbol", "ts").agg(
        F.collect_list("line").alias("lines"), F.collect_set("sent").alias("sent"), F.count("sent").alias("topic_ticks")
    )
    found = met.select("symbol", "ts", "sent", "topic_ticks", F.explode("lines").alias("line"))
    status = F.when(F.col("topic_ticks") == 0, "missing").when(F.array_contains("sent", F.col("line.bar")), "confirmed").otherwise("conflicting")
    return found.select("line.path", "line.line_no", "symbol", "ts", F.col("line.bar.close").alias("close"), status.alias("status"), "topic_ticks")


def bar_type(ticks: DataFrame) -> T.StructType:
    return T.StructType([ticks.schema[name] for name in BAR_FIELDS])


def line_type(ticks: DataFrame) -> T.StructType:
    return T.StructType([*[ticks.schema[name] for name in LINE_KEY], T.StructField("bar", bar_type(ticks))])


def match_job(file_ticks: DataFrame, topic_ticks: DataFrame, output: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append the reports of :func:`matched_lines` to ``output/matches``."""
    return append_rows(matched_lines(file_ticks, topic_ticks), "matches", output, trigger)
