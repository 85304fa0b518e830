"""Streaming sources: the price topic and folders of landed tick files.

``topic_stream`` subscribes to a Kafka topic. ``message_stream`` replays a stored copy of
the topic (Parquet files with the message schema) as a stream, which is how the jobs are
exercised where no broker is reachable. Both yield the columns of ``MESSAGE_SCHEMA``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.schemas import MESSAGE_SCHEMA


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options of a Kafka subscription.

    Spark assigns its own consumer group and tracks offsets in the query checkpoint, so no
    group id, deserializer or auto-commit setting is passed. ``starting_offsets`` only
    applies to a query's first run; a restart resumes from its checkpoint.
    ``min_partitions`` splits the offset ranges of large topic partitions (a hot key makes
    one partition much larger than the others) into more tasks per micro-batch.
    Offsets that expired before they were read stop the query; with
    ``fail_on_data_loss=False`` it goes on without them.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger is not None:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions is not None:
        options["minPartitions"] = str(min_partitions)
    return options


def topic_stream(spark: SparkSession, **subscription) -> DataFrame:
    """Messages of a Kafka topic with key and value decoded as UTF-8 text.

    Needs the Kafka connector on the classpath; ``subscription`` takes the arguments of
    ``kafka_options``.
    """
    raw = spark.readStream.format("kafka").options(**kafka_options(**subscription)).load()
    return raw.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
        "timestampType",
    )


def message_stream(
    spark: SparkSession,
    folder: str,
    table: str = "tick_messages",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stored copy of the topic, read as a stream of Parquet files.

    ``<folder>/<table>.parquet`` may be a folder of Parquet files, which is then streamed
    as it grows; otherwise the files of ``folder`` whose names match ``<table>.parquet``
    (a glob) are read. Each file is picked up once, and the checkpoint remembers which.
    """
    return table_stream(spark, folder, table, MESSAGE_SCHEMA, max_files_per_trigger)


def table_stream(
    spark: SparkSession, folder: str, table: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Any stored table as a stream of its Parquet files; see :func:`message_stream`."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    table_folder = f"{folder.rstrip('/')}/{table}.parquet"
    if "*" not in table and _is_folder(spark, table_folder):
        return reader.parquet(table_folder)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def file_line_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lines of text files landing anywhere below ``folder``: ``path, block, line``.

    ``path`` is relative to ``folder`` and ``block`` is where the part of the file begins that was
    read together with the line; :func:`number_lines` turns it into line numbers. Large files
    are read in parts. Lines keep any carriage return.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder, lineSep="\n").select(
        F.regexp_replace("_metadata.file_path", "^.*?" + _escape(_uri_prefix(folder)) + "/?", "").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, line`` with 1-based line numbers, for one micro-batch of whole files.

    Spark reads a block's lines in order and numbers rows upwards within a task; the lines of
    the blocks before it are counted. ``lines`` is read twice and should be persisted.
    """
    placed = lines.withColumn("at", F.monotonically_increasing_id())
    blocks = placed.groupBy("path", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = placed.join(starts, ["path", "block"])
    return numbered.select("path", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "line")


def _uri_prefix(folder: str) -> str:
    folder = folder.rstrip("/")
    for scheme in ("file://", "file:"):
        if folder.startswith(scheme):
            return folder[len(scheme):]
    return folder


def _escape(text: str) -> str:
    special = set(r".^$*+?()[]{}|\\")
    return "".join("\\" + c if c in special else c for c in text)
