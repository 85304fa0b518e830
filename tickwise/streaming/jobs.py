"""Continuous jobs over the price topic, as Structured Streaming queries.

Every job takes a streaming DataFrame of messages (``tickwise.sources.topic_stream`` for
Kafka, ``message_stream`` for a stored copy) and output locations in shared storage, and
returns its started queries. Each query has its own checkpoint: a restart resumes from its
offsets, state and watermark instead of starting over or skipping data. Parquet file sinks
commit every micro-batch through their metadata log, so a batch that is retried after an
executor or driver loss is written once.

Windows are on payload time with a 1-minute watermark; a window is emitted once, when the
watermark passes its end, in append mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.exact import as_double, exact_difference, exact_mean, exact_price, exact_sum, exact_total
from tickwise.operators.decoding import DECODED_TICK_COLUMNS, decode_file_lines, decode_messages
from tickwise.operators.windows import DEFAULT_SIZE, DEFAULT_SLIDE, flatten_window, floor_time, window_column
from tickwise.schemas import LINE_KEY, MESSAGE_KEY, MESSAGE_SCHEMA, TICK_COLUMNS, TICK_SCHEMA
from tickwise.sources.replay import Blocks, in_ranges
from tickwise.sources.store import make_folder, overwrite_partitions, read_if_exists
from tickwise.sources.topic import number_lines

WATERMARK = "1 minute"

#: What :func:`ingest_ticks` writes: ticks and rejected messages, told apart by ``table``.
INGESTED_SCHEMA = T.StructType(
    [
        *[MESSAGE_SCHEMA[name] for name in MESSAGE_KEY],
        *TICK_SCHEMA.fields,
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("table", T.StringType()),
    ]
)

# Trigger of a job that processes what is available now and stops; for continuous runs
# pass e.g. {"processingTime": "1 minute"}.
AVAILABLE_NOW = {"availableNow": True}


def _sink(df: DataFrame, path: str, checkpoint: str, trigger: dict, mode: str = "append", partition_by=()) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode(mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


def console(df: DataFrame, trigger: dict, rows: int = 10, mode: str = "append") -> StreamingQuery:
    """Print each micro-batch's first ``rows`` rows, for watching a job by eye."""
    return (
        df.writeStream.format("console")
        .outputMode(mode)
        .option("numRows", str(rows))
        .option("truncate", "false")
        .trigger(**trigger)
        .start()
    )


def split_stream(decoded: DataFrame, key: tuple[str, ...], raw: str) -> DataFrame:
    """Decoded rows tagged ``table`` = ticks or quarantine; rejects keep reason and raw text."""
    return decoded.select(
        *key,
        *TICK_COLUMNS,
        "reason",
        F.when(F.col("reason").isNotNull(), F.col(raw)).alias(raw),
        F.when(F.col("reason").isNull(), F.lit("ticks")).otherwise(F.lit("quarantine")).alias("table"),
    )


def ingest_ticks(
    messages: DataFrame,
    output: str,
    trigger: dict = AVAILABLE_NOW,
    observe_as: str | None = None,
    payload_time: bool = True,
) -> StreamingQuery:
    """Decode the topic into ``output`` with ``table=ticks`` and ``table=quarantine`` parts.

    Messages are parsed once per micro-batch. With ``observe_as``, each batch also records
    its number of passed ticks as an observed metric of that name. Without ``payload_time``
    the ticks carry their arrival time instead, and no message is rejected for its own.
    """
    staged = split_stream(decode_messages(messages, payload_time), MESSAGE_KEY, "value").withColumn(
        "n", F.when(F.col("reason").isNull(), F.lit(1).cast("long"))
    )
    if observe_as:
        staged = staged.observe(observe_as, F.count(F.col("n")).alias("ticks"))
    return append_partitioned(staged, output, trigger)


def append_partitioned(staged: DataFrame, output: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append rows tagged with their ``table`` to the parts of ``output/tables``."""
    return _sink(staged, f"{output}/tables", f"{output}/_checkpoints/ingest", trigger, partition_by=("table",))


def ingest_file_lines(lines: DataFrame, output: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Decode landed file lines (``path, block, line``) into ``output`` with ticks and quarantine parts.

    Each micro-batch has a partition of its own, which a retry replaces.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            staged = split_stream(decode_file_lines(number_lines(batch)), LINE_KEY, "line")
            overwrite_partitions(staged.withColumn("batch_id", F.lit(batch_id)), f"{output}/tables", ("table", "batch_id"))
        finally:
            batch.unpersist()

    return (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{output}/_checkpoints/ingest")
        .trigger(**trigger)
        .start()
    )


def replay_ticks(ranges: DataFrame, messages: Blocks, output: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Decode the ``messages`` in each batch of offset ``ranges`` into ticks and quarantine parts.

    Every batch has a partition of its own, which a retry replaces.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        chosen = in_ranges(messages, [tuple(row) for row in batch.collect()], batch_id)
        staged = split_stream(decode_messages(chosen), (*MESSAGE_KEY, "batch"), "value")
        overwrite_partitions(staged, f"{output}/tables", ("table", "batch"))

    return ranges.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def replayed_ticks(spark: SparkSession, output: str) -> DataFrame:
    """The ticks that :func:`replay_ticks` has written, with the number of their batch."""
    fields = [f for f in INGESTED_SCHEMA if f.name != "n"]
    schema = T.StructType([*fields, T.StructField("batch", T.LongType())])
    return read_if_exists(spark, f"{output}/tables", schema).filter(F.col("table") == "ticks").select(*DECODED_TICK_COLUMNS, "batch")


def accepted_ticks(messages: DataFrame) -> DataFrame:
    return decode_messages(messages).filter(F.col("reason").isNull()).select(*DECODED_TICK_COLUMNS, "timestamp")


def standard_measures() -> dict[str, Column]:
    """Sums that the moving average, the max profit and the bars are computed from."""
    return {
        "sum_close": exact_sum("close"),
        "sum_open": exact_sum("open"),
        "total_volume": F.sum("volume"),
        "max_high": F.max("high"),
        "min_low": F.min("low"),
    }


def bar_measures() -> dict[str, Column]:
    """First open, last close, turnover and widest range; ties in time go by message position."""
    position = F.struct("ts", "topic", "partition", "offset")
    return {
        "first_open": F.min_by("open", position),
        "last_close": F.max_by("close", position),
        "turnover": F.sum(F.col("close") * F.col("volume")),
        "max_range": F.max(F.col("high") - F.col("low")),
    }


def window_sums(
    ticks: DataFrame,
    size: str = DEFAULT_SIZE,
    slide: str = DEFAULT_SLIDE,
    watermark: str = WATERMARK,
    offset: str | None = None,
    measures: dict[str, Column] | None = None,
) -> DataFrame:
    """Streaming ``measures`` and count ``n`` per window and symbol; ``window`` stays a struct for chaining.

    The caller's own measures may go by a tick's position, for which Spark sorts the ticks of a
    task. They are dealt out by symbol and hour first, so that a task's share is set by the
    number of shuffle partitions and not by the size of the files read.
    """
    timed = ticks.withWatermark("ts", watermark)
    if measures is None:
        measures = standard_measures()
    else:
        timed = timed.repartition("symbol", floor_time(F.col("ts"), 3600))
    return timed.groupBy(window_column("ts", size, slide, offset).alias("window"), "symbol").agg(
        *[measure.alias(name) for name, measure in measures.items()], F.count(F.lit(1)).alias("n")
    )


def _steps(parts: Column) -> Column:
    """Total gain and loss from each part's last close to the next part's first."""
    changes = F.transform(
        F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))),
        lambda part, i: as_double(exact_difference(part["first"], F.get(parts, i)["last"])),
    )
    total = lambda sign: F.aggregate(changes, F.lit(0.0), lambda sum_, c: sum_ + F.greatest(sign * c, F.lit(0.0)))
    return F.struct(total(1).alias("gain"), total(-1).alias("loss"))


def relative_strength(
    ticks: DataFrame, size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE, watermark: str = WATERMARK
) -> DataFrame:
    """Relative strength index of close per window and symbol, from one-second panes.

    Only a pane's ticks are put in order at a time; a pane then stands for its first and last
    close and its gains and losses, and the windows add up panes and the steps between them.
    """
    close = exact_price(F.col("close"))
    tick = F.struct("ts", "topic", "partition", "offset", close.alias("first"), close.alias("last"))
    ordered = (
        ticks.withWatermark("ts", watermark)
        .groupBy(F.window("ts", "1 second").alias("pane"), "symbol")
        .agg(F.sort_array(F.collect_list(tick)).alias("parts"), F.count(F.lit(1)).alias("n"))
    )
    panes = ordered.select(
        "pane",
        "symbol",
        F.struct(
            F.col("pane.start").alias("start"),
            F.element_at("parts", 1)["first"].alias("first"),
            F.element_at("parts", -1)["last"].alias("last"),
            _steps(F.col("parts")).alias("steps"),
        ).alias("part"),
        "n",
    )
    joined = panes.groupBy(F.window(F.window_time("pane"), size, slide).alias("window"), "symbol").agg(
        F.sort_array(F.collect_list("part")).alias("parts"), F.sum("n").alias("n")
    )
    between = _steps(F.col("parts"))
    total = lambda name: F.aggregate("parts", between[name], lambda sum_, part: sum_ + part["steps"][name])
    steps = joined.select("window", "symbol", total("gain").alias("gain"), total("loss").alias("loss"), "n")
    moved = F.col("gain") + F.col("loss")
    return flatten_window(steps.select("window", "symbol", F.when(moved > 0, 100 * F.col("gain") / moved).alias("rsi"), "n"))


def pane_window_sums(
    ticks: DataFrame, size: str = DEFAULT_SIZE, pane: str = DEFAULT_SLIDE, watermark: str = WATERMARK
) -> DataFrame:
    """Streaming window sums rolled up from tumbling pane sums.

    Ticks are summed once into panes as wide as the slide; each closed pane then adds into
    the ``size`` windows that contain it, found from the pane's last instant. Every window
    size reuses the same pane aggregation, and each tick is expanded once, not once per
    window holding it.
    """
    panes = (
        ticks.withWatermark("ts", watermark)
        .groupBy(F.window("ts", pane).alias("pane"), "symbol")
        .agg(
            exact_sum("close").alias("sum_close"),
            exact_sum("open").alias("sum_open"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    rolled = panes.groupBy(F.window(F.window_time("pane"), size, pane).alias("window"), "symbol").agg(
        exact_total("sum_close").alias("sum_close"), exact_total("sum_open").alias("sum_open"), F.sum("n").alias("n")
    )
    return rolled


def moving_average_rows(sums: DataFrame) -> DataFrame:
    return sums.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "symbol",
        exact_mean(F.col("sum_close"), F.col("n")).alias("avg_close"),
        "n",
    )


def max_profit_rows(sums: DataFrame) -> DataFrame:
    """Per closed window, the symbol with the greatest average profit (ties: smallest symbol).

    A second aggregation chained on the window sums; append mode emits a window once all
    its symbols are final.
    """
    profits = sums.select(
        "window", "symbol", exact_mean(exact_difference(F.col("sum_close"), F.col("sum_open")), F.col("n")).alias("avg_profit")
    )
    key = F.struct((-F.col("avg_profit")).alias("neg"), F.col("symbol"))
    best = profits.groupBy("window").agg(F.min_by(F.struct("symbol", "avg_profit"), key).alias("best"))
    return best.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col("best.symbol").alias("symbol"),
        F.col("best.avg_profit").alias("avg_profit"),
    )


def window_reduce_rows(sums: DataFrame) -> DataFrame:
    return flatten_window(sums.select("window", "symbol", "total_volume", "max_high", "min_low", "n"))


ANALYSES = {
    "moving_average": moving_average_rows,
    "max_profit": max_profit_rows,
    "window_reduce": window_reduce_rows,
}


def append_rows(rows: DataFrame, name: str, output: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append a stream of final rows to ``output/<name>``, with a checkpoint of its own."""
    return _sink(rows, f"{output}/{name}", f"{output}/_checkpoints/{name}", trigger)


def window_job(
    ticks: DataFrame,
    analysis: str,
    output: str,
    trigger: dict = AVAILABLE_NOW,
    watermark: str = WATERMARK,
    offset: str | None = None,
) -> StreamingQuery:
    """Append the closed windows of ``analysis`` over a tick stream to ``output/<analysis>``."""
    return append_rows(ANALYSES[analysis](window_sums(ticks, watermark=watermark, offset=offset)), analysis, output, trigger)


def ingested_ticks(spark: SparkSession, ingest: str) -> DataFrame:
    """The accepted ticks that :func:`ingest_ticks` writes to ``ingest``, as a stream.

    May start before the ingest has written anything.
    """
    make_folder(spark, f"{ingest}/tables")
    return spark.readStream.schema(INGESTED_SCHEMA).parquet(f"{ingest}/tables").filter(F.col("table") == "ticks")
