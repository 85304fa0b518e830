"""Batch jobs that win back rejected ticks and build the tick table analyses can trust."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.decode import PRICE_KEYS, TOP_LEVEL_KEYS, decode_stages, is_one_value
from tickwise.operators.quality import nfkc_upper_trimmed, sanity_rules
from tickwise.plans.history import decode_ticks_job, read_split
from tickwise.plans.windows import topic_ticks
from tickwise.schemas import MESSAGE_KEY, TICK_COLUMNS
from tickwise.session import run_folder
from tickwise.sources import store
from tickwise.sources.tables import read_instruments

#: Milliseconds since the epoch at the end of the year 9999.
LAST_MILLISECOND = 253_402_300_799_999


def _spellings(obj: Column, name: str) -> Column:
    """Keys of a JSON object that spell ``name`` in any ASCII case; the exact one alone if present."""
    same = F.filter(F.map_keys(obj), lambda key: key.rlike(f"(?i)^{name}\\z"))
    return F.when(F.array_contains(same, name), F.array(F.lit(name))).otherwise(same)


def _usual_time(text: Column) -> Column:
    """A payload time in one of the foreign formats rewritten to the accepted one."""
    millis = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
    instant = F.when(millis <= LAST_MILLISECOND, F.timestamp_millis(millis))
    american = F.regexp_extract(text, r"^([0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2})\z", 1) != ""
    turned = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2))
    return (
        F.when(instant.isNotNull(), F.date_format(instant, "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))
        .when(american, F.concat(turned, F.substring(text, 11, 9)))
        .otherwise(text)
    )


def repaired_ticks(rejects: DataFrame) -> DataFrame:
    """Ticks of rejected messages (``MESSAGE_KEY, reason, value``) whose faults are only of form.

    Key case is ignored, unless several spellings of a name leave open which one counts; unknown
    keys are dropped; foreign time formats are read. What remains is written as a plain message
    and has to pass the usual decoding.
    """
    obj = F.try_variant_get(F.try_parse_json("value"), "$", "map<string,variant>")
    parsed = rejects.withColumn("obj", F.when(is_one_value(F.col("value")), obj))
    keyed = parsed.filter(F.col("obj").isNotNull()).select("*", *[_spellings(F.col("obj"), k).alias(f"k_{k}") for k in TOP_LEVEL_KEYS])
    bars = keyed.withColumn("bar", F.try_variant_get(F.try_element_at("obj", F.get("k_priceData", 0)), "$", "map<string,variant>"))
    bars = bars.select("*", *[_spellings(F.col("bar"), k).alias(f"k_{k}") for k in PRICE_KEYS])
    clear = reduce(lambda a, b: a & b, [F.coalesce(F.size(f"k_{k}") <= 1, F.lit(True)) for k in (*TOP_LEVEL_KEYS, *PRICE_KEYS)])

    def member(obj: str, key: str, value: Column | None = None) -> Column:
        """``"key": value`` as JSON text, or null if the object lacks the key."""
        found = F.try_element_at(obj, F.get(f"k_{key}", 0))
        return F.concat(F.lit(f'"{key}":'), F.to_json(found) if value is None else value)

    time = F.try_variant_get(F.try_element_at("obj", F.get("k_timestamp", 0)), "$", "string")
    time_json = F.concat(F.lit('"'), _usual_time(time), F.lit('"'))
    bar_json = F.concat(F.lit("{"), F.concat_ws(",", *[member("bar", k) for k in PRICE_KEYS]), F.lit("}"))
    bar_json = F.when(F.col("bar").isNotNull(), bar_json)
    message = F.concat(
        F.lit("{"),
        F.concat_ws(",", member("obj", "symbol"), member("obj", "timestamp", time_json), member("obj", "priceData", bar_json)),
        F.lit("}"),
    )
    plain = bars.filter(clear).select(*MESSAGE_KEY, F.col("reason").alias("first_reason"), "value", message.alias("message"))
    decoded = decode_stages(plain, "message").filter(F.col("reason").isNull())
    return decoded.select(*MESSAGE_KEY, F.col("first_reason").alias("reason"), *TICK_COLUMNS)


def repair_quarantine(spark: SparkSession, tables: str) -> None:
    """Move ticks that can be repaired from the quarantine to the ticks table, both in ``tables``.

    Repaired ticks keep the reason they were once rejected for. They are added before the
    quarantine is replaced, and only if they are not there yet, so the job can be repeated at
    any point.
    """
    quarantine = read_split(spark, tables, "quarantine")
    repaired = store.written(repaired_ticks(quarantine.select(*MESSAGE_KEY, "reason", "value")), "repaired-ticks")
    known = read_split(spark, tables, "ticks").filter(F.col("reason").isNotNull()).select(*MESSAGE_KEY)
    new = repaired.join(known, [*MESSAGE_KEY], "left_anti").withColumns({"value": F.lit(None).cast("string"), "table": F.lit("ticks")})
    new.write.mode("append").partitionBy("table").parquet(tables)
    left = store.written(quarantine.join(repaired.select(*MESSAGE_KEY), [*MESSAGE_KEY], "left_anti"), "quarantine-left")
    store.overwrite_partitions(left.withColumn("table", F.lit("quarantine")), tables, ("table",))


def repair_rejected_ticks(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Decode the topic, repair its quarantine, and return the ticks won back."""
    output = output or run_folder(spark, "repair_rejected_ticks")
    decode_ticks_job(spark, folder, output)
    repair_quarantine(spark, output)
    repaired = read_split(spark, output, "ticks").filter(F.col("reason").isNotNull())
    return repaired.select(*MESSAGE_KEY, "reason", *TICK_COLUMNS)


def trusted_ticks_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write every tick either to the trusted table or aside with a reason; return the trusted ones.

    A tick is trusted if its symbol, as sent or normalized, is in the instrument list, its bar
    is possible, and it is the latest message for its symbol and time. Reasons otherwise:
    ``unknown_symbol``, ``impossible_bar``, ``superseded``.
    """
    output = output or run_folder(spark, "trusted_ticks_table")
    ticks = store.written(topic_ticks(spark, folder, keep=("timestamp",)), "trusted-input")
    listed = read_instruments(spark, folder).select(F.col("symbol").alias("listed")).distinct()
    # Symbols are looked up once each, not once per tick.
    sent = ticks.select(F.col("symbol").alias("sent")).filter("sent is not null").distinct()
    sent = sent.withColumn("normal", nfkc_upper_trimmed("sent"))
    exact = sent.join(listed, F.col("sent") == F.col("listed"), "left").withColumnRenamed("listed", "as_sent")
    matched = exact.join(listed, F.col("normal") == F.col("listed"), "left")
    symbols = store.written(matched.select("sent", F.coalesce("as_sent", "listed").alias("known")), "trusted-symbols")

    impossible = reduce(lambda a, b: a | b, [condition for _, condition in sanity_rules()])
    reason = F.when(F.col("known").isNull(), "unknown_symbol").when(impossible, "impossible_bar")
    judged = ticks.join(symbols, F.col("symbol") == F.col("sent"), "left").select(
        F.coalesce("known", "symbol").alias("symbol"),
        *TICK_COLUMNS[1:],
        F.col("symbol").alias("sent_symbol"),
        *MESSAGE_KEY,
        "timestamp",
        reason.alias("reason"),
    )
    latest = Window.partitionBy("symbol", "ts").orderBy(*[F.desc(c) for c in ("timestamp", "offset", "partition", "topic")])
    good = judged.filter(F.col("reason").isNull()).withColumn(
        "reason", F.when(F.row_number().over(latest) == 1, "trusted").otherwise("superseded")
    )
    store.write_new(good.unionByName(judged.filter(F.col("reason").isNotNull())), output, ("reason",))
    trusted = spark.read.parquet(output).filter(F.col("reason") == "trusted")
    return trusted.select(*TICK_COLUMNS, "sent_symbol", *MESSAGE_KEY)
