"""Mix sources to target weights by words, cutting each source at its exact budget.

Documents get a hash-random key. Each source is sorted by it in ranges: word counts are
summed per key range, the ranges are accumulated, and only the range in which a source's
budget ends is looked at document by document. The result of that search is one cut per
source, with which every document's share follows from its own key, so texts never move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.columns import SPACED_WORD
from tickwise.sources.store import written

#: Documents per key range, on average.
RANGE_ROWS = 4096


def word_count(text: Column) -> Column:
    """Number of words between blanks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Per source of ``sizes`` (``source, size``): ``source, source_size, target``.

    Sources in code-point order, null last, take the weights in turn and share the total of
    all sizes by them. A target stops at ``max_epochs`` times its source's size and the
    excess is shared again by weight until no target is above. That level is found directly:
    with sources sorted by the share at which they fill up, a source is full exactly if the
    total still suffices when every later source gets as much per weight.

    Works on one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source: small enough for windows over the whole table.
    everything = Window.partitionBy(F.lit(0))
    position = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.lit([float(w) for w in weights]), (position % len(weights) + 1).cast("int"))
    capped = totals.select(
        "source",
        "source_size",
        weight.alias("weight"),
        F.sum("source_size").over(everything).cast("double").alias("total"),
        (F.col("source_size") * F.lit(float(max_epochs))).alias("cap"),
    ).withColumn("fills_at", F.col("cap") / F.col("weight"))
    earlier = everything.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = capped.select(
        "*",
        F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)).alias("cap_before"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))).alias("weight_left"),
    ).withColumn("full", F.col("cap_before") + F.col("fills_at") * F.col("weight_left") <= F.col("total"))
    open_total = F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(everything)
    return ranked.select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("cap"))
        .otherwise(F.least("cap", open_total * F.col("weight") / open_weight))
        .alias("target"),
    )


def source_cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: its size and target, the whole ``epochs`` it gives, and the cut of the last one.

    In the last epoch documents with a key below ``cut_key`` are taken whole, those with that
    key (one document, or exact copies) give ``cut_words`` words each, later ones none.
    ``sizes`` has ``source, key, size``.
    """
    budget = F.round("target").cast("long")
    goals = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    ).withColumn("rest", budget - F.col("epochs") * F.col("source_size"))

    # Ranges share their keys' leading bits: more of them do not change the order of the keys.
    bits = max(1, (sizes.count() // RANGE_ROWS).bit_length())
    ranged = sizes.withColumn("range", F.shiftright("key", 64 - bits))
    per_range = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source").orderBy("range")
    ends = per_range.withColumn("through", F.sum("range_size").over(before)).join(
        goals.select(F.col("source").alias("goal_source"), "rest"), F.col("source").eqNullSafe(F.col("goal_source"))
    )
    cut_range = ends.filter(
        (F.col("rest") > F.col("through") - F.col("range_size")) & (F.col("rest") <= F.col("through"))
    ).select(
        "goal_source",
        F.col("range").alias("cut_range"),
        (F.col("rest") - F.col("through") + F.col("range_size")).alias("rest_in_range"),
    )
    units = (
        ranged.join(
            cut_range,
            F.col("source").eqNullSafe(F.col("goal_source")) & (F.col("range") == F.col("cut_range")),
        )
        .groupBy("source", "cut_range", "rest_in_range", "key")
        .agg(F.sum("size").alias("unit_size"), F.count(F.lit(1)).alias("copies"))
        .withColumn("unit_end", F.sum("unit_size").over(Window.partitionBy("source").orderBy("key")))
    )
    unit_start = F.col("unit_end") - F.col("unit_size")
    cut = units.filter((F.col("rest_in_range") > unit_start) & (F.col("rest_in_range") <= F.col("unit_end"))).select(
        F.col("source").alias("cut_source"),
        F.col("key").alias("cut_key"),
        F.ceil((F.col("rest_in_range") - unit_start) / F.col("copies")).alias("cut_words"),
    )
    return goals.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        F.col("source").alias("cut_source"),
        "source_size",
        "target",
        "epochs",
        "cut_key",
        "cut_words",
    )


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str, seed: int) -> DataFrame:
    text = F.col(text_column)
    return docs.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        word_count(text).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column), text).alias("key"),
    )


def _last_epoch_words() -> Column:
    """Words of a document that its source's last, partial epoch takes."""
    return (
        F.when(F.col("cut_key").isNull(), 0)
        .when(F.col("key") < F.col("cut_key"), F.col("size"))
        .when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words"))
        .otherwise(0)
        .cast("long")
    )


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: int = 3,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How much of every document a weighted mix takes, in words, repeats counted.

    One row per row of ``docs``: ``id_column, source, size, source_size, target, taken``.
    The words taken from a source add up to its target, rounded, and reruns agree: the order
    within a source depends on ``seed``, the id and the text alone. A null text has size 0;
    null sources form a source of their own; exact copies share the same fate. An empty
    table gives no rows.
    """
    sizes = written(_sized(docs, id_column, text_column, source_column, seed), "mix-sizes")
    cuts = written(source_cuts(sizes, source_targets(sizes, weights, max_epochs)), "mix-cuts")
    return sizes.join(cuts, F.col("source").eqNullSafe(F.col("cut_source"))).select(
        F.col("id").alias(id_column),
        "source",
        "size",
        "source_size",
        "target",
        (F.col("epochs") * F.col("size") + _last_epoch_words()).alias("taken"),
    )


def write_mix(
    spark: SparkSession,
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """The mixed corpus itself: the rows of ``docs`` that the mix takes, once per epoch.

    Adds ``epoch`` (from 0) and ``taken``, the words of that row. Where a budget ends inside a
    document, its text is cut after the last word taken. Documents without words are left
    out. Input columns named ``epoch`` or ``taken`` are replaced.
    """
    sizes = written(_sized(docs, "doc_id", "text", "source", seed), "mix-sizes")
    cuts = written(source_cuts(sizes, source_targets(sizes, weights, max_epochs)), "mix-cuts")
    columns = [c for c in docs.columns if c not in ("epoch", "taken")]
    rows = docs.select(
        F.struct(*columns).alias("doc"),
        F.col("source").alias("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("key"),
    ).join(cuts, F.col("source").eqNullSafe(F.col("cut_source")))
    shares = F.concat(F.array_repeat(F.col("size"), F.col("epochs").cast("int")), F.array(_last_epoch_words()))
    taken = rows.select("doc", "size", F.posexplode(shares).alias("epoch", "taken")).filter(F.col("taken") > 0)
    # Splitting off ``taken`` words leaves the rest of the text, unsplit, as the last piece.
    opens_blank = F.col("doc.text").rlike(r"^[\x20\x09-\x0D]").cast("int")
    pieces = F.split(F.col("doc.text"), r"[\x20\x09-\x0D]+", (F.col("taken") + 1 + opens_blank).cast("int"))
    head = F.regexp_replace(
        F.left(F.col("doc.text"), F.length("doc.text") - F.length(F.element_at(pieces, -1))), r"[\x20\x09-\x0D]+$", ""
    )
    text = F.when(F.col("taken") < F.col("size"), head).otherwise(F.col("doc.text"))
    return taken.select(
        *[text.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in columns], "epoch", "taken"
    )
