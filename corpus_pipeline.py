"""Turn the raw ``documents`` table into a training mix, one stage after the other.

Every stage takes ``(spark, docs, folder)``, works on all documents that the stage before it
kept, and returns those that it keeps. Between stages the documents are written to shared
storage and read again, so a stage that is lost is redone from there.

Rows are judged and removed one by one, whatever their ids: ids may be null, repeated, or shared
by different texts. For that the first stage numbers the rows in a column of its own, which the
documents keep until they are mixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import decontamination, language_id, quality_rules, simhash, source_mixing
from tickwise.llm.queries import held_out, table
from tickwise.sources.store import written


#: Number of a document's row, unique within the corpus, and the mark by which the column is known.
ROW, MARK = "corpus_row", "numbered_by_corpus_pipeline"


def _row_column(docs: DataFrame) -> str | None:
    """Name of the column that :func:`_numbered` has added; a column of the input is none, whatever its name."""
    return next((field.name for field in docs.schema if field.metadata.get(MARK)), None)


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with row numbers, and their column; new ones are written with the rows, so that they stay the same."""
    row = _row_column(docs)
    if row is None:
        row = ROW
        while row.lower() in map(str.lower, docs.columns):
            row += "_"
        docs = written(docs.select("*", F.monotonically_increasing_id().alias(row, metadata={MARK: True})), "numbered")
    return docs, row


def _without(docs: DataFrame, rejected: DataFrame, row: str) -> DataFrame:
    """``docs`` without the rejected rows.

    Their numbers are written first: where they are few, Spark then knows it and texts stay in place.
    """
    return docs.join(written(rejected.select(row), "rejected"), row, "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that can be told; texts without any letter go."""
    docs, row = _numbered(docs)
    found = language_id.identify(docs, language_id.learn(docs.filter(~held_out())), row)
    return _without(docs, found.filter(found["lang_pred"] == language_id.UNDETERMINED), row)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    docs, row = _numbered(docs)
    return _without(docs, quality_rules.quality_ledger(docs, row).filter(~quality_rules.passes("v1")), row)


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates: the one with the smallest id, null last."""
    docs, row = _numbered(docs)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    placed = docs.select(place.alias("place"), "text")
    copies = simhash.later_copies(simhash.near_duplicates(placed, 4, 4, id_column="place"), "place")
    return _without(docs, copies.select(F.col("place.row").alias(row)), row)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not repeat too much of the benchmark."""
    docs, row = _numbered(docs)
    found = decontamination.find_contamination(spark, docs, table(spark, folder, "benchmark"), id_column=row)
    return _without(docs, found.filter("contaminated"), row)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents as often as their source's weight asks, cut at its budget."""
    row = _row_column(docs)
    return source_mixing.write_mix(spark, docs.drop(row) if row else docs)


STAGES = [
    ("language ID", known_language),
    ("quality rules", good_quality),
    ("SimHash near-dedup", first_of_near_duplicates),
    ("benchmark decontamination", free_of_benchmarks),
    ("mixing sources to target weights", mixed_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "corpus")
    return docs
