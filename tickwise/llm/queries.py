"""The operators applied to whole tables in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    collocations,
    decontamination,
    html_text,
    language_id,
    license_scan,
    quality_model,
    quality_rules,
    simhash,
    source_mixing,
    url_filters,
)
from tickwise.sources.store import written

#: Host, path and action of the crawl rules.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, url_filters.RULE_SCHEMA)
    return url_filters.judge_urls(table(spark, folder, "pages"), rules)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan_licenses(table(spark, folder, "documents")).drop("places")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality ledger of every document with the verdicts of the base and current policies."""
    ledger = quality_rules.quality_ledger(table(spark, folder, "documents"))
    return ledger.select("*", (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"))


def mix_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of the sources takes from every document."""
    mixed = source_mixing.mix_sources(spark, table(spark, folder, "documents"))
    return mixed.select("doc_id", *[F.col(c) for c in ("size", "source_size", "target", "taken", "source")])


def held_out() -> Column:
    """A fixed third of all documents, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, folder, "documents")
    found = language_id.identify(docs.select("doc_id", "text"), language_id.learn(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_distance=4)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and whether that is too much."""
    found = decontamination.find_contamination(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.drop("spans")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def repetition_digests(found: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the longest one, and digests of all runs and of the collapsed text."""
    order = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("p"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_longest", order).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_longest.s").alias("start"),
        (-F.col("_longest.l")).alias("length"),
        F.col("_longest.p").alias("period"),
        F.floor(-1000 * F.col("_longest.l") / F.col("_longest.p")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


#: Least score of a document that counts as good.
GOOD_SCORE = 0.3


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document; a fifth of all ids is kept from training to measure it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    aside = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    pooled = written(quality_model.pool(docs, quality_model.word_vectors(docs)), "pooled-documents")
    found = quality_model.score(pooled, quality_model.learn(pooled, table(spark, folder, "labels").filter(~aside)))
    return found.select("doc_id", aside.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.find_collocations(table(spark, folder, "documents"))
