"""Stages of the corpus pipeline on made-up rows with null, repeated and shared ids."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm import odd_rows


def _prose(stem: str) -> str:
    """A hundred different words that start alike."""
    return " ".join(f"{stem}{a}{b}" for a in "aeioubcdfg" for b in "lmnprstvxz")


STORY, OTHER, QUESTION = _prose("sto"), _prose("the"), _prose("que")
JUNK = "# $ % & | " * 40


def _documents(spark):
    """Odd rows, and texts that share an id with another text or have none."""
    texts = [(70, STORY), (70, STORY), (70, "12 34"), (71, OTHER), (71, JUNK + "a"), (71, QUESTION)]
    texts += [(None, t) for t in (STORY, "12 34", JUNK + "a", QUESTION)]
    rows = spark.createDataFrame([(i, t, "en", "a") for i, t in texts], "doc_id long, text string, lang string, source string")
    return odd_rows.documents(spark).unionByName(rows, allowMissingColumns=True)


def _rows(docs):
    return Counter((row["doc_id"], row["text"]) for row in docs.select("doc_id", "text").collect())


def test_every_stage_judges_rows_not_ids(spark, scratch):
    spark.createDataFrame([("q", QUESTION)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = _documents(spark)
    before = _rows(docs)

    kept = _rows(corpus_pipeline.known_language(spark, docs, scratch))
    assert kept == Counter({row: n for row, n in before.items() if any(map(str.isalpha, row[1] or ""))})

    kept = _rows(corpus_pipeline.good_quality(spark, docs, scratch))
    assert not any(text and text.startswith(JUNK) for _, text in kept)
    assert kept[70, STORY] == 2 and kept[None, STORY] == kept[71, OTHER] == 1

    kept = _rows(corpus_pipeline.first_of_near_duplicates(spark, docs, scratch))
    assert set(Counter(text for _, text in kept.elements()).values()) == {1}
    assert kept[70, STORY] == kept[71, OTHER] == kept[71, QUESTION] == kept[4, "One short line"] == 1

    kept = _rows(corpus_pipeline.free_of_benchmarks(spark, docs, scratch))
    assert kept == Counter({row: n for row, n in before.items() if row[1] != QUESTION})


def test_whole_run(spark, scratch):
    spark.createDataFrame([("q", QUESTION)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = _documents(spark)
    docs.write.parquet(f"{scratch}/documents.parquet")
    mixed = corpus_pipeline.run(spark, scratch)
    assert mixed.columns == [*docs.columns, "epoch", "taken"]
    whole = {(row["doc_id"], row["text"]) for row in mixed.filter("epoch = 0").collect()}
    assert len([1 for _, text in whole if STORY.startswith(text)]) == 1
    assert not any(text.startswith((JUNK, QUESTION[:40])) for _, text in whole)


def test_an_input_column_named_like_the_row_numbers(spark, scratch):
    """Its repeated values must not make a clean document go with a bad one."""
    spark.createDataFrame([("q", QUESTION)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, STORY, 7), (2, JUNK, 7), (3, "12 34", 7), (4, OTHER, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, corpus_row long").selectExpr("*", "'en' as lang", "'a' as source")
    docs.write.parquet(f"{scratch}/documents.parquet")
    mixed = corpus_pipeline.run(spark, scratch)
    assert mixed.columns == [*docs.columns, "epoch", "taken"]
    assert {tuple(row) for row in mixed.select("doc_id", "corpus_row").collect()} == {(1, 7), (4, None)}


def test_an_empty_corpus(spark, scratch):
    spark.createDataFrame([("q", QUESTION)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    odd_rows.documents(spark).limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
