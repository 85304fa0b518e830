"""Targets against repeated resharing, and the words taken against the targets."""

from __future__ import annotations

import pytest

from tests.llm import odd_rows
from tickwise.llm.source_mixing import mix_sources, source_targets, write_mix


def reshared(sizes: dict, weights: tuple, times: int) -> dict:
    """Share the total by weight; stop sources that are above their limit and share their excess."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = {}, float(sum(sizes.values())), set(order)
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if share[s] > times * sizes[s]}
        if not above:
            return target | share
        for s in above:
            target[s] = float(times * sizes[s])
            left -= target[s]
        open_ -= above
    return target


@pytest.mark.parametrize(
    "sizes",
    [{"a": 10, "b": 1000, "c": 1000}, {"b": 1, "a": 1, None: 500, "ä": 70, "Z": 3}, {"only": 7}, {"a": 0, "b": 0}, {"a": 0, "b": 9}],
)
def test_targets_equal_repeated_resharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {row["source"]: row["target"] for row in source_targets(rows, (5, 2, 1), 3).collect()}
    assert got == pytest.approx(reshared(sizes, (5, 2, 1), 3))


def test_taken_words_meet_the_targets(spark):
    rows = [(i, "w " * (i % 37), ["x", "y", "z", None][min(i % 7, 3)]) for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(8)
    mixed = mix_sources(spark, docs).toPandas()
    assert len(mixed) == len(rows)
    assert (mixed["taken"] <= 3 * mixed["size"]).all()
    for _, group in mixed.groupby("source", dropna=False):
        assert group["taken"].sum() == round(group["target"].iloc[0])
    again = mix_sources(spark, docs.repartition(3)).toPandas()
    assert sorted(map(str, mixed.values.tolist())) == sorted(map(str, again.values.tolist()))


def test_a_few_more_documents_leave_the_order_as_it_was(spark):
    """8,190 documents and twelve more: few of the old ones change their share."""
    rows = [(i, "w " * (1 + i % 37), "xyz"[min(i % 7, 2)]) for i in range(8_202)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    few, more = ({row["doc_id"]: row["taken"] for row in mix_sources(spark, d).collect()} for d in (docs.filter("doc_id < 8190"), docs))
    assert sum(more[doc_id] != taken for doc_id, taken in few.items()) < 60


def test_odd_rows(spark):
    docs = odd_rows.documents(spark)
    mixed = mix_sources(spark, docs)
    assert mixed.count() == docs.count()
    sizes = sorted((row["doc_id"], row["size"]) for row in mixed.filter("doc_id is not null").collect())
    texts = docs.filter("doc_id is not null").select("doc_id", "text").collect()
    assert sizes == sorted((row["doc_id"], len(odd_rows.spaced_words(row["text"]))) for row in texts)
    assert mix_sources(spark, docs.limit(0)).count() == 0


def test_written_texts_hold_the_words_taken(spark):
    docs = odd_rows.documents(spark)
    written = write_mix(spark, docs)
    assert written.columns == [*docs.columns, "epoch", "taken"]
    rows = written.collect()
    assert all(len(odd_rows.spaced_words(row["text"])) == row["taken"] > 0 for row in rows)
    # Copies that share a cut round it up by less than a word each.
    assert 0 <= sum(row["taken"] for row in rows) - mix_sources(spark, docs).toPandas()["taken"].sum() < 3
