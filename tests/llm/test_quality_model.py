"""The quality model by its accuracy on held-out labels, and its parts against plain sums."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm import odd_rows
from tickwise.llm import queries, quality_model


def ranked_right(scores: np.ndarray, labels: np.ndarray) -> float:
    """Share of pairs of a good and a bad document in which the good one scores higher."""
    good, bad = scores[labels == 1], scores[labels == 0]
    return (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2


def test_held_out_labels(spark, medium):
    found = queries.quality_scores(spark, medium)
    rows = found.join(queries.table(spark, medium, "labels"), "doc_id").filter("held_out and quality is not null").toPandas()
    labels, scores = rows["quality"].to_numpy(), rows["score"].to_numpy()
    assert (labels == 0).sum() > 5
    assert ranked_right(scores, labels) > 0.97
    assert (rows["predicted"] == labels).mean() > 0.93
    assert (rows["predicted"][labels == 1]).mean() > 0.97


def test_context_vectors_against_plain_sums(spark):
    texts = ["the cat, the dog", None, "", "the cat"]
    vectors = quality_model.word_vectors(spark.createDataFrame([(t,) for t in texts], "text string").repartition(2))
    places, signs = quality_model._index_vectors()
    buckets = lambda text: quality_model._tokens(quality_model.pa.array([text.encode()]))[1].tolist()
    want = np.zeros_like(vectors)
    for text in texts:
        words = buckets(text or "")
        for i, of in enumerate(words):
            for j, by in enumerate(words):
                if 0 < abs(i - j) <= 2:
                    np.add.at(want[of], places[by], signs[by])
    assert len(buckets("the cat, the dog")) == 5
    assert np.allclose(vectors, want / np.maximum(np.linalg.norm(want, axis=1, keepdims=True), 1))


@pytest.mark.parametrize("step", [8, quality_model.POOL_BYTES])
def test_odd_documents(spark, monkeypatch, step):
    monkeypatch.setattr(quality_model, "POOL_BYTES", step)
    docs = odd_rows.documents(spark).filter("length(text) < 1000 or text is null")
    vectors = np.random.default_rng(1).normal(size=(quality_model.BUCKETS, quality_model.DIMENSIONS)).astype(np.float32)
    pooled = quality_model.pool(docs, vectors)
    texts = {row["doc_id"]: row["text"] for row in docs.select("doc_id", "text").collect() if row["doc_id"] is not None}
    assert pooled.count() == docs.count()
    for doc_id, features in pooled.filter("doc_id is not null").collect():
        _, buckets = quality_model._tokens(quality_model.pa.array([(texts[doc_id] or "").encode()]))
        rows = vectors[buckets].astype(float) if len(buckets) else np.zeros((1, vectors.shape[1]))
        mean = rows.mean(axis=0)
        want = [*mean, *rows.std(axis=0), np.linalg.norm(mean), np.log1p(len(buckets))]
        assert np.allclose(features, want, atol=1e-4)


def test_labels_that_teach_nothing(spark):
    docs = odd_rows.documents(spark)
    pooled = quality_model.pool(docs, np.zeros((quality_model.BUCKETS, quality_model.DIMENSIONS), np.float32))
    for rows, want in (([], 0.5), ([(1, 1), (2, 1), (3, None), (None, 0)], 1.0)):
        model = quality_model.learn(pooled, spark.createDataFrame(rows, "doc_id long, quality int"))
        assert {row["score"] for row in quality_model.score(pooled, model).collect()} == {want}


def test_empty_table(spark):
    docs = odd_rows.documents(spark).limit(0)
    assert quality_model.pool(docs, quality_model.word_vectors(docs)).count() == 0
