"""A learned quality score from word vectors and a small neural network.

Word vectors come from random indexing: every word has a fixed random index vector, and its
context vector is the sum of the index vectors of the words around it, over the whole corpus.
Words are kept by hash bucket, so the table has the same size for every corpus and no word is
left out. A document is the mean and spread of its words' vectors; a network with one hidden
layer turns that into a score, whose temperature is set on labels that it was not fitted to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.word_arrays import BLANKS, Words, byte_codes, find_words, mixed, text_blocks

BUCKETS, DIMENSIONS = 1 << 13, 32
#: Entries of an index vector that are not 0, and how many words around a word make its context.
ENTRIES, REACH = 2, 2
#: Labelled documents, about, that the network is fitted to.
SAMPLE = 20_000
HIDDEN, STEPS, RATE, DECAY = 24, 400, 0.02, 1e-4
#: Part of the sample that sets the temperature instead of the weights.
CALIBRATION = 0.2
#: Bytes of text pooled at a time: each word takes a row of vectors meanwhile.
POOL_BYTES = 1 << 19


def _tokens(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words and strings of ASCII signs, and the bucket of each."""
    sign = [not chr(b).isalnum() for b in range(128)] + [False] * 128
    words = find_words(texts, byte_codes(BLANKS), np.where(sign, 2, 1))
    return words, (mixed(words.codes) % np.uint64(BUCKETS)).astype(np.int64)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Per bucket, the dimensions that its index vector uses and their signs."""
    draw = np.random.default_rng(12)
    return draw.integers(0, DIMENSIONS, (BUCKETS, ENTRIES)), draw.choice([-1, 1], (BUCKETS, ENTRIES))


def word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Context vectors of all buckets, of length 1, from every text of ``docs``.

    Tasks add up their own texts; what leaves them has one row per bucket.
    """

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _index_vectors()
        total = np.zeros(BUCKETS * DIMENSIONS)
        for block in text_blocks(batches, 0):
            words, buckets = _tokens(block.column(0))
            text = np.repeat(np.arange(block.num_rows), np.diff(words.first))
            for distance in range(1, REACH + 1):
                together = text[distance:] == text[:-distance]
                left, right = buckets[:-distance][together], buckets[distance:][together]
                for of, by in ((left, right), (right, left)):
                    for entry in range(ENTRIES):
                        total += np.bincount(of * DIMENSIONS + places[by, entry], signs[by, entry], len(total))
        rows = total.reshape(BUCKETS, DIMENSIONS).astype(np.int64)
        used = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(column) for column in rows[used].T)], ["bucket", *names])

    names = [f"d{i}" for i in range(DIMENSIONS)]
    rows = docs.select(F.col(text_column).cast("binary").alias("text"))
    parts = rows.mapInArrow(contexts, ", ".join(f"{name} long" for name in ["bucket", *names]))
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for bucket, *vector in parts.groupBy("bucket").agg(*[F.sum(name) for name in names]).collect():
        vectors[bucket] = vector
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool(docs: DataFrame, vectors: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column`` and ``features``, all 0 for a text without words.

    Features are the mean and the spread of the word vectors, the length of the mean (1 if a text
    says one thing only) and the logarithm of the number of words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, 1, POOL_BYTES):
            words, buckets = _tokens(block.column(1))
            n = np.diff(words.first)
            sums = np.zeros((block.num_rows, 2 * DIMENSIONS))
            # A long text is added up in steps.
            for low in range(0, len(buckets), POOL_BYTES // 4):
                part = shared.value[buckets[low : low + POOL_BYTES // 4]].astype(float)
                first = np.clip(words.first[:-1] - low, 0, len(part))
                texts = np.flatnonzero((first < len(part)) & (np.clip(words.first[1:] - low, 0, len(part)) > first))
                sums[texts] += np.hstack([np.add.reduceat(p, first[texts], axis=0) for p in (part, part * part)])
            mean, square = np.hsplit(sums / np.maximum(n, 1)[:, None], 2)
            spread = np.sqrt(np.maximum(square - mean**2, 0))
            features = np.hstack([mean, spread, np.linalg.norm(mean, axis=1, keepdims=True), np.log1p(n)[:, None]])
            values = pa.array(features.astype(np.float32).ravel())
            ends = pa.array(np.arange(block.num_rows + 1, dtype=np.int32) * features.shape[1])
            yield pa.RecordBatch.from_arrays([block.column(0), pa.ListArray.from_arrays(ends, values)], ["id", "features"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, features array<float>"
    return rows.mapInArrow(pooled, schema).withColumnRenamed("id", id_column)


def _logits(features: np.ndarray, network: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh((features - network["mean"]) / network["scale"] @ network["w1"] + network["b1"])
    return hidden @ network["w2"] + network["b2"], hidden


def probabilities(features: np.ndarray, network: dict[str, np.ndarray]) -> np.ndarray:
    """Calibrated probability of label 1 per row of features."""
    return 1 / (1 + np.exp(-np.clip(_logits(features, network)[0] / network["temperature"], -30, 30)))


def fit_network(features: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Fit the network to rows of features and labels of 0 and 1."""
    draw = np.random.default_rng(3)
    aside = draw.random(len(labels)) < CALIBRATION
    x, y = features[~aside], labels[~aside]
    weights = {
        "w1": draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)),
        "b1": np.zeros(HIDDEN),
        "w2": draw.normal(0, HIDDEN**-0.5, HIDDEN),
        "b2": np.zeros(1),
    }
    network = weights | {"mean": x.mean(axis=0), "scale": x.std(axis=0) + 1e-6, "temperature": np.ones(1)}
    scaled = (x - network["mean"]) / network["scale"]
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}
    for step in range(1, STEPS + 1):
        logits, hidden = _logits(x, network)
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y) / len(y)
        back = np.outer(error, network["w2"]) * (1 - hidden**2)
        slopes = {"w1": scaled.T @ back, "b1": back.sum(axis=0), "w2": hidden.T @ error, "b2": error.sum(keepdims=True)}
        for name, slope in slopes.items():
            slope = slope + DECAY * network[name]
            first, second = moments[name]
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            network[name] -= RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    if aside.any():
        logits, wanted = _logits(features[aside], network)[0], 2 * labels[aside] - 1
        temperatures = np.geomspace(0.25, 16, 61)
        losses = [np.logaddexp(0, -wanted * logits / t).mean() for t in temperatures]
        network["temperature"] = temperatures[[int(np.argmin(losses))]]
    return network


def learn(pooled: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality", sample: int = SAMPLE) -> dict | float:
    """Fit a network to about ``sample`` labelled documents, chosen by a hash of their id.

    Where labels are all alike or absent, the result is the score that all documents get.
    """
    known = labels.filter(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).select(id_column, F.col(label_column).alias("_label"))
    share = min(1.0, sample / max(known.count(), 1))
    chosen = known.filter(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = sorted(tuple(row) for row in pooled.join(chosen, id_column).select(id_column, "_label", "features").collect())
    wanted = np.array([row[1] for row in rows], float)
    if len(set(wanted)) < 2:
        return float(wanted[0]) if len(wanted) else 0.5
    return fit_network(np.array([row[2] for row in rows], float), wanted)


def score(pooled: DataFrame, model: dict | float, id_column: str = "doc_id") -> DataFrame:
    """One row per document: ``id_column`` and ``score``, the probability of label 1."""
    if isinstance(model, float):
        return pooled.select(id_column, F.lit(model).alias("score"))
    shared = pooled.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                features = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(probabilities(features, shared.value))], ["id", "score"])

    rows = pooled.select(F.col(id_column).alias("id"), "features")
    return rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_column)
