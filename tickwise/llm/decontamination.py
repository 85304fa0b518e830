"""Benchmark passages in training documents, found with an FM-index per training shard.

Documents are indexed once, shard by shard, into a table that any later benchmark can be
searched in. Every stretch of 13 benchmark words is looked up in each shard's index by
backward search, its occurrences are located, and overlapping ones merge into spans.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import fm_index
from tickwise.sources.store import written

WINDOW_WORDS = 13
#: Words after which a shard is closed; a document is never split.
SHARD_WORDS = 1 << 19
#: Characters of benchmark text searched in one pass over the index.
BLOCK_CHARS = 1 << 22

#: Byte table that lower-cases A-Z and blanks whatever is no digit, letter or part of a character beyond ASCII.
NORMAL = bytes(
    ord(chr(b).lower()) if b > 127 or chr(b) in string.ascii_letters + string.digits else 32 for b in range(128)
) + bytes(range(128, 256))

INDEX_SCHEMA = (
    "shard string, ids array<{id}>, starts array<int>, vocabulary binary, "
    "counts binary, levels array<binary>, sampled binary, positions binary"
)
HIT_SCHEMA = "shard string, place int, spans array<struct<start:int,end:int>>, items array<string>"


def normal_words(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text: ASCII letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(NORMAL).split()


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per shard of documents: their ids, where each starts, and the FM-index of their words.

    ``starts`` has one entry per document and the shard's end, in words, counting one break
    after every document. Word numbers are places in ``vocabulary`` plus two.
    """

    def shard(ids: list, texts: list[np.ndarray], numbers: dict[bytes, int], name: str, id_type: pa.DataType) -> pa.RecordBatch:
        starts = np.cumsum([0, *map(len, texts)])
        index = fm_index.build(np.concatenate([*texts, [fm_index.END]]))
        row = {"shard": name, "ids": ids, "starts": starts, "vocabulary": b" ".join(numbers), **index}
        types = {"ids": pa.list_(id_type), "starts": pa.list_(pa.int32()), "levels": pa.list_(pa.binary())}
        return pa.RecordBatch.from_arrays([pa.array([v], types.get(k)) for k, v in row.items()], list(row))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, numbers, size, n = [], [], {}, 0, 0
        partition, id_type = TaskContext.get().partitionId(), pa.null()
        for batch in batches:
            id_type = batch.schema.field(0).type
            for i in range(batch.num_rows):
                ids.append(batch.column(0)[i].as_py())
                words = normal_words(batch.column(1)[i].as_py())
                # Only the numbers are kept, with the break that ends a text.
                texts.append(np.array([*(numbers.setdefault(w, len(numbers) + 2) for w in words), fm_index.BREAK], np.int32))
                size += len(words)
                if size >= SHARD_WORDS:
                    yield shard(ids, texts, numbers, f"{partition}-{n}", id_type)
                    ids, texts, numbers, size, n = [], [], {}, 0, n + 1
            del batch  # before the next one is read
        if ids:
            yield shard(ids, texts, numbers, f"{partition}-{n}", id_type)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(indexed, INDEX_SCHEMA.format(id=rows.schema["id"].dataType.simpleString()))


@dataclass
class Phrases:
    """Distinct windows of benchmark words, last word first, and the items each comes from."""

    vocabulary: pa.Array
    words: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def phrases_of(items: list[tuple[str | None, bytes | None]], window_words: int) -> Phrases:
    """The windows of ``items`` (id, UTF-8 text); an item shorter than a window is one window."""
    vocabulary: dict[bytes, int] = {}
    windows: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        words = [vocabulary.setdefault(word, len(vocabulary)) for word in normal_words(text)]
        for start in range(max(1, len(words) - window_words + 1) if words else 0):
            windows.setdefault(tuple(words[start : start + window_words]), set()).add(item or "")
    table = np.full((len(windows), window_words), -1, np.int64)
    for row, window in enumerate(windows):
        table[row, : len(window)] = window[::-1]
    lengths = np.array([len(window) for window in windows], np.int64)
    return Phrases(pa.array(vocabulary, pa.binary()), table, lengths, [sorted(found) for found in windows.values()])


def _shard_hits(shard: dict, phrases: Phrases) -> Iterator[dict]:
    """Per document with a hit: its place in the shard, merged spans and items found."""
    known = pa.array(shard["vocabulary"].split(), pa.binary())
    numbers = pc.index_in(phrases.vocabulary, known).fill_null(-3).to_numpy(zero_copy_only=False) + 2
    numbers = np.append(numbers, -1)  # for the -1 that fills up short phrases
    index = fm_index.Searcher(shard["counts"], shard["levels"], shard["sampled"], shard["positions"])
    low, high = index.search(numbers[phrases.words], phrases.lengths)
    found = np.flatnonzero(high > low)
    times = high[found] - low[found]
    if not len(found):
        return
    phrase = np.repeat(found, times)
    at = index.locate(np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low[found], times))
    starts = np.array(shard["starts"])
    change = np.bincount(at, minlength=starts[-1] + 1) - np.bincount(at + phrases.lengths[phrase], minlength=starts[-1] + 1)
    # Documents are a break apart, so a span never reaches from one into the next.
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change) > 0, [0]])))
    span_start, span_end = edges[::2], edges[1::2]
    span_doc = np.searchsorted(starts, span_start, "right") - 1
    pairs = np.unique(np.stack([np.searchsorted(starts, at, "right") - 1, phrase]), axis=1)
    bounds = np.searchsorted(pairs[0], docs := np.unique(pairs[0])), np.searchsorted(pairs[0], docs, "right")
    for doc, a, b in zip(docs.tolist(), *bounds):
        own = slice(*np.searchsorted(span_doc, [doc, doc + 1]))
        spans = zip((span_start[own] - starts[doc]).tolist(), (span_end[own] - starts[doc]).tolist())
        yield {
            "shard": shard["shard"],
            "place": doc,
            "spans": [{"start": s, "end": e} for s, e in spans],
            "items": sorted({item for p in pairs[1, a:b] for item in phrases.items[p]}),
        }


def search_index(index: DataFrame, phrases: Phrases) -> DataFrame:
    """Documents of the index in which any of the phrases occurs."""
    shared = index.sparkSession.sparkContext.broadcast(cloudpickle.dumps(phrases))
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    schema = pa.schema([("shard", pa.string()), ("place", pa.int32()), ("spans", spans), ("items", pa.list_(pa.string()))])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = cloudpickle.loads(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                (shard,) = batch.slice(i, 1).to_pylist()
                yield pa.RecordBatch.from_pylist(list(_shard_hits(shard, wanted)), schema)

    columns = ("shard", "starts", "vocabulary", "counts", "levels", "sampled", "positions")
    return index.select(*columns).mapInArrow(searched, HIT_SCHEMA)


def find_contamination(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """One row per document: how much of it stands in the benchmark.

    ``id_column``; ``n_words``; ``n_hit``: words inside any occurrence of a benchmark window;
    ``n_items`` and ``items_sha256``: number of items with such windows, and the digest of their
    ids, sorted as strings and comma-joined; ``contaminated``: whether some words are hit, at
    least one in ``words_per_hit``; ``spans``: the stretches hit, as word positions
    ``start`` to ``end`` (exclusive).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is
    shorter; items without words have none, and an item with a null id counts as one with
    an empty id. A null or empty document has no words. Repeated rows and null ids keep their
    own rows; other columns are not read.

    The benchmark reaches the tasks in blocks of about ``BLOCK_CHARS`` characters, each searched
    in one pass over the index, so no benchmark is too large.
    """
    index = written(build_index(docs, id_column, text_column), "fm-index")
    items = benchmark.select(
        F.col(item_column).cast("string").alias("item"), F.col(text_column).cast("binary").alias("text")
    )
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    found = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        hits = search_index(index, phrases_of([(row["item"], bytes(row["text"] or b"")) for row in part], window_words))
        found = hits if found is None else found.union(hits)
    found = written(found, "benchmark-hits")

    merged = found.groupBy("shard", "place").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("parts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    spans = F.aggregate(
        "parts",
        F.lit([]).cast("array<struct<start:int,end:int>>"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (span["start"] <= F.try_element_at(done, F.lit(-1))["end"]),
            F.array_append(
                F.slice(done, F.lit(1), F.size(done) - 1),
                F.struct(
                    F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                    F.greatest(F.try_element_at(done, F.lit(-1))["end"], span["end"]).alias("end"),
                ),
            ),
        ).otherwise(F.array_append(done, span)),
    )
    hits = merged.select(F.col("shard").alias("hit_shard"), F.col("place").alias("hit_place"), "items", spans.alias("spans"))
    places = index.select("shard", "starts", F.posexplode("ids").alias("place", "id")).select(
        "shard", "place", "id", (F.get("starts", F.col("place") + 1) - F.get("starts", "place") - 1).cast("long").alias("n_words")
    )
    joined = places.join(hits, (F.col("shard") == F.col("hit_shard")) & (F.col("place") == F.col("hit_place")), "left")
    n_hit = F.aggregate(F.coalesce("spans", F.array()), F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return joined.select(
        F.col("id").alias(id_column),
        "n_words",
        n_hit.alias("n_hit"),
        F.size(F.coalesce("items", F.array())).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        "spans",
    ).select("*", ((F.col("n_hit") > 0) & (words_per_hit * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))
