"""Periodic runs of words: stretches that say the same few words over and over.

Texts are read word by word into blocks of 2, 4, 8, ... words. Every completed block becomes a
catcher: it waits for its own words to end the text again, at the distances that its size
answers for. Where they do, two suffixes of the text agree; the agreement is followed as words
are appended, and as soon as it is as long as the distance there is a square (the same words
twice in a row). Squares that continue each other merge into one run.

All catchers of a size compare in one array operation per block of texts, so the time is about
n log n for n words, however repetitive they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.word_arrays import BLANKS, FACTOR, Words, byte_codes, find_words, text_blocks

#: Words of the shortest run worth reporting.
LEAST_WORDS = 12
#: Words of the smallest catcher's block. It answers for periods up to 6, and a run of 12 words
#: with such a period agrees with itself over 6 words at least, which always hold a whole block.
FIRST_BLOCK = 2

RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _doubled(prints: np.ndarray, size: int) -> np.ndarray:
    """Prints of all ``2 * size`` words in a row, from those of ``size``; too few words left give 0."""
    out = np.zeros_like(prints)
    if size < len(prints):
        joined = prints[:-size] * np.uint64(FACTOR)
        joined += prints[size:]
        np.bitwise_xor(joined, joined >> np.uint64(32), out=out[:-size])
    return out


def _block_prints(codes: np.ndarray, size: int) -> np.ndarray:
    for half in (1 << level for level in range(size.bit_length() - 1)):
        codes = _doubled(codes, half)
    return codes


def _caught(prints: np.ndarray, size: int) -> np.ndarray:
    """Where blocks of ``size`` words come again: rows of (start, end, period), in whole blocks.

    A block answers for the next distances that no smaller one does, up to ``4 * size - 2``.
    ``start`` to ``end`` are successive blocks that all come again ``period`` words later.
    """
    nearest = 1 if size == FIRST_BLOCK else 2 * size - 1
    distances = 4 * size - 1 - nearest
    blocks = len(prints) // size
    padded = np.concatenate([prints, np.zeros(4 * size, np.uint64)])
    later = np.lib.stride_tricks.sliding_window_view(padded[nearest:], distances)[::size][:blocks]
    again = np.zeros((distances, blocks + 2), bool)
    again[:, 1:-1] = (later == prints[: blocks * size : size, None]).T
    distance, first = np.nonzero(again[:, 1:-1] & ~again[:, :-2])
    _, last = np.nonzero(again[:, 1:-1] & ~again[:, 2:])
    found = np.stack([first * size, (last + 1) * size, distance + nearest], axis=1)
    reach = found[:, 1] - found[:, 0] + 2 * (size - 1)
    return found[reach >= np.maximum(found[:, 2], LEAST_WORDS - found[:, 2])]


def find_runs(codes: np.ndarray, longest: int) -> np.ndarray:
    """All runs in a sequence of word codes: rows of (start, length, period), by start, then period.

    A run has at least ``LEAST_WORDS`` words and two periods, cannot be extended, and its period
    is its smallest. ``longest`` bounds the length of a run.
    """
    sizes = [FIRST_BLOCK]
    while 2 * (4 * sizes[-1] - 1) <= longest:
        sizes.append(2 * sizes[-1])
    prints, waiting = _block_prints(codes, FIRST_BLOCK), []
    for size in sizes:
        waiting.append(_caught(prints, size))
        prints = _doubled(prints, size)
    if not any(map(len, waiting)):
        return np.empty((0, 3), np.int64)
    # Less than a block more may agree on either side: smaller and smaller steps find how much.
    largest = max(size for size, found in zip(sizes, waiting) if len(found))
    found = np.empty((0, 3), np.int64)
    for size in sorted({largest >> level for level in range(largest.bit_length())}, reverse=True):
        if len(found):
            prints = np.concatenate([_block_prints(codes, size), [np.uint64(0)]])
            start, end, period = found.T
            n = len(codes)
            start -= size * ((start >= size) & (prints[start - size] == prints[start - size + period]))
            ahead = np.minimum(end + period, n)
            end += size * ((ahead + size <= n) & (prints[np.minimum(end, n)] == prints[ahead]))
        if size in sizes:
            found = np.concatenate([found, waiting[sizes.index(size)]])
    start, end, period = found.T
    length = end - start + period
    runs = np.stack([start, length, period], axis=1)[(end - start >= period) & (length >= LEAST_WORDS)]
    # Multiples of a period agree over the same words.
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    same = np.zeros(len(runs), bool)
    same[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~same]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept_text(words: Words, dropped: np.ndarray) -> pa.Array:
    """Each text's words that are not dropped, with one space between them."""
    n = len(words.offsets) - 1
    kept = np.flatnonzero(~dropped)
    text = np.searchsorted(words.first, kept, "right") - 1
    opens = np.ones(len(kept), bool)
    opens[1:] = text[1:] != text[:-1]
    # A word is taken with the blank before it, except for the first of a text.
    starts, data = words.starts[kept] - ~opens, words.data.copy()
    data[starts[~opens]] = 32
    taken = np.zeros(len(data) + 1, np.int8)
    taken[starts] += 1
    taken[words.ends[kept]] -= 1
    taken = np.cumsum(taken[:-1], dtype=np.int8).astype(bool)
    ends = np.concatenate([[0], np.cumsum(words.ends[kept] - starts)])
    offsets = ends[np.searchsorted(text, np.arange(n + 1))].astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(data[taken])])


def repetitions_of(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs (start, length, period) of each text, and each text without what its runs repeat."""
    words = find_words(texts, byte_codes(BLANKS))
    n = len(texts)
    # A word of its own before every text keeps runs from reaching into the next.
    places = np.arange(len(words.codes)) + np.searchsorted(words.first, np.arange(len(words.codes)), "right")
    codes = np.random.default_rng(11).integers(0, 1 << 63, len(words.codes) + n + 1, np.uint64)
    codes[places] = words.codes
    runs = find_runs(codes, int(np.diff(words.first).max(initial=0)))
    begins = words.first[:-1] + np.arange(n) + 1
    text = np.searchsorted(begins, runs[:, 0], "right") - 1
    first_word = runs[:, 0] - text - 1
    change = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(change, first_word + runs[:, 2], 1)
    np.add.at(change, first_word + runs[:, 1], -1)
    collapsed = _kept_text(words, np.cumsum(change)[:-1] > 0)
    fields = [pa.array(runs[:, 0] - begins[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    ends = pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["start", "length", "period"])), collapsed


def find_repetitions(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column``, ``runs`` and ``collapsed``.

    Words stand between blanks and are numbered from 0. ``runs`` are all stretches of 12 or more
    words that repeat their first ``period`` words at least once in full, as long as they go and
    with the smallest such period, by start and then period. ``collapsed`` is the text without
    the words that a run repeats, with one space between words.

    A null or blank text has no runs and collapses to the empty text. Rows stay apart whatever
    their ids; other columns are not read. Nothing is shuffled.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, 1):
            runs, collapsed = repetitions_of(block.column(1))
            yield pa.RecordBatch.from_arrays([block.column(0), runs, collapsed.cast(pa.binary())], ["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, runs {RUN_TYPE}, collapsed binary"
    found = rows.mapInArrow(searched, schema)
    return found.select(F.col("id").alias(id_column), "runs", F.col("collapsed").cast("string").alias("collapsed"))
