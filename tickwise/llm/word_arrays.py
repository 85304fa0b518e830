"""The words of many texts at once, as numpy arrays over an Arrow column.

A word is known by a 64-bit code of its bytes, so that texts can be compared, counted and cut
without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text taken at a time; a longer text is a block of its own.
BLOCK_BYTES = 1 << 21
#: Bytes whose word codes are computed at a time.
STEP_BYTES = 1 << 16

BLANKS = b" \t\n\v\f\r"
FACTOR = 0x9E3779B97F4A7C15


def byte_codes(separators: bytes, fold_case: bool = False) -> np.ndarray:
    """A code per byte value: 0 for separators; with ``fold_case``, A-Z have those of a-z."""
    codes = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


def mixed(codes: np.ndarray) -> np.ndarray:
    """Codes with every bit depending on all others."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def _powers(factor: int, n: int) -> np.ndarray:
    """``factor`` to the powers 0 to n - 1, modulo 2**64."""
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, factor, np.uint64)]))


@dataclass
class Words:
    """Words of a block of texts: word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words from ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    first: np.ndarray


def find_words(texts: pa.Array, codes_of_bytes: np.ndarray, kinds: np.ndarray | None = None) -> Words:
    """The words of ``texts`` (binary, UTF-8), which the bytes with code 0 separate; a null has none.

    With ``kinds``, a number from 1 on per byte value, a word also ends where the kind changes.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kinds = (codes_of_bytes != 0) * (np.uint8(1) if kinds is None else kinds.astype(np.uint8))
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = kinds[data]
    inside = kind != 0
    changes = kind[1:] != kind[:-1]
    begins, ends = inside[1:-1] & changes[:-1], inside[1:-1] & changes[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] |= inside[edges + 1]  # a text ends a word even without a separator
    ends[edges - 1] |= inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offsets, starts, ends, _word_codes(data, starts, ends, codes_of_bytes), np.searchsorted(starts, offsets))


def _word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes_of_bytes: np.ndarray) -> np.ndarray:
    codes = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data) + STEP_BYTES, STEP_BYTES)))
    longest = int((ends[cuts[1:] - 1] - starts[cuts[:-1]]).max(initial=1))
    up, down = _powers(FACTOR, longest), _powers(pow(FACTOR, -1, 1 << 64), min(longest, STEP_BYTES))
    for low, high in zip(cuts[:-1], cuts[1:]):
        begin, end = starts[low], ends[high - 1]
        sums = np.add.reduceat(codes_of_bytes[data[begin:end]] * up[: end - begin], starts[low:high] - begin)
        codes[low:high] = sums * down[starts[low:high] - begin]
    return codes


def text_blocks(batches: Iterator[pa.RecordBatch], column: int, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of about ``block_bytes`` of the text column."""
    for batch in batches:
        if batch.num_rows:
            sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(sizes // block_bytes)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                yield batch.slice(start, end - start)
