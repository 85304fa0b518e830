"""FM-index over words: finds every place of a phrase in a shard of texts.

The index is the Burrows-Wheeler transform of the shard's word numbers, kept as a wavelet
matrix (one bit vector per bit of a word number), with every ``SAMPLE``-th text position
stored. All functions work on whole arrays of phrases and places.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Distance between text positions whose place in the suffix order is stored.
SAMPLE = 16
END, BREAK = 0, 1  #: word numbers that end the shard and each text


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    As many words as fit are packed into the first sort key; each later round sorts only
    suffixes that still tie, by the rank of what follows the compared part.
    """
    n, bits = len(text), max(1, int(text.max()).bit_length())
    depth = 62 // bits
    key = np.zeros(n, np.int64)
    for ahead in range(depth):
        key <<= bits
        key[: max(n - ahead, 0)] |= text[ahead:]
    order = np.argsort(key)
    rank, places = np.empty(n + 1, np.int64), np.arange(n)
    rank[n] = -1
    key = key[order]
    while True:
        starts = np.concatenate([[True], key[1:] != key[:-1]])
        first = np.maximum.accumulate(np.where(starts, np.arange(len(starts)), 0))
        rank[order[places]] = places[first]
        tied = ~(starts & np.concatenate([starts[1:], [True]]))
        places = places[tied]
        if not len(places):
            return order
        suffixes = order[places]
        key = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + depth, n)] + 1
        by_key = np.argsort(key)
        order[places], key = suffixes[by_key], key[by_key]
        depth *= 2


@dataclass
class BitVector:
    """Bits with the number of ones before each 64-bit word."""

    words: np.ndarray
    before: np.ndarray

    @classmethod
    def load(cls, packed: bytes) -> BitVector:
        words = np.zeros(len(packed) // 8 + 2, "<u8")
        words.view(np.uint8)[: len(packed)] = np.frombuffer(packed, np.uint8)
        return cls(words, np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))

    def ones_before(self, i: np.ndarray) -> np.ndarray:
        word = i >> 6
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def at(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) != 0


def build(text: np.ndarray) -> dict:
    """Index of a shard's word numbers; the last one must be ``END``, occurring nowhere else."""
    order = suffix_order(text)
    row = text[order - 1].astype(np.int32)
    levels = []
    for bit in reversed(range(int(text.max()).bit_length())):
        ones = (row >> bit) & 1 != 0
        levels.append(np.packbits(ones, bitorder="little").tobytes())
        row = np.concatenate([row[~ones], row[ones]])
    sampled = order % SAMPLE == 0
    return {
        "counts": np.bincount(text).astype("<i4").tobytes(),
        "levels": levels,
        "sampled": np.packbits(sampled, bitorder="little").tobytes(),
        "positions": order[sampled].astype("<i4").tobytes(),
    }


class Searcher:
    """A loaded index."""

    def __init__(self, counts: bytes, levels: list[bytes], sampled: bytes, positions: bytes):
        counts = np.frombuffer(counts, "<i4").astype(np.int64)
        self.total = int(counts.sum())
        self.first = np.cumsum(counts) - counts  # of each word's suffixes
        self.levels = [BitVector.load(level) for level in levels]
        self.zeros = [self.total - int(level.before[-1]) for level in self.levels]
        self.sampled, self.positions = BitVector.load(sampled), np.frombuffer(positions, "<i4")
        # Below the last level, words stand in the order of their reversed bits.
        numbers = np.arange(len(counts))
        flipped = sum(((numbers >> bit) & 1) << (len(levels) - 1 - bit) for bit in range(len(levels)))
        by_flipped = np.argsort(flipped)
        bottom = np.empty(len(counts), np.int64)
        bottom[by_flipped] = np.cumsum(counts[by_flipped]) - counts[by_flipped]
        self.shift = self.first - bottom

    def _before(self, word: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Where suffixes start that put ``word`` in front of the first ``i`` sorted ones."""
        for depth, level in enumerate(self.levels):
            ones = level.ones_before(i)
            bit = (word >> (len(self.levels) - 1 - depth)) & 1
            i = np.where(bit, self.zeros[depth] + ones, i - ones)
        return i + self.shift[word]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of sorted suffixes that begin with each phrase.

        A row of ``phrases`` holds a phrase's word numbers from last to first, -1 for a word that
        the shard lacks.
        """
        low, high = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.int64)
        used = np.arange(phrases.shape[1]) < lengths[:, None]
        live = np.flatnonzero(~((phrases < 0) & used).any(1))
        high[live] = self.total
        for step in range(phrases.shape[1]):
            live = live[(lengths[live] > step) & (high[live] > low[live])]
            if not len(live):
                break
            word = phrases[live, step]
            ends = self._before(np.concatenate([word, word]), np.concatenate([low[live], high[live]]))
            low[live], high[live] = ends[: len(live)], ends[len(live) :]
        return low, high

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Text positions of suffixes given by their place in the sorted order.

        Walks back through the text, one word at a time, to the nearest stored position.
        """
        found, steps = np.empty(len(places), np.int64), 0
        open_, i = np.arange(len(places)), places
        while len(open_):
            stored = self.sampled.at(i)
            found[open_[stored]] = self.positions[self.sampled.ones_before(i[stored])] + steps
            open_, i = open_[~stored], i[~stored]
            word = np.zeros(len(i), np.int64)
            for depth, level in enumerate(self.levels):
                ones, bit = level.ones_before(i), level.at(i)
                word = word << 1 | bit
                i = np.where(bit, self.zeros[depth] + ones, i - ones)
            i = i + self.shift[word]
            steps += 1
        return found
