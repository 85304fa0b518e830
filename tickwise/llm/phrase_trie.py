"""Counts of word sequences in a burst trie: hash containers below a shallow trie of word numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of a word number within a key.
DIGIT = 4


class Container(dict):
    """Counts of the rest of each sequence that leads here."""


class BurstTrie:
    """Sequences of word numbers with their counts.

    A sequence is the bytes of its numbers, highest byte first, so that bytes sort as numbers do;
    all have the same length.
    All sequences start in one container; one that outgrows ``burst`` becomes a trie node with a
    container for each next word, so that no single hash table grows large.
    """

    def __init__(self, burst: int = 1 << 14):
        self.burst, self.root, self.size = burst, Container(), 0

    def add(self, keys: list[bytes], counts: list[int]) -> None:
        for key, count in zip(keys, counts):
            above, head, node = None, b"", self.root
            while type(node) is dict:
                above, head, key = node, key[:DIGIT], key[DIGIT:]
                node = above.get(head)
                if node is None:
                    node = above[head] = Container()
            known = len(node)
            node[key] = node.get(key, 0) + count
            self.size += len(node) - known
            if len(node) > self.burst:
                split = self._split(node)
                if above is None:
                    self.root = split
                else:
                    above[head] = split

    @staticmethod
    def _split(container: Container) -> dict:
        node: dict = {}
        for key, count in container.items():
            child = node.get(key[:DIGIT])
            if child is None:
                child = node[key[:DIGIT]] = Container()
            child[key[DIGIT:]] = count
        return node

    def spill(self, least: int) -> Iterator[tuple[list[bytes], list[int]]]:
        """Take everything out as sorted runs of at least ``least`` sequences, whole subtrees each."""
        keys: list[bytes] = []
        counts: list[int] = []
        root, self.root, self.size = self.root, Container(), 0
        for prefix, subtree in self._subtrees(b"", root, 2):
            for key, count in self._sorted(prefix, subtree):
                keys.append(key)
                counts.append(count)
            if len(keys) >= least:
                yield keys, counts
                keys, counts = [], []
        if keys:
            yield keys, counts

    def _subtrees(self, prefix: bytes, node: dict, depth: int) -> Iterator[tuple[bytes, dict]]:
        if depth and type(node) is dict:
            for head in sorted(node):
                yield from self._subtrees(prefix + head, node[head], depth - 1)
        else:
            yield prefix, node

    def _sorted(self, prefix: bytes, node: dict) -> Iterator[tuple[bytes, int]]:
        for key in sorted(node):
            if type(node) is Container:
                yield prefix + key, node[key]
            else:
                yield from self._sorted(prefix + key, node[key])


def prefix_counts(keys: list[bytes], counts: list[int], shortest: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the distinct beginnings of the sorted ``keys`` and how often they occur.

    Keys hold ``longest`` numbers, 0 after the end of a shorter sequence. Beginnings are rows of
    numbers. A subtree holds all sequences that begin alike: its sum counts that beginning.
    """
    numbers = np.frombuffer(b"".join(keys), ">u4").reshape(-1, longest)
    totals, opens = np.array(counts, np.int64), np.zeros(len(keys), bool)
    opens[0] = True
    for length in range(1, longest + 1):
        opens[1:] |= numbers[1:, length - 1] != numbers[:-1, length - 1]
        if length >= shortest:
            first = np.flatnonzero(opens)
            there = numbers[first, length - 1] > 0
            yield numbers[first[there], :length], np.add.reduceat(totals, first)[there]
