"""Fingerprints and components against comparing everything with everything."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tests.llm import odd_rows
from tickwise.llm import simhash
from tickwise.llm.simhash import Plan, near_duplicates, near_links


def plain_fingerprint(text: str | None, n: int = 4) -> int:
    words = odd_rows.spaced_words(odd_rows.lowered(text))
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(nodes: list[int], linked) -> dict[int, int]:
    """Smallest node reachable from each, by comparing all pairs."""
    root = {node: node for node in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {node: low if r == high else r for node, r in root.items()}
    return root


def test_documents_against_all_pairs(spark):
    draw = random.Random(5)
    base = [" ".join(draw.choices("ABCdefgh", k=draw.choice([3, 30, 300]))) for _ in range(25)]
    texts = base + [text + " more" for text in base] + [text.replace("A", "a", 3) for text in base]
    made = spark.createDataFrame([(100 + i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    docs = odd_rows.documents(spark).filter("doc_id is not null").unionByName(made, allowMissingColumns=True)
    want = {row["doc_id"]: plain_fingerprint(row["text"]) for row in docs.select("doc_id", "text").collect()}
    roots = components(sorted(want), lambda a, b: (want[a] ^ want[b]).bit_count() <= 4)
    got = near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert all((int(r["fingerprint"], 16), r["component_id"]) == (want[r["doc_id"]], roots[r["doc_id"]]) for r in got)


@pytest.mark.parametrize("thresholds", [[1, 2], [0, 1, 1], [2, 1, -1], [0, 0, 0, 0, 0]])
def test_no_plan_and_no_block_size_loses_a_link(spark, monkeypatch, thresholds):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)
    draw = random.Random(str(thresholds))
    values = {0, 2**64 - 1}
    for _ in range(25):
        value = draw.getrandbits(64)
        for _ in range(8):
            values.add(value)
            for bit in draw.sample(range(64), draw.randint(1, 6)):
                value ^= 1 << bit
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    parts = [list(range(i, 64, len(thresholds))) for i in range(len(thresholds))]
    distinct = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    rows = near_links(distinct, Plan(parts, thresholds, 0.0), 4).collect()
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4
    assert all(near(row["a"], row["b"]) for row in rows)
    links = {frozenset(row) for row in rows}
    assert components(signed, lambda a, b: frozenset((a, b)) in links) == components(signed, near)


def test_thresholds_keep_the_pigeonhole_sum():
    for n in (0, 10, 10**6, 10**9):
        together = np.full((64, 64), n / 4) + np.eye(64) * n / 4
        for m in range(2, 6):
            plan = simhash.allocate(n, together, simhash.group_bits(n, together, m), 4)
            assert sum(t + 1 for t in plan.thresholds) == 5
            assert sorted(bit for part in plan.parts for bit in part) == list(range(64))


def test_empty_table(spark):
    assert near_duplicates(odd_rows.documents(spark).limit(0)).count() == 0
