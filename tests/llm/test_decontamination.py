"""Benchmark hits against a plain search for every window."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tests.llm import odd_rows
from tickwise.llm import decontamination, fm_index


def test_index_finds_every_place():
    draw = np.random.default_rng(0)
    for size, words in ((60, 4), (500, 6), (3000, 50)):
        text = np.concatenate([draw.integers(1, words, size), [0]])
        text[size // 2 : size // 2 + 20] = text[:20]
        assert fm_index.suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        index = fm_index.Searcher(**fm_index.build(text))
        lengths = draw.integers(1, 5, 80)
        phrases, table = [draw.integers(1, words, n) for n in lengths], np.full((80, 4), -1)
        for row, phrase in enumerate(phrases):
            table[row, : len(phrase)] = phrase[::-1]
        for phrase, low, high in zip(phrases, *index.search(table, lengths)):
            places = [i for i in range(len(text)) if text[i : i + len(phrase)].tolist() == phrase.tolist()]
            assert sorted(index.locate(np.arange(low, high)).tolist()) == places


def expected(text: str | None, items: list[tuple]) -> tuple[int, int, int, str]:
    words, hit, found = odd_rows.plain_words(text), set(), set()
    joined = [" ".join(words[i : i + 13]) for i in range(len(words))]
    for item, item_text in items:
        item_words = odd_rows.plain_words(item_text)
        for start in range(max(1, len(item_words) - 12) if item_words else 0):
            window = item_words[start : start + 13]
            for place in [i for i, w in enumerate(joined) if (w + " ").startswith(" ".join(window) + " ")]:
                hit.update(range(place, place + len(window)))
                found.add("" if item is None else str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def test_hits_equal_a_plain_search(spark, monkeypatch):
    # Small shards and blocks, so that documents and items spread over several.
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 300)
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 400)
    draw = random.Random(2)
    say = lambda n: " ".join(draw.choices(["Alpha", "beta,", "Gamma", "délta", "5", "six"], k=n))
    items = [(i, say(draw.choice([1, 7, 13, 14, 40]) if i > 2 else 40)) for i in range(20)]
    items += [items[0], (50, items[1][1]), (None, "null item words"), (60, None), (61, ""), (62, "..!")]
    texts = [f"{say(5)} {draw.choice(items)[1]} {say(draw.randrange(80))} {draw.choice(items)[1]}" for _ in range(60)]
    made = spark.createDataFrame([(100 + i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    docs = odd_rows.documents(spark).unionByName(made, allowMissingColumns=True)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contamination(spark, docs, benchmark).collect()
    got = [(r["doc_id"], r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) for r in found]
    want = [(row["doc_id"], *expected(row["text"], items)) for row in docs.select("doc_id", "text").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert all(r["contaminated"] == (r["n_hit"] > 0 and 20 * r["n_hit"] >= r["n_words"]) for r in found)
    assert all(sum(s["end"] - s["start"] for s in r["spans"] or []) == r["n_hit"] for r in found)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [r["n_hit"] for r in decontamination.find_contamination(spark, docs, benchmark).collect()] == [0]
    assert decontamination.find_contamination(spark, docs.limit(0), benchmark).count() == 0
