"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm import odd_rows
from tickwise.llm import collocations
from tickwise.llm.phrase_trie import BurstTrie, prefix_counts


def plain_collocations(rows, least: int, best: int) -> list[tuple]:
    total, found = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", odd_rows.lowered(text)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            found.update((lang or "und", *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {key: n for key, n in found.items() if len(key) > 2 and n >= least}
    scored = []
    for (lang, *words), a in frequent.items():
        inside = lambda long: any(long[i : i + len(words)] == tuple(words) for i in range(1, len(long) - len(words) + 1))
        if any(long[0] == lang and len(long) > len(words) + 1 and n >= a and inside(long) for long, n in frequent.items()):
            continue
        cuts = [(found[(lang, *words[:k])], found[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * total[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        scored.append((lang, -score, -a, " ".join(words), left, right))
    ranked, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(scored, key=lambda s: (*s[:3], s[3].encode())):
        place[lang] += 1
        if place[lang] <= best:
            ranked.append((lang, place[lang], phrase, -a, left, right, total[lang], -score))
    return ranked


def made_rows() -> list[tuple[str | None, str | None]]:
    draw = random.Random(8)
    words = ["New", "york", "city", "of", "the", "ä", "\U0001f600", "a", "b", "İx", "no break"]
    rows = [(None, None), ("en", ""), ("en", "..!"), ("de", "x"), (None, "a b a b a b a b a b")]
    for _ in range(120):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(draw.randint(1, 60)))
        rows.append((draw.choice(["en", "en", "de", None]), text + draw.choice(["", "new York city", "the city of new york"])))
    return rows


@pytest.mark.parametrize("limits", [(1 << 20, 1 << 16, 1 << 14), (50, 3, 4)])
def test_phrases_against_counting_all(spark, monkeypatch, limits):
    monkeypatch.setattr(collocations, "TRIE_KEYS", limits[0])
    monkeypatch.setattr(collocations, "RUN_KEYS", limits[1])
    monkeypatch.setattr(BurstTrie.__init__, "__defaults__", (limits[2],))
    rows = made_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = [tuple(row) for row in collocations.find_collocations(docs, 5, 40).orderBy("lang", "rank").collect()]
    assert got == plain_collocations(rows, 5, 40)


def test_odd_documents(spark):
    docs = odd_rows.documents(spark)
    rows = [tuple(row) for row in docs.select("lang", "text").collect()]
    got = [tuple(row) for row in collocations.find_collocations(docs, 100, 30).orderBy("lang", "rank").collect()]
    assert got == plain_collocations(rows, 100, 30)


def test_scores_beyond_64_bits(spark):
    """Counts as large as of a corpus of 10**14 words, given directly."""
    big = 10**13
    row = spark.createDataFrame([(3 * big, 5 * big, 4 * big, 90 * big)], "a long, l long, r long, n long")
    above = collocations._whole("a") * row["n"].cast("decimal(16,0)") * 1000
    assert row.select((above / (collocations._whole("l") * collocations._whole("r"))).cast("long")).first()[0] == 13500


def test_trie_counts_beginnings():
    trie = BurstTrie(burst=2)
    number = lambda *n: b"".join(i.to_bytes(4) for i in n)
    trie.add([number(1, 2, 3), number(1, 2, 0), number(1, 3, 1), number(2, 9, 9), number(1, 2, 3)], [1, 2, 3, 4, 5])
    (keys, counts), = trie.spill(100)
    assert keys == sorted(keys) and counts == [2, 6, 3, 4]
    found = {tuple(map(int, row)): int(n) for rows, totals in prefix_counts(keys, counts, 1, 3) for row, n in zip(rows, totals)}
    assert found == {(1,): 11, (2,): 4, (1, 2): 8, (1, 3): 3, (2, 9): 4, (1, 2, 3): 6, (1, 3, 1): 3, (2, 9, 9): 4}


def test_empty_table(spark):
    assert collocations.find_collocations(odd_rows.documents(spark).limit(0)).count() == 0
