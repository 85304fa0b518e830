"""Periodic runs against trying every period at every word."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.llm import odd_rows
from tickwise.llm import word_arrays
from tickwise.llm.repetitions import find_repetitions, repetitions_of


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every stretch that agrees with itself ``period`` words later, smallest period of each."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(12, 2 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def plain_collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def fibonacci(n: int) -> str:
    a, b = "x", "y"
    while len(b) < n:
        a, b = b, b + a
    return " ".join(b[:n])


def made_texts() -> list[str | None]:
    draw = random.Random(4)
    texts = [None, "", " \n", "one", "a " * 11, "a " * 12, "a b " * 6, "\ta  b\nc\r" * 40, fibonacci(700), "a b c d e f " * 2]
    for _ in range(250):
        words = draw.choices("ab" if draw.random() < 0.3 else "abcdefghij", k=draw.randint(0, 60))
        for _ in range(draw.randint(0, 3)):
            at, period = draw.randint(0, len(words)), draw.randint(1, 40)
            words[at:at] = (draw.choices("abcdefghijklm", k=period) * 7)[: draw.randint(period, 7 * period)]
        texts.append(draw.choice([" ", "  ", "\n"]).join(words))
    return texts


@pytest.mark.parametrize("step", [64, 1 << 18])
def test_runs_against_every_period(monkeypatch, step):
    monkeypatch.setattr(word_arrays, "STEP_BYTES", step)
    texts = made_texts()
    runs, collapsed = repetitions_of(pa.array([None if t is None else t.encode() for t in texts], pa.binary()))
    for text, got, short in zip(texts, runs.to_pylist(), collapsed.to_pylist()):
        words = odd_rows.spaced_words(text)
        want = plain_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in got] == want
        assert short.decode() == plain_collapsed(words, want)


def test_odd_documents(spark):
    docs = odd_rows.documents(spark)
    texts = sorted((row["text"] or "" for row in docs.select("text").collect() if len(row["text"] or "") < 10_000))
    got = find_repetitions(docs).collect()
    assert len(got) == docs.count()
    want = [plain_collapsed(w, plain_runs(w)) for w in map(odd_rows.spaced_words, texts)]
    assert sorted(row["collapsed"] for row in got if len(row["collapsed"]) < 10_000) == sorted(want)


def test_a_long_text_of_one_word_and_one_without_repeats():
    texts = ["same " * 300_000, " ".join(map(str, range(300_000)))]
    runs, collapsed = repetitions_of(pa.array([text.encode() for text in texts]))
    assert runs.to_pylist() == [[{"start": 0, "length": 300_000, "period": 1}], []]
    assert collapsed.to_pylist() == [b"same", texts[1].encode()]


def test_empty_table(spark):
    assert find_repetitions(odd_rows.documents(spark).limit(0)).count() == 0
