"""Quality measures against plain Python, policies and ablations against the ledger."""

from __future__ import annotations

import random

from tests.llm import odd_rows
from tickwise.llm.quality_rules import POLICIES, RULES, ablations, passes, quality_ledger, rule_mask


def measured(text: str | None) -> tuple[int, ...]:
    words = odd_rows.spaced_words(text)
    lines = [line for line in (text or "").split("\n") if odd_rows.spaced_words(line)]
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(8)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_python(spark):
    draw = random.Random(3)
    made = [" ".join(draw.choices("abc", k=draw.randrange(60))) for _ in range(60)]
    rows = spark.createDataFrame([(100 + i, text) for i, text in enumerate(made)], "doc_id long, text string")
    docs = odd_rows.documents(spark).unionByName(rows, allowMissingColumns=True)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = sorted(map(tuple, quality_ledger(docs).select(columns).collect()), key=str)
    assert got == sorted(((row["doc_id"], *measured(row["text"])) for row in docs.select("doc_id", "text").collect()), key=str)
    assert quality_ledger(docs.limit(0)).count() == 0


def test_policies_and_ablations_follow_from_the_bits(spark):
    ledger = quality_ledger(odd_rows.documents(spark))
    failures = [row["failures"] for row in ledger.collect()]
    for policy, names in POLICIES.items():
        assert ledger.filter(passes(policy)).count() == sum(not f & rule_mask(names) for f in failures)
    got = {(row["policy"], row["rule"]): (row["n_failed"], row["n_only_this"]) for row in ablations(ledger).collect()}
    for policy, names in POLICIES.items():
        for rule in names:
            bit, mask = 1 << list(RULES).index(rule), rule_mask(names)
            assert got[policy, rule] == (sum(bool(f & bit) for f in failures), sum(f & mask == bit for f in failures))
