"""Licence places against a plain search for the phrases."""

from __future__ import annotations

from tests.llm import odd_rows
from tickwise.llm.license_scan import TEMPLATES, scan_licenses

#: Made-up notices: overlapping, repeated, in odd case and punctuation, and near misses.
NOTICES = [
    "CC BY cc-by, CC by by",
    "Licensed under CC BY-NC 4.0.",
    "GNU General Public License; general public general public license",
    "all rights all rights reserved",
    "All Rights Reserved" + " all rights reserved" * 50,
    "rights reserved. license. public",
    "cc\nby occ by",
    "Released under the MIT License. Licensed under the Apache License, Version 2.0.",
]


def test_places_equal_a_plain_search(spark):
    docs = odd_rows.documents(spark)
    made = spark.createDataFrame([(100 + i, text) for i, text in enumerate(NOTICES)], "doc_id long, text string")
    docs = docs.unionByName(made, allowMissingColumns=True)
    texts = [(row["doc_id"], row["text"]) for row in docs.select("doc_id", "text").collect()]
    got = [(r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in scan_licenses(docs).collect()]
    want = []
    for doc_id, text in texts:
        words = odd_rows.plain_words(text)
        found = [(i, t) for t in TEMPLATES for i in range(len(words)) if words[i : i + len(t.key)] == t.key]
        base = [i for i, t in found if t.base]
        labels = [",".join(sorted({t.label for _, t in found if t.base or more})) for more in (False, True)]
        want.append((doc_id, len(words), len(base), min(base, default=None), max(base, default=None), *labels))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_a_whole_sentence_scores_one(spark):
    docs = spark.createDataFrame([(1, "x. Released under the MIT license!"), (2, "the MIT License"), (3, "MIT")], "doc_id long, text string")
    scores = {row["doc_id"]: row["score"] for row in scan_licenses(docs).collect()}
    assert scores[1] == 1 > scores[2] > 0 == scores[3]
    assert scan_licenses(docs.limit(0)).count() == 0
