"""Held-out accuracy, and phrases against a plain greedy parse."""

from __future__ import annotations

import random

from tests.llm import odd_rows
from tickwise.llm.language_id import fit, identify, learn

#: Made-up languages: words strung together from syllables of their own.
SYLLABLES = {"xa": "ka lo mi ren tu sol".split(), "xb": "sch ung ver ö ber eit".split(), "xc": "ión que el la mi os".split()}


def text_in(lang: str, seed: int, words: int) -> str:
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words)).capitalize() + "."


def test_accuracy_on_held_out_texts(spark):
    rows = [(i, text_in(lang, i, 5 + i % 50), lang) for i in range(150) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn(docs.filter("doc_id % 3 != 1"))
    held_out = docs.filter("doc_id % 3 = 1")
    got = identify(held_out.select("text", "doc_id"), model).collect()
    truth = sorted((row["doc_id"], row["lang"]) for row in held_out.collect())
    right = len(set(truth) & {(row["doc_id"], row["lang_pred"]) for row in got})
    assert right >= 0.95 * len(truth)
    assert all(0 <= row["score"] <= 1 for row in got)


def test_phrases_equal_a_greedy_parse():
    model = fit({lang: text_in(lang, 0, 80) for lang in SYLLABLES})
    text = text_in("xa", 1, 20) + text_in("xb", 1, 12)
    codes, _ = model.coded([text[:250]])
    for number, lang in enumerate(model.languages):
        sample = model.coded([text_in(lang, 0, 80)])[0].tobytes()
        count, start, data = 0, 0, codes.tobytes()
        while start < len(data):
            end = start + 1
            while end < len(data) and data[start : end + 1] in sample:
                end += 1
            count, start = count + 1, end
        assert model.phrases(codes[:, None])[number, 0] == count


def test_odd_rows(spark):
    docs = odd_rows.documents(spark)
    texts = {row["doc_id"]: row["text"] for row in docs.filter("doc_id is not null").collect()}
    got = identify(docs, learn(docs)).collect()
    assert len(got) == docs.count()
    for row in got:
        if row["doc_id"] is not None:
            known = any(c.isalpha() for c in texts[row["doc_id"]] or "")
            assert (row["lang_pred"] in ("en", "de")) if known else (row["lang_pred"], row["score"]) == ("und", 0)
    assert learn(docs.limit(0)) is None
    assert {row["lang_pred"] for row in identify(docs, None).collect()} == {"und"}
    assert identify(docs.limit(0), learn(docs)).count() == 0


def test_scripts_with_thousands_of_letters(spark):
    """Made-up languages whose words are one or two of 3,000 letters, most of them shared by both."""
    draw, rows = random.Random(9), []
    words = {lang: ["".join(chr(0x4E00 + draw.randrange(3000)) for _ in range(draw.randint(1, 2))) for _ in range(700)] for lang in ("za", "zb")}
    for i in range(240):
        lang = ("za", "zb")[i % 2]
        rows.append((i, "".join(draw.choices(words[lang], k=120)), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify(docs.filter("doc_id % 3 = 1"), learn(docs.filter("doc_id % 3 != 1")))
    truth = {i: lang for i, _, lang in rows}
    got = [truth[row["doc_id"]] == row["lang_pred"] for row in found.collect()]
    assert sum(got) >= 0.95 * len(got)
