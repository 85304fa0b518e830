"""Licence notices found through an index of rare words and their positions.

A licence template is a sentence with a key phrase that must stand in the text word for word.
Of each key phrase the index posts the word that the fewest documents contain, with its
position. A document that has such a word gets one aligned candidate per posting and place;
the key phrase is verified there, and the rest of the sentence scores the match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.columns import WORD_BREAK, ascii_lower, let, split_words

#: A word of ASCII letters, digits and any characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence sentence and the phrase in it that proves the licence; lower-case words."""

    label: str
    sentence: str
    key_phrase: str
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.sentence.split()

    @property
    def key(self) -> list[str]:
        return self.key_phrase.split()

    @property
    def key_at(self) -> int:
        n = len(self.key)
        return next(i for i in range(len(self.words)) if self.words[i : i + n] == self.key)


TEMPLATES = (
    Template("cc-by", "licensed under cc by", "cc by", base=True),
    Template("gpl", "this work is licensed under the gnu general public license", "general public license", base=True),
    Template("reserved", "all rights reserved", "all rights reserved", base=True),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Template("mit", "released under the mit license", "mit license"),
    Template("apache", "licensed under the apache license", "apache license"),
)


def _any_word(words: Sequence[str]) -> str:
    """A pattern that finds one of the words, in any case, between word breaks."""
    edge = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    return f"(?i)(?<!{edge})(?:{'|'.join(sorted(words))})(?!{edge})"


def document_frequencies(docs: DataFrame, words: Sequence[str], text_column: str = "text") -> dict[str, int]:
    """In how many of all documents each word occurs; one number per word comes back."""
    found = F.regexp_extract_all(F.coalesce(F.col(text_column), F.lit("")), F.lit(_any_word(words)), F.lit(0))
    distinct = docs.select(F.explode(F.array_distinct(F.transform(found, ascii_lower))).alias("word"))
    counts = {row["word"]: row["count"] for row in distinct.groupBy("word").count().collect()}
    return {word: counts.get(word, 0) for word in words}


def _placed(words: Column, postings: dict[str, list[tuple[int, int]]], templates: Sequence[Template]) -> Column:
    """Verified places as ``struct<label, base, start, score>`` for a document's words."""
    rare = F.filter(
        F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
        lambda x: x["word"].isin(list(postings)),
    )

    def aligned(hit: Column) -> Column:
        """One candidate per posting of the hit's word."""
        found = []
        for word, posted in postings.items():
            for number, offset in posted:
                template = templates[number]
                key_start = hit["at"] - offset
                start = key_start - template.key_at
                matches = F.lit(0)
                for i, expected in enumerate(template.words):
                    matches += F.coalesce(F.get(words, start + i) == expected, F.lit(False)).cast("int")
                verified = (hit["word"] == word) & (key_start >= 0)
                for i, expected in enumerate(template.key):
                    verified &= F.coalesce(F.get(words, key_start + i) == expected, F.lit(False))
                found.append(
                    F.when(
                        verified,
                        F.struct(
                            F.lit(template.label).alias("label"),
                            F.lit(template.base).alias("base"),
                            key_start.cast("long").alias("start"),
                            (matches / len(template.words)).alias("score"),
                        ),
                    )
                )
        return F.array_compact(F.array(*found))

    return F.flatten(F.transform(rare, aligned))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document with its licence notices.

    ``id_column``; ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number of places of
    base key phrases and the smallest and largest word position one starts at (from 0, null
    without any); ``base_labels`` and ``labels``: distinct labels, sorted and comma-joined, of
    base templates and of all; ``score``: share of the best match's sentence that stands in
    its place, 0 without a match; ``places``: all matches.

    Whole texts are scanned, A-Z counts as a-z, and a null or empty text has no words.
    Repeated rows and null ids keep their own rows; other columns are not read.

    The words of all key phrases are counted over all documents first, so the index always
    posts the rarest word of each phrase; a phrase cannot occur without it, so none is missed.
    """
    vocabulary = sorted({word for t in templates for word in t.key})
    frequency = document_frequencies(docs, vocabulary, text_column)
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, template in enumerate(templates):
        offset, rarest = min(enumerate(template.key), key=lambda x: (frequency[x[1]], x[0]))
        postings.setdefault(rarest, []).append((number, offset))

    text = F.coalesce(F.col(text_column), F.lit(""))
    places = let(split_words(ascii_lower(text), WORD_BREAK), lambda words: _placed(words, postings, templates))
    nothing = F.lit([]).cast("array<struct<label:string,base:boolean,start:bigint,score:double>>")
    scanned = docs.select(
        F.col(id_column),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        F.when(text.rlike(_any_word(list(postings))), places).otherwise(nothing).alias("places"),
    )
    base = F.filter("places", lambda p: p["base"])
    starts = F.transform(base, lambda p: p["start"])
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda p: p["label"]))), ",")
    return scanned.select(
        F.col(id_column),
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"),
        "places",
    )
