"""Language identification by cross-parsing against labelled text.

A suffix automaton of a language's sample text accepts exactly the sample's substrings. A text
is parsed into the longest phrases that each automaton accepts, one after the other. The
better a language's sample covers the text, the fewer phrases it takes; the number of phrases
times the bits that point to one in the sample estimates the cross-entropy, and the language
with the least wins.
"""

from __future__ import annotations

import itertools
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.sources.store import written

#: Bound of the training text: so many passages per language, each of at most so many characters.
PASSAGES = 64
PASSAGE_CHARS = 512
#: Letters with a code of their own. Rarer letters of the samples share ``RARE_CODES`` more, so that
#: scripts of thousands of letters still differ; letters that no sample has are one and the same.
ALPHABET, RARE_CODES = 60, 60
#: Texts are parsed in stretches of this many characters, all stretches of a batch side by side.
STRETCH = 256
#: Characters parsed at a time, which bounds the memory for very long texts.
BLOCK_CHARS = 1 << 20
GAP, OTHER = 0, 1
UNDETERMINED = "und"


def suffix_automaton(codes: list[int], alphabet: int) -> np.ndarray:
    """Transitions ``[state, code] -> state`` of the suffix automaton, -1 where there is none."""
    edges, link, length = [{}], [-1], [0]
    last = 0
    for code in codes:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and code not in edges[state]:
            edges[state][code] = new
            state = link[state]
        if state >= 0:
            target = edges[state][code]
            if length[target] != length[state] + 1:
                clone = len(edges)
                edges.append(dict(edges[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and edges[state].get(code) == target:
                    edges[state][code] = clone
                    state = link[state]
                link[target] = clone
                target = clone
            link[new] = target
        last = new
    table = np.full((len(edges), alphabet), -1, np.int32)
    for state, found in enumerate(edges):
        table[state, list(found)] = list(found.values())
    return table


@dataclass
class LanguageModel:
    """Code of every character, and the automata of all languages in one transition table."""

    languages: list[str]
    codes: np.ndarray
    table: np.ndarray
    roots: np.ndarray
    bits: np.ndarray

    def coded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the texts without repeated gaps, and where each text starts, with the end."""
        ends = np.cumsum([len(text) for text in texts])
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
        codes = self.codes[points]
        kept = np.ones(len(codes), bool)
        kept[1:] = (codes[1:] != GAP) | (codes[:-1] != GAP)
        starts = np.concatenate([[0], ends])
        return codes[kept], np.concatenate([[0], np.cumsum(kept)])[starts]

    def phrases(self, codes: np.ndarray) -> np.ndarray:
        """Phrases that each language needs for each stretch, a column of ``codes`` (a code per row)."""
        root = self.roots[:, None]
        state = np.repeat(root, codes.shape[1], 1)
        count = np.zeros(state.shape, np.int32)
        for row in codes:
            ahead = self.table[state, row]
            missing = ahead < 0
            # The next phrase begins with the character that ended the last one; a character
            # that the sample lacks is a phrase by itself.
            anew = np.maximum(self.table[root, row], root)
            count += missing & (state != root)
            count += missing & (anew == root)
            state = np.where(missing, anew, ahead)
        return count + (state != root)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        total = np.zeros((len(self.languages), len(texts)))
        letters = np.zeros(len(texts), np.int64)
        codes, starts = self.coded(texts)
        letters += np.diff(np.concatenate([[0], np.cumsum(codes != GAP)])[starts])
        pad = self.table.shape[1] - 1
        of_text = np.repeat(np.arange(len(texts)), -(-np.diff(starts) // STRETCH))
        if len(of_text):
            first = np.concatenate([[0], np.cumsum(-(-np.diff(starts) // STRETCH))])
            begin = starts[of_text] + (np.arange(len(of_text)) - first[of_text]) * STRETCH
            place = begin + np.arange(STRETCH)[:, None]
            inside = place < starts[of_text + 1]
            stretches = np.where(inside, codes[np.minimum(place, len(codes) - 1)], pad)
            for language, count in enumerate(self.phrases(stretches)):
                total[language] = np.bincount(of_text, count, len(texts))
        cost = total * self.bits[:, None] / np.maximum(letters, 1)
        order = np.argsort(cost, axis=0, kind="stable")
        names = [self.languages[i] if n else UNDETERMINED for i, n in zip(order[0], letters)]
        if len(self.languages) == 1:
            return names, (letters > 0).astype(float)
        best, second = np.take_along_axis(cost, order[:2], axis=0)
        return names, np.where(letters > 0, 1 - best / np.maximum(second, 1e-12), 0.0).clip(0, 1)


def fit(passages: dict[str, str]) -> LanguageModel:
    """Build the model from sample text per language."""
    letters = Counter(c for text in passages.values() for c in text.lower() if c.isalpha())
    ranked = [c for c, _ in letters.most_common()]
    numbers = {c: i + 2 for i, c in enumerate(sorted(ranked[:ALPHABET]))}
    numbers |= {c: ALPHABET + 2 + i % RARE_CODES for i, c in enumerate(sorted(ranked[ALPHABET:]))}
    codes = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(sys.maxunicode + 1):
        if (c := chr(point)).isalpha():
            codes[point] = numbers.get(c.lower(), OTHER)
    pad = max(numbers.values(), default=OTHER) + 1
    model = LanguageModel(sorted(passages), codes, np.empty((0, pad + 1), np.int32), np.empty(0, np.int64), np.empty(0))
    tables, roots, bits = [], [], []
    for language in model.languages:
        sample, _ = model.coded([passages[language]])
        table = suffix_automaton(sample.tolist(), pad + 1)
        root = sum(map(len, tables))
        table[table >= 0] += root
        table[:, pad] = np.arange(root, root + len(table))  # padding changes nothing
        tables.append(table)
        roots.append(root)
        bits.append(np.log2(len(sample) + 2))
    model.table, model.roots, model.bits = np.concatenate(tables), np.array(roots), np.array(bits)
    return model


def learn(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel | None:
    """Fit a model on a bounded sample of the labelled rows; None if there are no labels.

    Rows of a language are dealt into ``PASSAGES`` groups by a hash of their text, and the
    smallest hash of each group gives one passage of at most ``PASSAGE_CHARS`` characters. The
    sample depends on texts and labels alone and its size on the number of languages alone;
    the model takes about 10 MB per language in every task.
    """
    rows = labelled.filter(F.col(text_column).isNotNull() & F.col(lang_column).isNotNull()).select(
        F.col(text_column).alias("text"), F.col(lang_column).alias("lang"), F.xxhash64(text_column).alias("hash")
    )
    chosen = rows.groupBy(F.col("lang").alias("of"), F.pmod("hash", F.lit(PASSAGES))).agg(F.min("hash").alias("least"))
    # Once written, Spark knows how small this is and leaves the texts where they are.
    chosen = written(chosen, "language-sample")
    start = F.pmod("hash", F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1))).cast("int") + 1
    passages = (
        rows.join(chosen, (F.col("lang") == F.col("of")) & (F.col("hash") == F.col("least")))
        .groupBy("lang", "hash")
        .agg(F.min(F.substring("text", start, F.lit(PASSAGE_CHARS))).alias("passage"))
    )
    sample: dict[str, list[str]] = {}
    for lang, _, passage in sorted(passages.collect()):
        sample.setdefault(lang, []).append(passage)
    return fit({lang: "\n".join(found) for lang, found in sample.items()}) if sample else None


def identify(
    docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``id_column, lang_pred, score``.

    ``lang_pred`` is a language of the model, or ``und`` for a text that is null or has no
    letters, and for every text if there is no model. ``score`` is 0 where the best two
    languages need equally many phrases and nears 1 the further they are apart. The whole
    text is parsed. Rows stay apart whatever their ids; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = cloudpickle.loads(shared.value)
        return itertools.chain.from_iterable(of_batch(batch, known) for batch in batches)

    def of_batch(batch: pa.RecordBatch, known: LanguageModel | None) -> Iterator[pa.RecordBatch]:
        if batch.num_rows:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(sizes // BLOCK_CHARS)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                part = batch.slice(start, end - start)
                texts = [text or "" for text in part.column(1).to_pylist()]
                if known is None:
                    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                else:
                    names, scores = known.predict(texts)
                columns = [part.column(0), pa.array(names, pa.string()), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(predicted, schema).withColumnRenamed("id", id_column)
