"""Phrases whose words occur together more often than chance would have it.

Phrases are counted in three passes over the texts: single words, pairs, then three to five
words. A phrase can only be frequent if all of its parts are, so each pass leaves out what the
one before has shown to be rare. What is frequent is passed on as one bit per hashed phrase in a
table of fixed size: a clash only lets a rare phrase be counted, and none is ever missed.

Every task counts in a burst trie. A full trie is spilled, subtree by subtree, as sorted runs,
and Spark merges the runs of all tasks by phrase.
"""

from __future__ import annotations

import hashlib
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.phrase_trie import BurstTrie, prefix_counts
from tickwise.llm.word_arrays import FACTOR, Words, byte_codes, find_words, mixed, text_blocks
from tickwise.sources.store import written

UNKNOWN_LANG = "und"
#: Words of the longest phrases.
LONGEST = 5
#: Phrases that a task holds before it spills them, and those of a sorted run.
TRIE_KEYS, RUN_KEYS = 1 << 20, 1 << 16
#: Bits of the table of frequent phrases (8 MB).
TABLE_BITS = 1 << 26
#: Parts in which a language's phrases are ranked before the best of all parts are.
RANK_PARTS = 64

BREAKS = b".,;:!?\n\v\f\r"
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def _lang_codes(langs: pa.Array) -> np.ndarray:
    """A 64-bit code per row for its language."""
    distinct = langs.dictionary_encode()
    codes = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in distinct.dictionary.to_pylist()]
    return np.array(codes, np.uint64)[distinct.indices.to_numpy()]


def _word_codes(words: Words, langs: pa.Array) -> np.ndarray:
    """Codes of words within their language."""
    return mixed(words.codes ^ np.repeat(_lang_codes(langs), np.diff(words.first)))


def _pair_codes(codes: np.ndarray) -> np.ndarray:
    """Codes of each word together with the next."""
    return mixed(codes[:-1] * np.uint64(FACTOR) + codes[1:])


def _table_of(frequent: DataFrame, n_words: int) -> np.ndarray:
    """A bit for every frequent phrase of one or two words, packed into bytes."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = find_words(batch.column(1), byte_codes(b" "))
                codes = _word_codes(words, batch.column(0))
                codes = _pair_codes(codes)[::2] if n_words == 2 else codes
                # Spark numbers the bits of a bitmap from 1.
                yield pa.RecordBatch.from_arrays([pa.array((codes % np.uint64(TABLE_BITS)).astype(np.int64) + 1)], ["bit"])

    chosen = frequent.filter(F.col("n_words") == n_words).select("lang", F.col("phrase").cast("binary"))
    rows = chosen.mapInArrow(bits, "bit long").groupBy(F.bitmap_bucket_number("bit").alias("row"))
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    for row, bitmap in rows.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit"))).collect():
        table[(row - 1) * len(bitmap) : row * len(bitmap)] = np.frombuffer(bitmap, np.uint8)
    return table


def _in_table(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    bits = codes % np.uint64(TABLE_BITS)
    return (table[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class _TaskCounts:
    """The phrases of one task: a trie of language and word numbers."""

    def __init__(self, shortest: int, longest: int):
        self.shortest, self.longest, self.trie = shortest, longest, BurstTrie()
        self.langs: dict[str, int] = {}
        self.numbers: dict[int, int] = {}
        self.words: list[bytes] = []

    def _numbered(self, words: Words, used: np.ndarray) -> np.ndarray:
        """Numbers from 1 on for the words at the places ``used``; 0 for all others."""
        distinct, first, which = np.unique(words.codes[used], return_index=True, return_inverse=True)
        found = np.empty(len(distinct), np.uint32)
        for i, (code, place) in enumerate(zip(distinct.tolist(), used[first].tolist())):
            number = self.numbers.get(code)
            if number is None:
                self.words.append(words.data[words.starts[place] : words.ends[place]].tobytes().translate(LOWER))
                number = self.numbers[code] = len(self.words)
            found[i] = number
        numbers = np.zeros(len(words.codes) + self.longest, np.uint32)
        numbers[used] = found[which]
        return numbers

    def count(self, words: Words, langs: pa.Array, lengths: np.ndarray) -> None:
        """Count the phrases that begin at each word; ``lengths`` has the words of the longest, or 0."""
        begins = np.flatnonzero(lengths)
        if not len(begins):
            return
        used = np.zeros(len(lengths) + self.longest, bool)
        for k in range(self.longest):
            used[begins[lengths[begins] > k] + k] = True
        numbers = self._numbered(words, np.flatnonzero(used))
        distinct = langs.dictionary_encode()
        known = [self.langs.setdefault(lang, len(self.langs) + 1) for lang in distinct.dictionary.to_pylist()]
        of_text = np.array(known, np.uint32)[distinct.indices.to_numpy()]
        sequences = np.zeros((len(begins), self.longest + 1), ">u4")
        sequences[:, 0] = np.repeat(of_text, np.diff(words.first))[begins]
        for k in range(self.longest):
            sequences[:, k + 1] = np.where(lengths[begins] > k, numbers[begins + k], 0)
        raw, width = sequences.tobytes(), 4 * (self.longest + 1)
        counts = Counter([raw[i : i + width] for i in range(0, len(raw), width)])
        self.trie.add(list(counts), list(counts.values()))

    def spill(self) -> Iterator[pa.RecordBatch]:
        names, words = pa.array(self.langs, pa.string()), pa.array(self.words, pa.binary())
        for keys, counts in self.trie.spill(RUN_KEYS):
            # The first number is the language: alone, it counts all words.
            for numbers, totals in prefix_counts(keys, counts, self.shortest + 1, self.longest + 1):
                places = numbers.astype(np.int64) - 1
                phrase = pc.binary_join_element_wise(*(words.take(pa.array(p)) for p in places.T[1:]), b" ") if places.shape[1] > 1 else pa.array([b""] * len(totals))
                columns = [names.take(pa.array(places[:, 0])), pa.array(np.full(len(totals), places.shape[1] - 1, np.int32)), phrase.cast(pa.string()), pa.array(totals)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "n_words", "phrase", "n"])
        self.langs, self.numbers, self.words = {}, {}, []


def _lengths(words: Words, codes: np.ndarray, longest: int, table: np.ndarray | None) -> np.ndarray:
    """Per word, the words of the longest phrase to count from there on; 0 if there is none.

    ``table`` tells the frequent phrases of the pass before: words for pairs, pairs for all longer
    phrases. Phrases stay within a piece of text between two breaks.
    """
    if longest == 1 or len(codes) < 2:
        return np.full(len(codes), int(longest == 1))
    is_break = np.zeros(256, bool)
    is_break[list(BREAKS)] = True
    piece = np.searchsorted(np.flatnonzero(is_break[words.data]), words.starts)
    piece += np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))  # both only grow
    together = piece[1:] == piece[:-1]
    if longest == 2:
        frequent = _in_table(table, codes)
        return 2 * np.append(together & frequent[1:] & frequent[:-1], False)
    goes_on = np.concatenate([together & _in_table(table, _pair_codes(codes)), np.zeros(longest, bool)])
    lengths, going = np.ones(len(codes), np.int64), np.ones(len(codes), bool)
    for k in range(longest - 1):
        going &= goes_on[k : k + len(codes)]
        lengths += going
    return np.where(lengths > 2, lengths, 0)


def _count(docs: DataFrame, shortest: int, longest: int, least: int, table: np.ndarray | None = None) -> DataFrame:
    """Phrases of ``shortest`` to ``longest`` words that occur ``least`` times or more: lang, n_words, phrase, n."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, separators = _TaskCounts(shortest, longest), byte_codes(b" \t" + BREAKS, fold_case=True)
        for block in text_blocks(batches, 1):
            words = find_words(block.column(1), separators)
            counts.count(words, block.column(0), _lengths(words, _word_codes(words, block.column(0)), longest, shared.value))
            if counts.trie.size >= TRIE_KEYS:
                yield from counts.spill()
        yield from counts.spill()

    parts = docs.mapInArrow(counted, "lang string, n_words int, phrase string, n long")
    merged = parts.groupBy("lang", "n_words", "phrase").agg(F.sum("n").alias("n"))
    return written(merged.filter((F.col("n") >= least) | (F.col("n_words") == 0)), "phrases")


def count_phrases(docs: DataFrame, least: int, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """How often every frequent phrase occurs: ``lang, n_words, phrase, n``.

    Phrases are 1 to 5 successive words, lower-cased (A-Z) and joined by a space, that no break
    (``.,;:!?`` or a line end) separates, and occur ``least`` times or more in their language;
    overlapping occurrences all count. The row with ``n_words = 0`` counts a language's words. A
    null language is ``und``; null texts have no words.
    """
    rows = docs.select(F.coalesce(F.col(lang_column), F.lit(UNKNOWN_LANG)).alias("lang"), F.col(text_column).cast("binary").alias("text"))
    single = _count(rows, 0, 1, least)
    pairs = _count(rows, 2, 2, least, _table_of(single, 1))
    return single.unionByName(pairs).unionByName(_count(rows, 3, LONGEST, least, _table_of(pairs, 2)))


def _part(start: Column | int, length: Column) -> Column:
    """Words of ``phrase``, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def _whole(column: str) -> Column:
    return F.col(column).cast("decimal(18,0)")


def find_collocations(docs: DataFrame, least: int = 100, best: int = 2000, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``best`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to 5 words that occurs ``a >= least`` times is cut where its parts, found ``l``
    and ``r`` times, explain it best. Its score is the whole part of ``1000 * a * n / (l * r)``,
    with ``n`` words in the language: how many thousandths of what chance would give. Ties between
    cuts go to the shorter first part. A phrase that never occurs outside some longer frequent one
    is left out. Ranks go by score, then count, then phrase. See :func:`count_phrases` for what
    counts as a phrase; other columns are not read.
    """
    counts = count_phrases(docs, least, lang_column, text_column)
    phrases = counts.filter("n_words > 1").withColumnRenamed("n", "a")
    parts = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("found")).filter("part != ''")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))).select(
        "*", _part(1, F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("rest")
    )
    total = counts.filter("n_words = 0").select("lang", F.col("n"))
    cuts = (
        cuts.join(parts.select("lang", F.col("part").alias("first"), F.col("found").alias("l")), ["lang", "first"])
        .join(parts.select("lang", F.col("part").alias("rest"), F.col("found").alias("r")), ["lang", "rest"])
        .join(total, "lang")
        .withColumn("_above", _whole("a") * F.col("n").cast("decimal(16,0)") * F.lit(1000).cast("decimal(4,0)"))
        .withColumn("_below", _whole("l") * _whole("r"))
        .withColumn("score", F.expr("_above div _below"))
    )
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A longer phrase that is as frequent contains one that is longer by a single word.
    inner = phrases.filter("n_words > 2").select(
        "lang", F.explode(F.array(_part(1, F.col("n_words") - 1), _part(2, F.col("n_words") - 1))).alias("phrase"), F.col("a").alias("longer")
    )
    kept = scored.join(inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer") < F.col("a"))
    )
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of all phrases are among the best of each part, so no task ranks a whole language.
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*order)
    rows = rows.withColumn("_place", F.row_number().over(in_part)).filter(F.col("_place") <= best)
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
