"""Made-up rows with everything that real tables get wrong."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names that the operators use for their own columns.
CLASHING = "id row key size word words node value label component fingerprint bucket shard place spans items hash of path host".split()

LONG = "All rights reserved. " + " ".join(f"word{i % 900} reads{i % 7}" for i in range(30_000))
TEXTS = [
    None,
    "",
    " \t\r\n\x0b\f ",
    "12345 !!! 678",
    "One short line",
    "One short line",
    "Äpfel ÜBER alles — ñandú\u00a0şi\u2003çay",
    "\U0001f600 \U00020000 astral İstanbul K",
    "a " * 200,
    "same line here\n" * 12,
    LONG,
    LONG,
    "#$%& ** || <>\n#$%& ** || <>",
    "x\x00y null byte",
]


def documents(spark: SparkSession) -> DataFrame:
    """Documents with null ids, repeated rows and ids, null sources, and clashing columns."""
    langs, sources = ["en", "de", None], ["b", "a", None, "ä"]
    rows = [(i, text, langs[i % 3], sources[i % 4], 1) for i, text in enumerate(TEXTS)]
    rows += [rows[4], rows[4], (None, "no id at all", "en", None, None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.select("*", *[F.lit("clash").alias(name) for name in CLASHING])


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
