"""Operators whose models go to workers that have no copy of the package."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])  # importable on the driver only: workers get no such path
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate()
from tickwise.llm import collocations, decontamination, language_id, quality_model, repetitions
docs = spark.createDataFrame([(i, f"some words of text {i} " * 9, "en") for i in range(9)], "doc_id long, text string, lang string")
items = spark.createDataFrame([("a", "words of text 3")], "item_id string, text string")
labels = docs.selectExpr("doc_id", "int(doc_id % 2) as quality")
pooled = quality_model.pool(docs, quality_model.word_vectors(docs))
print([f.count() for f in (
    language_id.identify(docs, language_id.learn(docs)),
    decontamination.find_contamination(spark, docs, items).filter("n_hit > 0"),
    repetitions.find_repetitions(docs),
    quality_model.score(pooled, quality_model.learn(pooled, labels)),
    collocations.find_collocations(docs, 9).filter("rank = 1"),
)])
"""


def test_workers_without_the_package(tmp_path):
    root = Path(__file__).resolve().parents[2]
    (tmp_path / "run.py").write_text(SCRIPT)
    command = [sys.executable, "run.py", str(root), str(tmp_path / "ck")]
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(command, cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=300)
    assert done.stdout.splitlines()[-1:] == ["[9, 1, 9, 9, 1]"], done.stderr[-3000:]
