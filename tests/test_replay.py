"""Replays of the topic from chosen offsets, against a plain filter of the decoded topic."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from tickwise.plans.windows import topic_ticks
from tickwise.streaming import runs


def assert_replayed(got, want, most: int) -> None:
    got = got.persist()
    columns = [c for c in got.columns if c != "batch"]
    assert got.count() == want.count() > 0
    assert got.select(columns).exceptAll(want.select(columns)).count() == 0
    assert got.groupBy("batch").count().agg(F.max("count")).first()[0] <= most
    spans = got.groupBy("topic", "partition", "batch").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).collect()
    for a in spans:
        for b in spans:
            if (a.topic, a.partition) == (b.topic, b.partition) and a.batch < b.batch:
                assert a.last < b.first


def test_no_partition_reaches_the_start(spark, small, scratch):
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    assert runs.topic_replay_job(spark, small, scratch, late).count() == 0
