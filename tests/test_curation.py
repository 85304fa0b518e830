"""Repaired and trusted ticks, on made-up messages and instruments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickwise.plans import curation, history
from tickwise.schemas import INSTRUMENT_SCHEMA, MESSAGE_SCHEMA

AT = dt.datetime(2024, 1, 1, 12)
BAR = '"priceData":{"close":2,"high":3,"low":1,"open":2,"volume":5}'
TIME = '"timestamp":"2024-01-01 10:00:00"'
TEN = dt.datetime(2024, 1, 1, 10)

#: Message value -> the repaired tick's (symbol, ts, close), or None if it stays rejected.
REJECTS = {
    f'{{"Symbol":"A",{TIME},{BAR}}}': ("A", TEN, 2.0),
    f'{{"symbol":"A","SYMBOL":"B",{TIME},{BAR}}}': ("A", TEN, 2.0),
    f'{{"Symbol":"A","SYMBOL":"B",{TIME},{BAR}}}': None,
    f'{{"symbol":"A","note":"x",{TIME},{BAR}}}': ("A", TEN, 2.0),
    f'{{"symbol":null,"Symbol":"B","extra":[1],{TIME},{BAR}}}': (None, TEN, 2.0),
    f'{{"symbol":"q\\"\\u00e9","timestamp":"01/02/2024 03:04:05",{BAR}}}': ('q"é', dt.datetime(2024, 1, 2, 3, 4, 5), 2.0),
    f'{{"symbol":"A","timestamp":"13/02/2024 03:04:05",{BAR}}}': None,
    f'{{"symbol":"A","timestamp":1704103200123,{BAR}}}': ("A", dt.datetime(2024, 1, 1, 10, 0, 0, 123000), 2.0),
    f'{{"symbol":"A","timestamp":"1704103200000",{BAR}}}': ("A", TEN, 2.0),
    f'{{"symbol":"A","timestamp":"99999999999999999999",{BAR}}}': None,
    f'{{"symbol":"A",{TIME},"PRICEDATA":{{"Close":"7.5","vol":1}}}}': ("A", TEN, 7.5),
    f'{{"symbol":"A",{TIME},"priceData":{{"Close":1,"CLOSE":2}}}}': None,
    f'{{"symbol":"A",{TIME},"priceData":{{"Close":"NaN"}}}}': None,
    f'{{"symbol":"A",{TIME}}}': None,
    f'{{"symbol":"A",{BAR},"x":1}}': None,
    '{"symbol":': None,
    f'{{"Symbol":"A",{TIME},{BAR}}} and more': None,
    f'{{"Symbol":"A",{TIME},{BAR}}} {{"Symbol":"B",{TIME},{BAR}}}': None,
    f'{{"Symbol":"A",{TIME},{BAR}}}, 1': None,
    "": None,
}


def land(spark, folder: str, values: list[str], table: str = "tick_messages") -> None:
    rows = [("t", 0, i, None, value, AT + dt.timedelta(seconds=i), 1) for i, value in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{folder}/{table}.parquet")


def test_repair_wins_back_faults_of_form_only_and_only_once(spark, tmp_path):
    good = f'{{"symbol":"A",{TIME},{BAR}}}'
    land(spark, str(tmp_path), [*REJECTS, good])
    tables = str(tmp_path / "out")
    repaired = curation.repair_rejected_ticks(spark, str(tmp_path), tables)
    got = {r["offset"]: (r["symbol"], r["ts"], r["close"]) for r in repaired.collect()}
    assert got == {i: tick for i, tick in enumerate(REJECTS.values()) if tick}
    curation.repair_quarantine(spark, tables)
    ticks, rejects = (spark.read.parquet(tables).filter(F.col("table") == t) for t in ("ticks", "quarantine"))
    assert ticks.count() == len(got) + 1
    assert {r["offset"] for r in rejects.collect()} == set(range(len(REJECTS))) - set(got)
    assert history.read_split(spark, tables, "ticks").filter("reason is null").count() == 1


def test_every_tick_is_trusted_or_set_aside_with_a_reason(spark, tmp_path):
    tick = lambda symbol, second=0, bar=BAR: f'{{"symbol":{symbol},"timestamp":"2024-01-01 10:00:{second:02}",{bar}}}'
    impossible = BAR.replace('"high":3', '"high":0.5')
    values = [tick('"ABC"'), tick('" abc "'), tick('"XYZ"'), tick("null"), tick('"ABC"', 1, impossible), tick('"low"', 2), tick('"ABC"', 3)]
    land(spark, str(tmp_path), values)
    listed = [(i, s, None, "X", "EUR", 0.1, 1, AT.date(), None) for i, s in enumerate(["ABC", "ABC", "low", "LOW"])]
    spark.createDataFrame(listed, INSTRUMENT_SCHEMA).write.parquet(f"{tmp_path}/instruments.parquet")
    trusted = curation.trusted_ticks_table(spark, str(tmp_path), str(tmp_path / "out"))
    kept = {(r["symbol"], r["sent_symbol"], r["offset"]) for r in trusted.collect()}
    assert kept == {("ABC", " abc ", 1), ("low", "low", 5), ("ABC", "ABC", 6)}
    aside = {r["offset"]: r["reason"] for r in spark.read.parquet(str(tmp_path / "out")).collect() if r["reason"] != "trusted"}
    assert aside == {0: "superseded", 2: "unknown_symbol", 3: "unknown_symbol", 4: "impossible_bar"}
