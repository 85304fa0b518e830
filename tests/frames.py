"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TABLES = ("tick_messages", "tick_file_lines", "price_archive", "instruments")


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(folder) / f"{table}.parquet"
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(series: pd.Series, kind: T.DataType) -> pd.Series:
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        stamps = pd.to_datetime(series, utc=True)
        return pd.Series([None if pd.isna(x) else x.value // 1000 for x in stamps], dtype=object)
    if isinstance(kind, T.DateType):
        return pd.Series([None if pd.isna(x) else str(pd.Timestamp(x).date()) for x in series], dtype=object)
    if isinstance(kind, T.ArrayType):
        return pd.Series([None if x is None else tuple(x) for x in series], dtype=object)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return pd.Series([None if x is None or (isinstance(x, float) and math.isnan(x)) else float(x) for x in series], dtype=object)
    if isinstance(kind, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return pd.Series([None if x is None or (isinstance(x, float) and math.isnan(x)) else int(x) for x in series], dtype=object)
    if isinstance(kind, T.BooleanType):
        return pd.Series([None if x is None else bool(x) for x in series], dtype=object)
    return pd.Series([None if x is None or (isinstance(x, float) and math.isnan(x)) else x for x in series], dtype=object)


def _sort_key(value):
    return (0, "") if value is None else (1, value)


def compare(result: DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between ``result`` and ``expected`` as messages; empty when equal.

    Columns must match by name and order. Rows are compared as sorted multisets, doubles
    within a relative or absolute tolerance.
    """
    problems = []
    schema = result.schema
    names = [f.name for f in schema.fields]
    if list(expected.columns) != names:
        return [f"columns differ: {names} vs {list(expected.columns)}"]
    got = result.toPandas()
    kinds = {f.name: f.dataType for f in schema.fields}
    got = pd.DataFrame({c: _normal(got[c], kinds[c]) for c in names})
    want = pd.DataFrame({c: _normal(expected[c], kinds[c]) for c in names})
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    exact = [c for c in names if not isinstance(kinds[c], (T.DoubleType, T.FloatType))]
    floats = [c for c in names if c not in exact]

    def rows(frame: pd.DataFrame):
        records = frame[exact + floats].itertuples(index=False, name=None)
        return sorted(records, key=lambda r: tuple(_sort_key(v) for v in r))

    for g, w in zip(rows(got), rows(want)):
        k = len(exact)
        if g[:k] != w[:k]:
            problems.append(f"key row differs: {g} vs {w}")
        else:
            for a, b, c in zip(g[k:], w[k:], floats):
                if (a is None) != (b is None) or (a is not None and not np.isclose(a, b, rtol=rel, atol=abs_)):
                    problems.append(f"{c} differs at {g[:k]}: {a} vs {b}")
        if len(problems) > 8:
            break
    return problems
