"""Reference SQL (DuckDB) for the decoding rules, shared by the jobs' reference queries.

The jobs run on Spark; each job module keeps a DuckDB statement beside it, named for what
it computes, as an independent statement of its result over the same tables (registered
as views under their table names). Tests run both engines and compare.

``with_ticks`` prefixes a statement with these common table expressions:

- ``decoded``: every ``tick_messages`` row with its decoded fields and ``reason``;
- ``ticks``: accepted messages with payload time;
- ``arrival_ticks``: messages accepted when the payload time is ignored, timed by arrival.
"""

from __future__ import annotations

NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?"
PAYLOAD_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"


def _price_ok(field: str, source: str) -> str:
    path = f"'$.priceData.{field}'"
    kind = f"json_type({source}, {path})"
    text = f"json_extract_string({source}, {path})"
    return f"""(coalesce({kind}, 'NULL') = 'NULL' OR (
        ({kind} IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR ({kind} = 'VARCHAR' AND regexp_full_match({text}, '{NUMBER}')))
        AND isfinite(TRY_CAST({text} AS DOUBLE)) AND abs(TRY_CAST({text} AS DOUBLE)) < 1e16))"""


def _price(field: str, source: str) -> str:
    return f"coalesce(TRY_CAST(json_extract_string({source}, '$.priceData.{field}') AS DOUBLE), 0.0) AS \"{field}\""


def payload_instant(text: str) -> str:
    """DuckDB expression: the UTC instant of a payload time text, or NULL."""
    return f"""CASE WHEN regexp_full_match({text}, '{PAYLOAD_TIME}') AND TRY_CAST(substr({text}, 12, 2) AS INTEGER) < 24
        THEN CASE WHEN regexp_matches({text}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
                  THEN timezone('UTC', TRY_CAST({text} AS TIMESTAMPTZ))
                  ELSE TRY_CAST({text} AS TIMESTAMP) END END"""


def decode_sql(source: str, table: str, keep: str) -> str:
    """A SELECT decoding JSON column ``source`` of ``table``, keeping columns ``keep``.

    JSON functions are applied only to values that are one valid JSON object (``obj``).
    """
    obj = "obj"
    time_text = f"CASE WHEN json_type({obj}, '$.timestamp') = 'VARCHAR' THEN json_extract_string({obj}, '$.timestamp') END"
    prices_ok = " AND ".join(_price_ok(f, obj) for f in ("close", "high", "low", "open", "volume"))
    guarded = f"""SELECT *, CASE WHEN json_valid({source}) THEN CASE WHEN json_type({source}) = 'OBJECT' THEN {source} END END AS obj
      FROM {table}"""
    return f"""SELECT {keep},
        json_extract_string({obj}, '$.symbol') AS symbol,
        {payload_instant(time_text)} AS ts,
        {_price('open', obj)}, {_price('high', obj)}, {_price('low', obj)},
        {_price('close', obj)}, {_price('volume', obj)},
        {time_text} AS time_text,
        CASE
          WHEN {source} IS NULL OR regexp_full_match({source}, '\\s*') THEN 'empty'
          WHEN {obj} IS NULL THEN 'malformed'
          WHEN NOT list_has_all(['symbol', 'timestamp', 'priceData'], json_keys({obj}))
            OR (json_type({obj}, '$.priceData') = 'OBJECT' AND NOT list_has_all(
                ['close', 'high', 'low', 'open', 'volume'], json_keys({obj}, '$.priceData'))) THEN 'unknown_field'
          WHEN coalesce(json_type({obj}, '$.priceData'), 'NULL') <> 'OBJECT' THEN 'no_price'
          WHEN NOT ({prices_ok}) THEN 'bad_number'
        END AS reason_without_time
      FROM ({guarded})"""


DECODED_CTE = f"""decoded AS (
  SELECT *, CASE WHEN reason_without_time IS NULL AND ts IS NULL THEN 'bad_time' ELSE reason_without_time END AS reason
  FROM ({decode_sql('value', 'tick_messages', """topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value""")})
),
ticks AS (
  SELECT topic, "partition", "offset", "timestamp", symbol, ts, "open", high, low, "close", volume, time_text
  FROM decoded WHERE reason IS NULL
),
arrival_ticks AS (
  SELECT topic, "partition", "offset", "timestamp", symbol, "timestamp" AS ts, "open", high, low, "close", volume
  FROM decoded WHERE reason_without_time IS NULL
)"""


def with_ticks(select: str, ctes: str = "") -> str:
    """A full statement: the decoding CTEs, optional further CTEs, then ``select``."""
    more = f",\n{ctes}" if ctes else ""
    return f"WITH {DECODED_CTE}{more}\n{select}"


def sliding_windows(source: str, size_minutes: int = 10, slide_minutes: int = 5, time_col: str = "ts") -> str:
    """Rows of ``source`` once per sliding window holding ``time_col``, with window bounds."""
    copies = size_minutes // slide_minutes
    return f"""(SELECT s.*, w.window_start, w.window_start + INTERVAL {size_minutes} MINUTE AS window_end
      FROM {source} s, LATERAL (
        SELECT time_bucket(INTERVAL {slide_minutes} MINUTE, s.{time_col}, TIMESTAMP '1970-01-01')
               - i * INTERVAL {slide_minutes} MINUTE AS window_start
        FROM range({copies}) r(i)) w)"""
