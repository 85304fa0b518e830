"""Batch readers for the stored tick tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder. Readers pass an
explicit schema; column pruning and filter pushdown then reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickwise.schemas import (
    ARCHIVE_SCHEMA,
    FILE_LINE_SCHEMA,
    INSTRUMENT_SCHEMA,
    MESSAGE_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The price topic as stored: one row per message, key and value as text."""
    return read_table(spark, folder, "tick_messages", MESSAGE_SCHEMA)


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed tick files as lines: path, 1-based line number and raw text."""
    return read_table(spark, folder, "tick_file_lines", FILE_LINE_SCHEMA)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ticks of the archive in the nested record form of the feed."""
    return read_table(spark, folder, "price_archive", ARCHIVE_SCHEMA)


def read_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """The instrument list: one row per listing of a symbol on a venue."""
    return read_table(spark, folder, "instruments", INSTRUMENT_SCHEMA)
