"""Readers for the tick tables, the price topic and landed tick files."""

from tickwise.sources.tables import (
    read_archive,
    read_file_lines,
    read_instruments,
    read_messages,
    table_path,
)
from tickwise.sources.topic import (
    file_line_stream,
    message_stream,
    topic_stream,
)

__all__ = [
    "file_line_stream",
    "message_stream",
    "read_archive",
    "read_file_lines",
    "read_instruments",
    "read_messages",
    "table_path",
    "topic_stream",
]
