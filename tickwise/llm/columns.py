"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word between blanks: a run of anything but the six ASCII white-space characters.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: What separates words made of digits, ASCII letters and all characters beyond ASCII.
WORD_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so no other character changes its form or length."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separator: str) -> Column:
    """The words between ``separator`` matches; no word for a null or empty text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    A lambda body is evaluated for every element, and the optimizer may move an expression
    it refers to into it; a value bound this way stays outside.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
