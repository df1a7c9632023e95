"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: blank and the ASCII controls from tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]"
NOT_BLANK = r"[^\x20\x09-\x0D]"


def text_or_empty(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    Inside a lambda of an array function, a plain column expression is computed
    again for every element; a lambda variable is not.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text: its longest runs without blanks."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, BLANKS + "+"))


def free_name(taken: list[str], name: str) -> str:
    """``name``, or ``name`` with underscores in front until no column in ``taken`` has it.

    Column names are compared without case, as Spark does.
    """
    used = {t.lower() for t in taken}
    while name.lower() in used:
        name = "_" + name
    return name
