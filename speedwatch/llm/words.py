"""What counts as a word, shared by the operators that read texts with Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters; everything between them is a word.
SPACE = " \t\n\x0b\x0c\r"
BETWEEN_WORDS = "[ \\t-\\r]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def count_words(text: Column) -> Column:
    """How many words a text has; 0 for a null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[^ \\t-\\r]+")).cast("long")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it.

    A column named inside a lambda may be computed anew for every element once the optimiser has
    moved a filter past its projection; a value bound here cannot be.
    """
    return F.transform(F.array(value), use)[0]
