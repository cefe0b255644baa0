"""Column expressions over whole texts, shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
WORD = f"[^{SPACE}]"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    spaced = F.coalesce(text, F.lit(""))
    for c in SPACE[1:]:  # mostly absent, and then a quick byte search each
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def has_word(text: Column) -> Column:
    return text.rlike(WORD)
