"""Column helpers shared by the text operators that run wholly inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One white-space character between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = "[ \\t-\\r]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    The optimizer may copy an expression into a lambda that uses it, where it
    would run again for every element; binding it to a lambda variable keeps
    the work linear in the length of the text.
    """
    return F.transform(F.array(value), body)[0]


def pieces(text: Column) -> Column:
    """``text`` cut at every white-space character; neighbouring ones leave empty pieces."""
    return F.split(text, SPACE)


def words(text: Column) -> Column:
    """The runs of characters other than white space, in order."""
    return F.array_remove(pieces(text), "")


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``; texts without any are only searched, not rewritten."""
    any_of = "[" + "".join("\\" + c for c in chars) + "]"
    return F.when(text.rlike(any_of), F.length(text) - F.length(F.translate(text, chars, ""))).otherwise(0)
