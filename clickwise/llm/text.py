"""Column helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of ``text`` in order; null text has none."""

    def inner(parts: Column) -> Column:
        # White space at either end leaves an empty part there.
        first = (F.get(parts, F.lit(0)) == "").cast("int")
        last = (F.element_at(parts, -1) == "").cast("int")
        return F.slice(parts, first + 1, F.greatest(F.size(parts) - first - last, F.lit(0)))

    return let(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", -1), inner)


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are in the regular-expression class ``characters``."""
    return F.regexp_count(text, F.lit(f"[{characters}]")).cast("long")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else as it is."""
    return F.translate(text, CAPITALS, CAPITALS.lower())


def spare_names(df: DataFrame, *names: str) -> list[str]:
    """Column names starting with ``names`` that ``df`` does not use (in any letter case)."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out
