"""Column expressions over whole texts: words, and names of word runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII letters and digits and every non-ASCII character belong to words.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Longer than any array.
REST = 1 << 30


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often
    ``body`` mentions it."""
    return F.transform(F.array(value), body).getItem(0)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def words(lower_text: Column) -> Column:
    """The words of a lower-cased text; none for null."""
    return F.array_remove(F.split(F.coalesce(lower_text, F.lit("")), NOT_WORD), "")


def sliding(values: Column, size: int, combine: Callable[[Column, Column], Column]) -> Column:
    """At each position, ``size`` neighbours combined, by doubling: blocks of
    1, 2, 4, ... values, and last two blocks that overlap.  ``combine`` may be
    an idempotent function, or a hash that names the run.  The last positions
    combine what is left."""
    span = 1

    def step(arrays: Column, shift: int) -> Column:
        return let(arrays, lambda a: F.zip_with(a, F.slice(a, shift + 1, REST), combine))

    while span * 2 <= size:
        values = step(values, span)
        span *= 2
    return step(values, size - span) if span < size else values


def run_hashes(word_array: Column, size: int) -> Column:
    """A 64-bit name for the run of ``size`` words at each position."""
    return sliding(F.transform(word_array, lambda w: F.xxhash64(w)), size, lambda a, b: F.xxhash64(a, b))
