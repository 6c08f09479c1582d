"""Word rules shared by the text operators.

Words are runs of characters other than the ASCII white space characters
``\\x20`` and ``\\x09``-``\\x0D``.  ``bytes.split()`` and ``bytes.lower()``
follow exactly these rules (ASCII only), so the Python helpers work on UTF-8
bytes; ``WORD_GAP`` is the same rule as a Java pattern.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lowered_words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, as UTF-8 bytes."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def word_array(text: Column) -> Column:
    """The words of a text as an array; null and blank texts give no words."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def running(values: Column, combine: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """Running totals of an array of numbers >= 0, up to and including each.

    ``combine`` adds a value to a total (a sum or a maximum; 0 must be
    neutral).  Works in blocks, so that an array of n elements costs about
    n * (block + n / block) copied numbers instead of n squared.
    """
    def scan(numbers):
        start = F.array(F.lit(0).cast("bigint"))
        return F.aggregate(numbers, start, lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)))

    def in_blocks(v):
        starts = F.sequence(F.lit(0), F.floor((F.size(v) - 1) / block).cast("int"))
        return F.transform(starts, lambda b: scan(F.slice(v, b * block + 1, F.lit(block))))

    def joined(blocks):
        before = scan(F.transform(blocks, lambda s: F.element_at(s, -1)))
        return bound(before, lambda o: F.flatten(F.transform(
            blocks, lambda s, i: F.transform(F.slice(s, F.lit(2), F.size(s) - 1), lambda x: combine(o[i], x)))))

    longs = F.transform(values, lambda x: x.cast("bigint"))
    nothing = F.array().cast("array<bigint>")
    return bound(longs, lambda v: F.when(F.size(v) == 0, nothing).otherwise(bound(in_blocks(v), joined)))


def bound(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body``, like a local variable."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def word_table(kept: str) -> bytes:
    """A table for ``bytes.translate`` after which ``split`` gives words.

    Words are runs of the ASCII characters ``kept`` (A-Z read as lower case)
    and of all others; any other ASCII character separates them.
    """
    return bytes(c if c > 127 or chr(c) in kept else 32 for c in bytes(range(256)).lower())
