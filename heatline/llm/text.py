"""Column expressions and small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The six ASCII white-space characters: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.

    A lambda variable holds a computed value, so a long expression can be used
    several times, also inside other lambdas, without being computed again.
    """
    return F.transform(F.array(value), use)[0]


def ascii_lower(text: Column) -> Column:
    """Text with A-Z in lower case and every other letter as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def white_words(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; none for NULL."""
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(trimmed != "", F.split(trimmed, "[ \t-\r]+")).otherwise(F.array().cast("array<string>"))


def window_hashes(words: Column, width: int) -> Column:
    """XXH64 of every run of ``width`` neighbouring words; none if there are fewer words."""
    one = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)])
    return F.when(F.size(words) >= width, F.transform(F.sequence(F.lit(0), F.size(words) - width), one)).otherwise(
        F.array().cast("array<bigint>")
    )


def free_name(columns: Iterable[str], wanted: str) -> str:
    """``wanted``, with underscores added until no column has that name."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
