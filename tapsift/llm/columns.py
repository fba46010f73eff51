"""Column expressions on text that several operators share."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """The words of a text, in order. A null text has none."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """The number of words in a text."""
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``body`` on a ``value`` that is computed once per row.

    An expression named inside a lambda is otherwise computed again for every array element, which
    makes the cost quadratic in the length of a text.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def window_hashes(hashes: Column, width: int) -> Column:
    """A hash of every ``width`` neighbours in an array of 64-bit hashes bound with ``let``.

    The elements are random already, so shifting each by its place is enough to combine them.
    """

    def combine(combined: Column, at: Column) -> Column:
        for place in range(1, width):
            combined = combined.bitwiseXOR(F.shiftleft(hashes[at + place], place))
        return combined

    count = F.greatest(F.size(hashes) - (width - 1), F.lit(0))
    return F.transform(F.slice(hashes, 1, count), combine)
