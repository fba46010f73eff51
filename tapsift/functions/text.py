"""Strict parsing and trimming of text fields.

A plain cast would also accept padding, fractions and ``NaN``, so each parser validates the format
first and returns null if it does not match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_control(text: Column) -> Column:
    """Remove spaces and control characters (all up to U+0020) from both ends."""
    return F.btrim(text, F.lit("".join(map(chr, range(0x21)))))


def parse_int(text: Column) -> Column:
    """Parse a signed 32-bit integer written as ASCII digits with an optional sign."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def parse_count(text: Column) -> Column:
    """Parse a stored count or byte total, limited to 18 ASCII digits so it always fits in a long."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("long"))


def parse_entropy(text: Column) -> Column:
    """Parse a stored entropy value such as ``0.0``, ``1.0549`` or ``7.5E-4``."""
    return F.when(
        text.rlike(r"\A[0-9]+[.][0-9]+(E-[0-9]+)?\z"), text.try_cast("double")
    )
