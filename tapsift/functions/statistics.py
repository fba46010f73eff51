"""Column expressions for entropy, score comparison and basic vector algebra."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISON_DECIMALS = 9


def shannon_entropy(weight: Column) -> Column:
    """Aggregate one positive weight per distinct value into the Shannon entropy ``-sum(p ln p)``.

    Null weights are ignored. The form ``ln N - sum(n ln n) / N`` needs no precomputed total, which
    allows map-side partial aggregation. The result is exactly 0 for fewer than two values.
    """
    total = F.sum(weight)
    entropy = F.log(total) - F.try_divide(F.sum(weight * F.log(weight)), total)
    return F.when(F.count(weight) > 1, entropy).otherwise(0.0)


def comparable(score: Column) -> Column:
    """Round a score so that floating-point summation error does not break ties."""
    return F.round(score, COMPARISON_DECIMALS)


def clip_to_non_negative(value: Column) -> Column:
    """Clip at 0 a value that can only be negative because of floating-point error."""
    return F.greatest(value, F.lit(0.0))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the sum of one or more columns."""
    return reduce(operator.add, columns)


def dot(left: Iterable[Column], right: Iterable[Column | float]) -> Column:
    """Return the dot product of two vectors given as iterables of components."""
    return sum_columns(a * b for a, b in zip(left, right, strict=True))


def squared_norm(vector: Iterable[Column]) -> Column:
    """Return the squared L2 norm of a vector given as an iterable of components."""
    return sum_columns(component * component for component in vector)


def distance(left: Iterable[Column], right: Iterable[Column | float]) -> Column:
    """Return the Euclidean distance between two vectors given as iterables of components."""
    return F.sqrt(squared_norm(a - b for a, b in zip(left, right, strict=True)))


def argmax_name(values_by_name: Mapping[str, Column]) -> Column:
    """Return the name of the largest value. Ties resolve to the first name listed."""
    rounded_values = F.array(*map(comparable, values_by_name.values()))
    max_position = F.array_position(rounded_values, F.array_max(rounded_values)).cast(
        "int"
    )
    return F.element_at(F.lit(list(values_by_name)), max_position)


def array_argmin(values: Column) -> Column:
    """Return the zero-based index of an array's minimum. Ties resolve to the lowest index."""
    return (F.array_position(values, F.array_min(values)) - 1).cast("int")
