"""Column expressions for arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_search_floor(sorted_array: Column, target: Column) -> Column:
    """Return the last element <= ``target``, or the first element if there is none.

    Uses binary search, so the array must be non-empty and sorted in ascending order. Both
    arguments are evaluated at every step, so they should be cheap expressions.
    """

    def search_step(index: Column, exponent: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(sorted_array, next_index) <= target, next_index).otherwise(
            index
        )

    exponents = F.sequence(
        F.ceil(F.log2(F.array_size(sorted_array))).cast("int"), F.lit(0)
    )
    return sorted_array[F.aggregate(exponents, F.lit(0), search_step)]
