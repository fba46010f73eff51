"""Exact k-nearest-neighbour search for low-dimensional points, without a cross join.

Neighbours along a Z-order curve give each point initial candidates, and therefore a radius that
contains its true neighbours. That radius is then searched on a grid with a similar cell width.
Points in dense regions use fine grids and isolated points use coarse grids, so the cost stays
close to linear regardless of the distribution.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsift.functions.statistics import sum_columns, comparable, distance
from tapsift.operators.joins import lookup_join
from tapsift.operators.ordering import add_global_row_number, top_k_per_group
from tapsift.workspace import materialize

_Z_ORDER_BITS = 62
_PAIR_COLUMNS = ("id", "other", "distance")


def find_nearest_neighbours(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours, excluding itself.

    Returns ``key``, ``place``, ``neighbour`` and the Euclidean ``distance``. Neighbours whose
    distances differ by less than ``tolerance`` count as tied, and any of them may be chosen.
    """
    ndim = len(features)
    vectors = materialize(
        points.select(F.col(key).alias("id"), F.array(*features).alias("point"))
    )
    approx = materialize(_search_z_order_window(vectors, ndim, k))
    queries = (
        approx.filter((F.col("place") == k) & (F.col("distance") > tolerance))
        .select("id", "point", F.col("distance").alias("radius"))
        .withColumn("level", F.ceil(F.log2("radius")).cast("int"))
    )
    refined = _search_within_radius(queries, vectors, ndim, k)
    candidates = (
        approx.select(*_PAIR_COLUMNS)
        .unionByName(refined.select(*_PAIR_COLUMNS))
        .distinct()
    )
    return _keep_k_nearest(candidates, k).select(
        F.col("id").alias(key), "place", F.col("other").alias("neighbour"), "distance"
    )


def _search_z_order_window(points: DataFrame, ndim: int, k: int) -> DataFrame:
    """Find each point's ``k`` nearest candidates within ``4 * k`` positions in Z-order."""
    low, high = points.agg(
        F.min(F.array_min("point")), F.max(F.array_max("point"))
    ).first()
    encoded = points.withColumn("code", _z_order_key(ndim, low or 0.0, high or 0.0))
    numbered = add_global_row_number(encoded, ["code", "point", "id"], "step")
    window_positions = F.sequence(F.col("step") - 4 * k, F.col("step") + 4 * k)
    probes = numbered.select("id", "point", F.explode(window_positions).alias("step"))
    return _keep_k_nearest(
        _add_distance(probes.join(_alias_as_other(numbered, "step"), "step"), ndim), k
    )


def _search_within_radius(
    queries: DataFrame, points: DataFrame, ndim: int, k: int
) -> DataFrame:
    """Find the ``k`` nearest points strictly inside each query's radius."""
    # A level is the binary exponent of a radius, so at most a few dozen are collected.
    levels = queries.agg(F.collect_set("level")).first()[0]
    width = F.pow(2.0, "level")
    radius = F.col("radius")
    cell_cols = [f"cell_{axis}" for axis in range(ndim)]

    probes = queries.withColumn("away", F.lit(0.0))
    for name, x in zip(cell_cols, _array_elements("point", ndim), strict=True):
        cell_range = F.sequence(
            F.floor((x - radius) / width), F.floor((x + radius) / width)
        )
        axis_dist = F.greatest(
            F.col(name) * width - x, x - (F.col(name) + 1) * width, F.lit(0.0)
        )
        probes = probes.withColumn(name, F.explode(cell_range))
        probes = probes.withColumn("away", F.col("away") + axis_dist * axis_dist)
    probes = materialize(probes.filter(F.col("away") <= radius * radius).drop("away"))

    # Among points with duplicate coordinates, k + 1 are enough to answer every query.
    location_key = F.transform("point", comparable)
    targets = (
        top_k_per_group(
            points.withColumn("spot", location_key), ["id"], k + 1, by=["spot"]
        )
        .withColumn("level", F.explode(F.lit(levels).cast("array<int>")))
        .withColumns(
            {
                name: F.floor(x / width)
                for name, x in zip(cell_cols, _array_elements("point", ndim))
            }
        )
    )
    pairs = lookup_join(
        _alias_as_other(targets, "level", *cell_cols), probes, ["level", *cell_cols]
    )
    return _keep_k_nearest(
        _add_distance(pairs, ndim).filter(F.col("distance") < radius), k
    )


def _z_order_key(ndim: int, low: float, high: float) -> Column:
    """Interleave the bits of a point's coordinates after min-max scaling over all points."""
    bits = min(_Z_ORDER_BITS // ndim, 20)
    scale = (2**bits - 1) / (high - low) if high > low else 0.0
    return sum_columns(
        sum_columns(
            F.shiftleft(
                F.getbit(F.floor((x - low) * scale), F.lit(bit)).cast("long"),
                bit * ndim,
            )
            for bit in range(bits)
        )
        * 2**axis
        for axis, x in enumerate(_array_elements("point", ndim))
    )


def _array_elements(array_col: str, size: int) -> list[Column]:
    return [F.col(array_col)[axis] for axis in range(size)]


def _alias_as_other(points: DataFrame, *keys: str) -> DataFrame:
    return points.select(
        *keys, F.col("id").alias("other"), F.col("point").alias("other_point")
    )


def _add_distance(pairs: DataFrame, ndim: int) -> DataFrame:
    pair_distance = distance(
        _array_elements("point", ndim), _array_elements("other_point", ndim)
    )
    non_self_pairs = pairs.filter(F.col("id") != F.col("other"))
    return non_self_pairs.withColumn("distance", pair_distance).drop("other_point")


def _keep_k_nearest(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(pairs, ["distance", "other"], k, by=["id"])
