"""Distributed per-group ridge regression."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_ridge_by_group(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    target: str,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit per-group ``weights`` minimising squared error plus ``penalty`` times their squared norm.

    The normal equations are Spark aggregates; tasks only solve batches of these small systems.
    """
    ndim = len(features)

    @F.pandas_udf("array<double>")
    def solve(sums: pd.Series) -> pd.Series:
        systems = np.stack(sums).reshape(-1, ndim, ndim + 1)
        weights = np.linalg.solve(
            systems[..., :ndim] + penalty * np.eye(ndim), systems[..., ndim:]
        )
        return pd.Series(list(weights[..., 0]))

    product_sums = (
        F.sum(F.col(a) * F.col(b)) for a in features for b in (*features, target)
    )
    normal_equations = df.groupBy(*by).agg(F.array(*product_sums).alias("sums"))
    return normal_equations.select(*by, solve("sums").alias("weights"))
