"""Principal component analysis of a few feature columns, over a whole table or per group.

The covariance is a Spark aggregate, and only that small matrix is decomposed. Projections are
plain column arithmetic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsift.errors import TooFewBucketsError
from tapsift.functions.statistics import dot, squared_norm
from tapsift.operators.joins import lookup_join
from tapsift.operators.kernels import compute_principal_axes

DEFAULT_NUM_COMPONENTS = 2


@dataclass(frozen=True)
class PcaModel:
    """The leading eigenvectors of the sample covariance of unscaled features.

    ``components`` holds one list of loadings per component, in the order of ``features``.
    ``eigenvalues`` holds every eigenvalue, largest first. ``buckets`` is the number of rows fitted.
    """

    features: list[str]
    means: list[float]
    eigenvalues: list[float]
    components: list[list[float]]
    buckets: int

    def coordinates(self, centred: bool = False) -> list[Column]:
        """Project a row onto each component, subtracting the feature means if ``centred``."""
        vector = (
            self._deviations() if centred else [F.col(name) for name in self.features]
        )
        return [dot(vector, loadings) for loadings in self.components]

    def score(self, centred: bool = False) -> Column:
        """Return the Euclidean norm of a row's projection."""
        return F.sqrt(squared_norm(self.coordinates(centred)))

    def residuals(self) -> dict[str, Column]:
        """Return the reconstruction residual of a mean-centred row, keyed by feature."""
        basis = np.array(self.components)
        residual_projector = np.eye(len(self.features)) - basis.T @ basis
        deviations = self._deviations()
        return {
            name: dot(deviations, weights)
            for name, weights in zip(
                self.features, residual_projector.tolist(), strict=True
            )
        }

    def residual_energy(self) -> Column:
        """Return the squared reconstruction error of a mean-centred row."""
        return squared_norm(self.residuals().values())

    def _deviations(self) -> list[Column]:
        return [
            F.col(name) - mean
            for name, mean in zip(self.features, self.means, strict=True)
        ]


def covariance_matrix(features: Sequence[str]) -> Column:
    """Aggregate the sample covariance matrix of ``features`` into a flat, row-major array."""
    indices = range(len(features))
    upper_triangle = {
        (i, j): F.covar_samp(features[i], features[j])
        for i in indices
        for j in indices
        if i <= j
    }
    return F.array(
        *(upper_triangle[min(i, j), max(i, j)] for i in indices for j in indices)
    )


def fit_pca(
    df: DataFrame, features: Sequence[str], k: int = DEFAULT_NUM_COMPONENTS
) -> PcaModel:
    """Fit ``k`` components to all rows in one pass. Raise if there are fewer than two rows."""
    if not 1 <= k <= len(features):
        raise ValueError(f"{len(features)} features cannot have {k} components")
    n_rows, means, covariances = df.agg(
        F.count("*"), F.array(*map(F.avg, features)), covariance_matrix(features)
    ).first()
    if n_rows < 2:
        raise TooFewBucketsError(
            f"principal components need at least two buckets, found {n_rows}"
        )
    eigvals, axes = compute_principal_axes(np.reshape(covariances, (len(features), -1)))
    return PcaModel(list(features), means, eigvals.tolist(), axes[:k].tolist(), n_rows)


def project(df: DataFrame, model: PcaModel, centred: bool = False) -> DataFrame:
    """Add the coordinates ``pca_d1``, ``pca_d2``, ... and their Euclidean norm, ``score``.

    By default the rows are not centred, so the score is the distance from the origin and favours
    buckets whose entropies are all high.
    """
    return _with_coordinates(df, model.coordinates(centred))


def fit_pca_by_group(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    k: int = DEFAULT_NUM_COMPONENTS,
) -> DataFrame:
    """Fit one model per group, returning ``buckets``, ``eigenvalues`` and ``components``.

    Groups with fewer than two rows are dropped. A group's rows are never shuffled to one task;
    only its covariance matrix reaches the task that decomposes it.
    """
    ndim = len(features)

    @F.pandas_udf("eigenvalues array<double>, components array<array<double>>")
    def decompose(covariances: pd.Series) -> pd.DataFrame:
        eigvals, axes = compute_principal_axes(
            np.stack(covariances).reshape(-1, ndim, ndim)
        )
        return pd.DataFrame(
            {"eigenvalues": eigvals.tolist(), "components": axes[:, :k].tolist()}
        )

    return (
        df.groupBy(*by)
        .agg(
            F.count("*").alias("buckets"),
            covariance_matrix(features).alias("covariances"),
        )
        .where(F.col("buckets") >= 2)
        .select(*by, "buckets", decompose("covariances").alias("model"))
        .select(*by, "buckets", "model.*")
    )


def project_by_group(
    df: DataFrame,
    models: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    k: int = DEFAULT_NUM_COMPONENTS,
) -> DataFrame:
    """Project rows as in :func:`project`, using each group's model. Drop groups without one."""
    vector = [F.col(name) for name in features]
    coordinates = [
        dot(vector, [F.col("components")[component][i] for i in range(len(features))])
        for component in range(k)
    ]
    joined = lookup_join(df, models.select(*by, "components"), by)
    return _with_coordinates(joined, coordinates).drop("components")


def _with_coordinates(df: DataFrame, coordinates: Sequence[Column]) -> DataFrame:
    pca_cols = {f"pca_d{i}": value for i, value in enumerate(coordinates, start=1)}
    return df.withColumns(pca_cols).withColumn(
        "score", F.sqrt(squared_norm(map(F.col, pca_cols)))
    )
