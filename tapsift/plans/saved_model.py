"""Train, save and load models so that new traffic is scored on a consistent scale."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsift.errors import DataNotFoundError
from tapsift.functions.statistics import comparable
from tapsift.operators.ordering import OrderedRows
from tapsift.operators.pca import PcaModel, fit_pca, project
from tapsift.operators.profiles import MODEL_FEATURES
from tapsift.sources.commits import CommitLog

_TRAINING_SCORES = "training_scores"


@dataclass(frozen=True)
class SavedModel:
    """A saved PCA model and the scores of its training buckets."""

    model: PcaModel
    training_scores: DataFrame

    def score(self, profile: DataFrame) -> DataFrame:
        """Project a profile and add ``training_share``, the empirical CDF of the training scores.

        New and training scores are sorted together, and a running count gives the fraction of
        training scores less than or equal to each new score.
        """
        scored = project(profile, self.model)
        score_key = comparable(F.col("score")).alias("_level")
        histogram = self.training_scores.groupBy(score_key).agg(
            F.count("*").alias("_trained")
        )
        combined = scored.select("*", score_key).unionByName(
            histogram, allowMissingColumns=True
        )
        order = ["_level", F.desc_nulls_last("_trained"), "bucket_start"]
        ranked = (
            OrderedRows.of(combined, order)
            .total_before("_no_higher", F.col("_trained"))
            .rows()
        )
        share = (F.col("_no_higher") / self.model.buckets).alias("training_share")
        return ranked.filter(F.col("_trained").isNull()).select(*scored.columns, share)


def train_and_save(
    profile: DataFrame, path: str, features: Sequence[str] = MODEL_FEATURES
) -> None:
    """Fit a model to a materialized profile and save it as the next version.

    The feature order is saved with the model. Nothing is saved if there are fewer than two buckets.
    """
    model = fit_pca(profile, features)
    commit_log = CommitLog(profile.sparkSession, path)
    with commit_log.commit(commit_log.next_number()) as transaction:
        transaction.write(_TRAINING_SCORES, profile.withColumn("score", model.score()))
        transaction.note.update(asdict(model))


def load_model(
    spark: SparkSession, path: str, version: int | None = None
) -> SavedModel:
    """Load a version of the model at ``path``, defaulting to the latest."""
    commit_log = CommitLog(spark, path)
    version = commit_log.next_number() - 1 if version is None else version
    if version not in commit_log:
        raise DataNotFoundError(f"no such model has been saved at {path}")
    model = PcaModel(**commit_log.note(version))
    return SavedModel(model, commit_log.read(_TRAINING_SCORES, [version]))
