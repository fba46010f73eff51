"""Mixing of sources to target weights, by weighted sampling without replacement.

A source's budget is first met with complete epochs. For the remainder, each document draws an
exponential key divided by its quality, and those with the lowest keys are taken until their sizes
reach it (Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir", 2006). Everything
runs as built-in functions. Only keys and sizes are sorted: they give one cut-off key per source,
by which every document is then decided where it lies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapsift.functions.names import unique_column_name
from tapsift.llm.columns import let, word_count, words
from tapsift.llm.frames import total_before
from tapsift.operators.joins import lookup_join
from tapsift.workspace import materialize

_MIN_QUALITY = 1e-100


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its ``source_size`` and ``target``, and its ``copies``.

    ``weights`` has a ``weight`` for each ``source``. The sources share ``budget_share`` times the
    size of the corpus in proportion to their weights. No target exceeds ``max_epochs`` times its
    source's size; the excess goes to the other sources by weight. What a source gives is within
    half a document of its target. ``size`` defaults to the words of ``text``, and ``quality``, the
    relative chance of being drawn, to the same for all.

    Null is a source like any other. A source without a positive weight, or without any size,
    gets no copies. A null size is 0, and documents whose quality is null or not positive are
    drawn last. A draw depends only on the seed, ``doc_id`` and ``text``, so reruns agree, and
    repeated rows tie: they are drawn or left together, as one document of their summed size.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    size = F.greatest(
        (word_count("text") if size is None else size).cast("long"), F.lit(0)
    )
    key = _weighted_sampling_key(F.lit(1.0) if quality is None else quality, seed)
    draws = materialize(
        docs.select(_null_safe_source_key(), size.alias("size"), key.alias("key"))
    )
    targets = _compute_source_targets(draws, weights, budget_share, max_epochs)

    source = unique_column_name("source", docs)
    plan = unique_column_name("plan", docs)
    plans = _add_sampling_cutoffs(draws, targets).select(
        F.col("source_key").alias(source),
        F.struct("source_size", "target", "epochs", "cutoff", "filler").alias(plan),
    )
    drawn = let(
        key, lambda own: (own <= F.col(plan)["cutoff"]) | (own == F.col(plan)["filler"])
    )
    results = {
        "size": size,
        "source_size": F.col(plan)["source_size"],
        "target": F.col(plan)["target"],
        "copies": F.col(plan)["epochs"] + F.when(drawn, 1).otherwise(0),
    }
    planned = lookup_join(
        docs.withColumn(source, _null_safe_source_key()), plans, [source], "left"
    )
    return planned.withColumns(results).drop(source, plan)


def explode_copies(planned: DataFrame) -> DataFrame:
    """The mix itself: each row as many times as its ``copies``, with its ``epoch`` from 0."""
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
    return planned.withColumn("epoch", F.explode(epochs))


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Deal out the weights of ``cycle`` in turn to the sources in sorted order, null last."""
    sources = materialize(docs.select("source").distinct())
    placed = total_before(sources, [], [F.asc_nulls_last("source")], F.lit(1), "place")
    choices = F.array(*(F.lit(float(weight)) for weight in cycle))
    return placed.select("source", choices[F.col("place") % len(cycle)].alias("weight"))


def vocabulary_richness(text: Column | str) -> Column:
    """A quality weight up to 1 that needs no model: log distinct words over log words."""

    def richness(found: Column) -> Column:
        return F.try_divide(
            F.log1p(F.size(F.array_distinct(found))), F.log1p(F.size(found))
        )

    return let(words(text), richness)


def _null_safe_source_key() -> Column:
    """The source in a form that joins even when it is null."""
    return F.struct("source").alias("source_key")


def _weighted_sampling_key(quality: Column, seed: int) -> Column:
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    rate = F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY))
    return -F.log((draw + 0.5) / 2.0**52) / rate


def _compute_source_targets(
    draws: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Each source's target, split into complete ``epochs`` and a ``remainder``."""
    weight = F.col("weight")
    size = F.col("source_size")
    positive = weights.filter((weight > 0) & ~F.isnan(weight)).groupBy(
        _null_safe_source_key()
    )
    sources = materialize(
        draws.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(positive.agg(F.sum(weight).alias("weight")), "source_key", "left")
    )
    cap = size * max_epochs
    level = _solve_water_filling_level(sources, cap, budget_share)
    target = F.least(cap.cast("double"), F.coalesce(weight * level, F.lit(0.0)))
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0)).cast("int")
    return sources.withColumns(
        {"target": target, "epochs": epochs, "remainder": target - epochs * size}
    )


def _solve_water_filling_level(
    sources: DataFrame, cap: Column, budget_share: float
) -> float:
    """The size per unit of weight at which the capped targets add up to the budget."""
    level = 0.0
    while True:
        is_full = F.col("weight") * level >= cap
        corpus, spent, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_full, cap).otherwise(0)),
            F.sum(F.when(~is_full, F.col("weight").cast("double"))),
        ).first()
        if not open_weight:
            return level
        raised = (budget_share * corpus - spent) / open_weight
        if raised <= level:
            return level
        level = raised


def _add_sampling_cutoffs(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the ``cutoff``, the last key that fits into the remainder, and the key of a ``filler``.

    The next document may be far too long for the gap that is left, so the gap goes to whichever
    later document matches it best, if any is better than none.
    """
    size = F.col("size")
    key = F.col("key")
    gap = F.col("gap")
    tied = materialize(
        draws.groupBy("source_key", "key").agg(F.sum(size).alias("size"))
    )
    summed = total_before(tied, ["source_key"], ["key"], size, "before")
    fitting = (
        lookup_join(summed, targets.select("source_key", "remainder"), ["source_key"])
        .filter(
            (F.col("before") + size <= F.col("remainder")) & (F.col("remainder") > 0)
        )
        .groupBy("source_key")
        .agg(F.max(key).alias("cutoff"), F.sum(size).alias("filled"))
    )
    left_over = F.col("remainder") - F.coalesce("filled", F.lit(0))
    cut = materialize(
        targets.join(fitting, "source_key", "left").withColumn("gap", left_over)
    )
    fillers = (
        lookup_join(tied, cut.select("source_key", "cutoff", "gap"), ["source_key"])
        .filter(
            F.coalesce(key > F.col("cutoff"), F.lit(True)) & (F.abs(size - gap) < gap)
        )
        .groupBy("source_key")
        .agg(F.min_by(key, F.struct(F.abs(size - gap), key)).alias("filler"))
    )
    return cut.join(fillers, "source_key", "left")
