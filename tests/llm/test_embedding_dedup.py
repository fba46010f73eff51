"""Tests for list decoding and embedding similarity clustering against brute force."""

import math
from functools import reduce

import numpy as np
from pyspark.sql import functions as F

from tapsift.llm import embedding_dedup
from tapsift.llm.cap_filters import SphericalCapFilters, l2_normalize
from tapsift.llm.embedding_dedup import cluster_similar_embeddings
from tests.brute_force import reference_connected_components
from tests.support import assert_rows_equal, make_df


def make_embeddings_df(spark, rows):
    df = make_df(spark, rows, "vec_id long, embedding array<double>, label int")
    return df.withColumns(
        dict.fromkeys(("node", "scope", "vector", "kept"), F.lit("mine"))
    )


def rotate_to_cosine(rng, unit_vectors, cosine):
    tangents = rng.normal(size=unit_vectors.shape)
    tangents = l2_normalize(
        tangents - (tangents * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * tangents


def test_list_decoding_returns_exactly_the_matching_filters():
    filters = SphericalCapFilters.design(
        dimension=20, vectors=100, cosine=0.93, recall=0.9
    )
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(30, 20)))
    expected = set()
    for row, vector in enumerate(vectors):
        products = np.array(
            [reduce(np.add.outer, vector @ code) for code in filters.codes]
        )
        expected |= {
            (row, filter_id)
            for filter_id in np.flatnonzero(products >= filters.threshold)
        }
    assert expected and set(zip(*filters.decode(vectors))) == expected


def test_dense_clusters_and_chains_match_brute_force(
    spark, large_scale_plans, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE", 32)
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(150, 24)))
    cluster = rotate_to_cosine(
        rng, base_vectors[[0] * 200], rng.uniform(0.94, 1, (200, 1))
    )
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.95))
    vectors = np.concatenate(
        [base_vectors, cluster, cluster[:30], cluster[:30], *chain]
    )
    scopes = (rng.random(len(vectors)) < 0.1).astype(int)
    ids = rng.permutation(len(vectors))
    adjacency = (vectors @ vectors.T >= 0.93) & (scopes[:, None] == scopes)
    component_ids = reference_connected_components(ids[np.argwhere(adjacency)].tolist())

    rows = zip(ids.tolist(), (vectors * 4).tolist(), scopes.tolist())
    degrees = zip(ids.tolist(), (adjacency.sum(axis=1) - 1).tolist())
    expected = [
        (n, degree, component_ids[n], component_ids[n] == n) for n, degree in degrees
    ]
    assert_rows_equal(
        cluster_similar_embeddings(make_embeddings_df(spark, rows), recall=1 - 1e-7),
        expected,
    )


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.normal(size=(800, 64)))
    rotated = rotate_to_cosine(
        rng, originals, np.repeat([[0.93 + 1e-9], [0.93 - 1e-9]], 400, axis=0)
    )
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(np.concatenate([originals, rotated]).tolist())
    ]
    dropped = (
        cluster_similar_embeddings(make_embeddings_df(spark, rows))
        .filter("NOT kept")
        .collect()
    )
    assert all(row.component_id == row.vec_id - 800 < 400 for row in dropped)
    assert len(dropped) >= 0.98 * 400


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [3.0, 4.0], None), (21, [3.0, 4.0], None), (22, [3.0, 4.0, 0.0], 1)]
    rows += [(None, [3.0, 4.0], 1)]
    similar_rows = [
        (30, [3e300, 4e300], 1),
        (31, [3e-300, 4e-300], 1),
        *[(32, [3.0, 4.0], 1)] * 2,
    ]
    expected = [(n, 0, n, True) for n, _, _ in rows] + [
        (n, 3, 30, n == 30) for n, _, _ in similar_rows
    ]
    assert_rows_equal(
        cluster_similar_embeddings(make_embeddings_df(spark, rows + similar_rows)),
        expected,
    )


def test_duplicate_vectors_span_multiple_partitions(spark, large_scale_plans):
    signed_zero = F.when(F.col("id") % 2 == 0, 0.0).otherwise(-0.0)
    columns = {
        "vec_id": F.col("id"),
        "embedding": F.array(F.lit(1.0), signed_zero),
        "label": F.lit(0),
    }
    clustered_df = cluster_similar_embeddings(
        spark.range(600, numPartitions=10).withColumns(columns)
    )
    rows = clustered_df.withColumn("task", F.spark_partition_id()).collect()
    assert_rows_equal(
        [row[:-1] for row in rows], [(n, 599, 0, n == 0) for n in range(600)]
    )
    assert len({row.task for row in rows}) > 1


def test_empty_input(spark):
    assert cluster_similar_embeddings(make_embeddings_df(spark, [])).collect() == []
