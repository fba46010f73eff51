"""Tests for how random forest training data is computed, stored and partitioned."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import DenseVector
from pyspark.sql import functions as F

from tapsift.analyses import learning
from tapsift.sources.tables import SCHEMAS
from tests.support import HOST, at, make_df, packet, make_packet_df, make_hosts_df


def test_all_training_minutes_are_dense_vectors_without_dictionary_encoding(
    spark, monkeypatch
):
    captured_dfs = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(classifier, training_df):
        captured_dfs.append(training_df)
        return original_fit(classifier, training_df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    packets_df = make_packet_df(spark, [packet(60 * minute) for minute in range(12)])
    incidents_df = make_df(
        spark, [(1, HOST, at(0), at(200), "port_scan", None)], SCHEMAS["incidents"]
    )
    learning.predict_attack_minutes(
        packets_df, make_hosts_df(spark, HOST), incidents_df, at(600)
    )
    (training_df,) = captured_dfs
    assert [type(row.features) for row in training_df.collect()] == [DenseVector] * 10
    row_group = pq.read_metadata(urlparse(training_df.inputFiles()[0]).path).row_group(
        0
    )
    assert not any(
        row_group.column(n).has_dictionary_page for n in range(row_group.num_columns)
    )


def test_large_training_data_is_repartitioned_evenly_across_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    ids_df = spark.range(20_000 * num_cores, numPartitions=num_cores + 1)
    minutes_df = ids_df.select(
        F.lit(HOST).alias("host_ip"), F.col("id").alias("bucket_start")
    )
    for megabytes_per_core, expected_partitions in (
        (1, num_cores + 1),
        (30, num_cores),
        (90, 2 * num_cores),
    ):
        repartitioned_df = learning._repartition_evenly(
            minutes_df, num_cores * megabytes_per_core << 20
        )
        partition_sizes = [
            row["count"]
            for row in repartitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
        assert (len(partition_sizes), sum(partition_sizes)) == (
            expected_partitions,
            20_000 * num_cores,
        )
        assert max(partition_sizes) < 1.1 * min(partition_sizes)
