"""Export the raw packets associated with each anomaly."""

from pyspark.sql import DataFrame

from tapsift.analyses.triage import surrounding_packets


def export_evidence(packets: DataFrame, anomalies: DataFrame, path: str) -> DataFrame:
    """Write the packets around each anomaly as Parquet, partitioned by ``place``.

    ``path`` must not already exist. Each task writes the packets it read, so even a packet flood
    is exported in parallel.
    """
    evidence = surrounding_packets(packets, anomalies)
    evidence.write.partitionBy("place").parquet(path)
    return (
        packets.sparkSession.read.schema(evidence.schema)
        .parquet(path)
        .select(evidence.columns)
    )
