"""DuckDB reference SQL for the output of the streaming queries after all input is processed."""

from tapsift.queries.settings import DEFAULT_MODEL_CUTOFF
from tapsift.queries.sql_parts import (
    ALL_FEATURE_NAMES,
    MODEL_FEATURE_NAMES,
    IS_LATE,
    MINUTE_BUCKET,
    HOST_INBOUND_PACKETS,
    SECOND_BUCKET,
    PACKETS_WITH_DIRECTION,
    VALID_PACKETS,
    closed_second_profile_sql,
    eigenvectors_sql,
    entropy,
    features,
    moments_sql,
    pca_ctes,
    place,
    projections_sql,
)

STREAM_PACKET_ARCHIVE = f"""
SELECT sensor_id, date_trunc('hour', packet_time) AS hour_start, count(*) AS packets,
       sum(bytes)::BIGINT AS total_bytes, min(seq) AS first_seq, max(seq) AS last_seq
FROM (SELECT DISTINCT * FROM {VALID_PACKETS}) GROUP BY 1, 2
"""

STREAM_TRAFFIC_VOLUME = f"""
SELECT {SECOND_BUCKET} AS bucket_start, count(*) AS packets, sum(bytes)::BIGINT AS total_bytes,
       max(loaded_at) AS last_loaded_at
FROM {VALID_PACKETS} GROUP BY 1
"""

STREAM_ENTROPY_PROFILE = f"""
SELECT * EXCLUDE (packets, total_bytes) FROM {closed_second_profile_sql(ALL_FEATURE_NAMES, where=f"NOT {IS_LATE}")}
"""

STREAM_ANOMALY_SCORES = f"""
WITH points AS MATERIALIZED (
    SELECT *, 0 AS model, [{", ".join(MODEL_FEATURE_NAMES)}] AS x,
           bucket_start < '{DEFAULT_MODEL_CUTOFF}' AS trains
    FROM (SELECT sensor_id, {MINUTE_BUCKET} AS bucket_start, {features(MODEL_FEATURE_NAMES)} FROM {PACKETS_WITH_DIRECTION} GROUP BY 1, 2)
), training AS (SELECT * FROM points WHERE trains),
models AS MATERIALIZED ({eigenvectors_sql(moments_sql("training", len(MODEL_FEATURE_NAMES)))})
SELECT sensor_id, bucket_start, score,
       round(score, 9) > round(max(score) FILTER (trains) OVER (PARTITION BY sensor_id), 9) AS alert
FROM ({projections_sql("points", "models")}) QUALIFY NOT trains
"""

STREAM_HOST_ALERTS = f"""
WITH series AS (
    SELECT host_ip, {MINUTE_BUCKET} AS bucket_start, {entropy("src_ip")} AS entropy
    FROM {HOST_INBOUND_PACKETS} WHERE NOT {IS_LATE} GROUP BY 1, 2
), remembered AS (
    SELECT *, list(entropy) OVER (
        PARTITION BY host_ip ORDER BY bucket_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM series
)
SELECT * EXCLUDE (earlier), list_reduce(earlier, lambda level, h: 0.8 * level + 0.2 * h) AS expected
FROM remembered WHERE abs(entropy - expected) > 1.5
"""

STREAM_TOP_REFRESH = f"""
WITH refits AS (
    SELECT DISTINCT date_trunc('hour', loaded_at) + INTERVAL 1 HOUR AS as_of FROM {VALID_PACKETS}
), closed AS (
    SELECT as_of, {SECOND_BUCKET} AS bucket_start, {features(MODEL_FEATURE_NAMES)}
    FROM {PACKETS_WITH_DIRECTION} JOIN refits ON loaded_at < as_of GROUP BY 1, 2
    QUALIFY bucket_start < max(bucket_start) OVER (PARTITION BY as_of)
), {pca_ctes("closed", by="as_of")}
SELECT as_of, {place()}::INT AS place, bucket_start, score
FROM scored WHERE n >= 5 QUALIFY place <= 5
"""
