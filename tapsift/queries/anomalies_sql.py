"""DuckDB reference SQL for the PCA anomaly queries."""

from tapsift.queries.settings import DEFAULT_MODEL_CUTOFF
from tapsift.queries.sql_parts import (
    ENDPOINT_VALUES,
    MODEL_FEATURE_NAMES,
    MINUTE_BUCKET,
    SECOND_BUCKET,
    VALID_PACKETS,
    closed_second_profile_sql,
    eigenvectors_sql,
    entropy,
    host_minute_profile_sql,
    moments_sql,
    pca_ctes,
    place,
    projections_sql,
)

_SECOND_PCA_CTES = pca_ctes(closed_second_profile_sql(MODEL_FEATURE_NAMES))

_POINTS_CTE = f"""
points AS MATERIALIZED (
    SELECT *, 0 AS model, [{", ".join(MODEL_FEATURE_NAMES)}] AS x FROM {closed_second_profile_sql(MODEL_FEATURE_NAMES)}
)"""

DETECT_TABLE_ANOMALIES = f"""
WITH {_SECOND_PCA_CTES}
SELECT {place()}::INT AS place, bucket_start, pca_d1, pca_d2, score, packets, total_bytes
FROM scored QUALIFY place <= 5
"""

HOST_TOP_ANOMALIES = f"""
WITH closed AS (
    SELECT * FROM {host_minute_profile_sql(MODEL_FEATURE_NAMES)}
    QUALIFY bucket_start < max(bucket_start) OVER (PARTITION BY host_ip)
), {pca_ctes("closed", by="host_ip", pairs=3)}
SELECT host_ip, {place()}::INT AS place, bucket_start, score
FROM scored WHERE n >= 5 AND e2 - e3 >= 1e-6 QUALIFY place <= 5
"""

EVENT_LOG_ANOMALIES = f"""
WITH closed AS (
    SELECT date_trunc('hour', ts) AS bucket_start, count(*) AS event_count,
           {entropy("user_id")} AS users, {entropy("event_type")} AS kinds,
           {entropy("props")} AS details,
           {entropy("if(isfinite(value), trunc(value / 10) + 0.0, NULL)")} AS bins
    FROM events WHERE ts IS NOT NULL GROUP BY 1
    QUALIFY bucket_start < max(bucket_start) OVER ()
), {pca_ctes("closed", names=("users", "kinds", "details", "bins"))}
SELECT {place()}::INT AS place, bucket_start, event_count, score FROM scored QUALIFY place <= 5
"""

PCA_MODEL = f"""
WITH {_SECOND_PCA_CTES}, components AS (
    SELECT unnest([1, 2]) AS component, unnest([v1, v2]) AS v, unnest([e1, e2]) AS e, mean, variance
    FROM models
)
SELECT component, unnest({list(MODEL_FEATURE_NAMES)}) AS feature, unnest(v) AS loading, e AS eigenvalue,
       CASE WHEN variance >= 1e-12 THEN e / variance END AS explained_share,
       unnest(mean) AS feature_mean
FROM components
"""

PCA_PROJECTION = (
    f"WITH {_SECOND_PCA_CTES} SELECT bucket_start, pca_d1, pca_d2, score FROM scored"
)

ANOMALY_RANKING = f"""
WITH {_SECOND_PCA_CTES}
SELECT bucket_start, {place()} AS place, score, {", ".join(MODEL_FEATURE_NAMES)} FROM scored ORDER BY place
"""

SCORE_WITH_SAVED_MODEL = f"""
WITH {_POINTS_CTE},
training AS (SELECT * FROM points WHERE bucket_start < '{DEFAULT_MODEL_CUTOFF}'),
models AS MATERIALIZED ({eigenvectors_sql(moments_sql("training", len(MODEL_FEATURE_NAMES)))})
SELECT bucket_start, pca_d1, pca_d2, score,
       count(*) FILTER (bucket_start < '{DEFAULT_MODEL_CUTOFF}') OVER (ORDER BY round(score, 9)) / n
           AS training_share
FROM ({projections_sql("points", "models")}) QUALIFY bucket_start >= '{DEFAULT_MODEL_CUTOFF}'
"""

CENTRED_ANOMALY_SCORES = f"""
WITH {_SECOND_PCA_CTES}
SELECT bucket_start, centred AS score,
       if(e2 >= 1e-12, t1 ^ 2 / e1 + t2 ^ 2 / e2, NULL) AS t_squared,
       {place(score="centred")} AS place
FROM scored
"""

RESIDUAL_ANOMALY_ALERTS = f"""
WITH {_SECOND_PCA_CTES}, limits AS (
    SELECT model, residual_energy AS threshold FROM scored
    QUALIFY row_number() OVER (ORDER BY residual_energy) = ceil(0.995 * n)
), sized AS (
    SELECT *, [round(abs(r), 9) FOR r IN residual] AS sizes FROM scored
)
SELECT bucket_start, residual_energy, threshold,
       {list(MODEL_FEATURE_NAMES)}[list_position(sizes, list_max(sizes))] AS top_feature
FROM sized JOIN limits USING (model) WHERE round(residual_energy, 9) > round(threshold, 9)
"""


def _refit_ctes(number: int) -> str:
    inliers_sql = f"(SELECT * FROM fit_{number - 1} WHERE kept)"
    return f"""
    model_{number} AS MATERIALIZED ({eigenvectors_sql(moments_sql(inliers_sql, len(MODEL_FEATURE_NAMES)))}),
    fit_{number} AS MATERIALIZED (
        SELECT model, x, bucket_start, residual_energy,
               row_number() OVER (ORDER BY round(residual_energy, 9), bucket_start)
                   <= ceil(0.95 * count(*) OVER ()) AS kept
        FROM ({projections_sql("points", f"model_{number}")})
    )"""


TRIMMED_PCA_REFIT = f"""
WITH {_POINTS_CTE}, fit_0 AS (SELECT *, true AS kept FROM points),
{",".join(map(_refit_ctes, range(1, 11)))}
SELECT bucket_start, residual_energy, kept FROM fit_10
"""

MODEL_DRIFT = f"""
WITH {pca_ctes(closed_second_profile_sql(MODEL_FEATURE_NAMES), by="date_trunc('hour', bucket_start)")}, paired AS (
    SELECT *, lag(v1) OVER (ORDER BY model) AS u1, lag(v2) OVER (ORDER BY model) AS u2
    FROM models WHERE n >= 5
)
SELECT model AS hour_start, n AS buckets,
       CASE WHEN variance >= 1e-12 THEN (e1 + e2) / variance END AS explained_share,
       (list_dot_product(v1, u1) ^ 2 + list_dot_product(v1, u2) ^ 2
        + list_dot_product(v2, u1) ^ 2 + list_dot_product(v2, u2) ^ 2) / 2 AS overlap
FROM paired
"""

ANOMALY_EPISODES = f"""
WITH {_SECOND_PCA_CTES}, flagged AS (
    SELECT * FROM scored QUALIFY {place()} <= ceil(0.01 * n)
), marked AS (
    SELECT *, bucket_start > lag(bucket_start) OVER (ORDER BY bucket_start) + INTERVAL 30 SECOND
               AS opens
    FROM flagged
)
SELECT min(bucket_start) AS first_bucket, max(bucket_start) AS last_bucket,
       count(*) AS flagged_buckets, sum(packets)::BIGINT AS packets, max(score) AS peak_score
FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY bucket_start) AS episode FROM marked)
GROUP BY episode
"""

ANOMALY_TOP_CONTRIBUTORS = f"""
WITH top AS ({DETECT_TABLE_ANOMALIES}), counts AS (
    SELECT bucket_start, field_name, field_value, count(*) AS n, n / min(top.packets) AS share
    FROM {ENDPOINT_VALUES} JOIN top ON bucket_start = {SECOND_BUCKET} GROUP BY 1, 2, 3
)
SELECT bucket_start, field_name, (row_number() OVER busiest)::INT AS place, field_value,
       n AS packets, share AS packet_share
FROM counts
WINDOW busiest AS (PARTITION BY bucket_start, field_name ORDER BY n DESC, field_value NULLS FIRST)
QUALIFY place <= 3
"""

ANOMALY_PACKET_EXTRACT = f"""
WITH top AS ({DETECT_TABLE_ANOMALIES})
SELECT place, bucket_start, seq, packet_time, src_ip, dst_ip, src_port, dst_port, tcp_flag, bytes
FROM {VALID_PACKETS} JOIN top ON abs(epoch({SECOND_BUCKET}) - epoch(bucket_start)) <= 2
"""

NETWORK_WIDE_ANOMALIES = f"""
WITH observed AS (
    SELECT {MINUTE_BUCKET} AS bucket_start, site, field_name, {entropy("field_value")} AS h
    FROM {ENDPOINT_VALUES} JOIN monitored_hosts ON host_ip = dst_ip
    WHERE site IS NOT NULL GROUP BY 1, 2, 3
), measures AS (
    SELECT site, field_name, row_number() OVER (ORDER BY site, field_name) AS measure,
           (SELECT list(DISTINCT bucket_start) FROM observed) AS axis
    FROM observed GROUP BY site, field_name
), cells AS MATERIALIZED (
    SELECT bucket_start, site, measure, coalesce(h, 0) AS h
    FROM (SELECT * EXCLUDE (axis), unnest(axis) AS bucket_start FROM measures)
    LEFT JOIN observed USING (bucket_start, site, field_name)
), covariance_rows AS (
    SELECT i, min(mean) AS mean, list(c ORDER BY j) AS c
    FROM (
        SELECT a.measure AS i, b.measure AS j, avg(a.h) AS mean, covar_samp(a.h, b.h) AS c
        FROM cells a JOIN cells b USING (bucket_start) GROUP BY 1, 2 HAVING count(*) > 1
    ) GROUP BY i
), covariance AS (
    SELECT 0 AS model, list(mean ORDER BY i) AS mean, list(c ORDER BY i) AS c
    FROM covariance_rows HAVING count(*) > 0
), models AS MATERIALIZED ({eigenvectors_sql("SELECT * FROM covariance")}),
points AS (SELECT 0 AS model, bucket_start, list(h ORDER BY measure) AS x FROM cells GROUP BY ALL),
scored AS MATERIALIZED ({projections_sql("points", "models")})
SELECT bucket_start, residual_energy, site AS top_site, sum(residual[measure] ^ 2) AS site_energy
FROM scored JOIN cells USING (bucket_start) GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY bucket_start ORDER BY round(site_energy, 9) DESC, site) = 1
"""
