"""DuckDB reference SQL for the baseline alert queries."""

from tapsift.queries.sql_parts import (
    ENDPOINT_VALUES,
    MINUTE_BUCKET,
    STORED_ENTROPY_PATTERN,
    VALID_PACKETS,
    entropy,
)

ROLLING_ENTROPY_ALERTS = f"""
WITH series AS (
    SELECT host_ip, field_name, {MINUTE_BUCKET} AS bucket_start, {entropy("field_value")} AS entropy
    FROM {ENDPOINT_VALUES} JOIN monitored_hosts ON host_ip = dst_ip
    WHERE field_name <> 'dst_ip' GROUP BY 1, 2, 3
)
SELECT host_ip, field_name, now.bucket_start, now.entropy, avg(past.entropy) AS baseline_mean,
       (now.entropy - baseline_mean) / greatest(stddev_samp(past.entropy), 0.1) AS z_score
FROM series now JOIN series past USING (host_ip, field_name)
WHERE date_diff('minute', past.bucket_start, now.bucket_start) BETWEEN 1 AND 30
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5 AND abs(round(z_score, 9)) > 3
"""

HISTORY_BASELINE_ALERTS = f"""
WITH readable AS (
    SELECT DISTINCT host_ip, entropy_time, entropy_srcip FROM entropy_history
    WHERE regexp_full_match(entropy_srcip, {STORED_ENTROPY_PATTERN})
), baselines AS (
    SELECT host_ip, avg(entropy_srcip::DOUBLE) AS baseline_mean,
           stddev_samp(entropy_srcip::DOUBLE) AS spread
    FROM readable GROUP BY host_ip HAVING count(*) >= 20
), tonight AS (
    SELECT dst_ip AS host_ip, {MINUTE_BUCKET} AS bucket_start, {entropy("src_ip")} AS entropy
    FROM {VALID_PACKETS} GROUP BY 1, 2
)
SELECT * EXCLUDE (spread), (entropy - baseline_mean) / greatest(spread, 0.25) AS z_score
FROM tonight JOIN baselines USING (host_ip) WHERE abs(round(z_score, 9)) > 3
"""
