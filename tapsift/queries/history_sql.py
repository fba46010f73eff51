"""DuckDB reference SQL for the report maintenance queries."""

from tapsift.queries.settings import DEFAULT_HOST
from tapsift.queries.sql_parts import (
    HOST_PACKETS,
    INBOUND_PACKETS,
    IS_LATE,
    MINUTE_BUCKET,
    SECOND_BUCKET,
    STORED_ENTROPY_PATTERN,
    VALID_PACKETS,
    entropy,
    entropy_report_columns_sql,
)

_TIME_LABEL_FORMAT = "'%Y-%m-%d %H:%M'"

REPORT_DATABASE_APPEND = f"""
SELECT bytes_time, packet_bytes, packet_number FROM traffic_history WHERE host_ip = '{DEFAULT_HOST}'
UNION ALL
SELECT strftime({MINUTE_BUCKET}, {_TIME_LABEL_FORMAT}), sum(bytes)::VARCHAR, count(*)::VARCHAR
FROM {VALID_PACKETS} GROUP BY {MINUTE_BUCKET} QUALIFY {MINUTE_BUCKET} < max({MINUTE_BUCKET}) OVER ()
"""

UPSERT_TRAFFIC_REPORT = f"""
WITH readable AS MATERIALIZED (
    SELECT *, try_strptime(bytes_time, {_TIME_LABEL_FORMAT}) AS bucket_start FROM traffic_history
    WHERE strftime(bucket_start, {_TIME_LABEL_FORMAT}) = bytes_time
      AND regexp_full_match(packet_bytes, '[0-9]{{1,18}}')
      AND regexp_full_match(packet_number, '[0-9]{{1,18}}')
), earlier AS (
    SELECT host_ip, bucket_start, packet_bytes::BIGINT AS size, packet_number::BIGINT AS n
    FROM readable
    QUALIFY row_number() OVER (
        PARTITION BY host_ip, bucket_start ORDER BY run_id DESC, n DESC, size DESC
    ) = 1
), fresh AS (
    SELECT host_ip, {MINUTE_BUCKET} AS bucket_start, sum(bytes)::BIGINT AS size, count(*) AS n
    FROM {HOST_PACKETS} GROUP BY 1, 2
)
SELECT host_ip, bucket_start, coalesce(fresh.size, earlier.size) AS packet_bytes,
       coalesce(fresh.n, earlier.n) AS packet_number,
       CASE WHEN fresh.n IS NULL THEN 'kept' WHEN earlier.n IS NULL THEN 'inserted' ELSE 'updated'
       END AS outcome
FROM earlier FULL JOIN fresh USING (host_ip, bucket_start)
"""

BACKFILL_LATE_PACKETS = f"""
SELECT {SECOND_BUCKET} AS bucket_start, count(*) FILTER ({IS_LATE}) AS late_packets, count(*) AS packets,
       {entropy_report_columns_sql()},
       if(late_packets < count(*), {entropy("src_ip", f"NOT {IS_LATE}")}, NULL) AS previous_srcip
FROM {INBOUND_PACKETS} GROUP BY 1 HAVING late_packets > 0
"""

COMPACT_ENTROPY_HISTORY = f"""
WITH readable AS MATERIALIZED (
    SELECT *, try_strptime(entropy_time, {_TIME_LABEL_FORMAT}) AS bucket_start FROM entropy_history
    WHERE strftime(bucket_start, {_TIME_LABEL_FORMAT}) = entropy_time
      AND regexp_full_match(entropy_srcip, {STORED_ENTROPY_PATTERN})
      AND regexp_full_match(entropy_srcport, {STORED_ENTROPY_PATTERN})
      AND regexp_full_match(entropy_dstport, {STORED_ENTROPY_PATTERN})
), typed AS (
    SELECT host_ip, bucket_start, run_id, entropy_srcip::DOUBLE AS entropy_srcip,
           entropy_srcport::DOUBLE AS entropy_srcport, entropy_dstport::DOUBLE AS entropy_dstport
    FROM readable
)
SELECT *, count(*) OVER same_key AS stored_rows, count(DISTINCT run_id) OVER same_key AS runs
FROM typed WINDOW same_key AS (PARTITION BY host_ip, bucket_start)
QUALIFY row_number() OVER (
    same_key ORDER BY run_id DESC, entropy_srcip DESC, entropy_srcport DESC, entropy_dstport DESC
) = 1
"""

RECONCILE_REPORT_RUNS = """
WITH traffic AS (
    SELECT run_id, host_ip, count(*) AS n, n - count(DISTINCT t) AS repeats,
           list(DISTINCT [bytes_time]) AS labels
    FROM traffic_history t GROUP BY 1, 2
), entropies AS (
    SELECT run_id, host_ip, count(*) AS n, n - count(DISTINCT e) AS repeats,
           list(DISTINCT [entropy_time]) AS labels
    FROM entropy_history e GROUP BY 1, 2
), compared AS (
    SELECT run_id, host_ip, coalesce(t.n, 0) AS traffic_rows, coalesce(e.n, 0) AS entropy_rows,
           coalesce(t.repeats, 0) + coalesce(e.repeats, 0) AS repeated_rows,
           list_unique(list_concat(t.labels, e.labels)) AS all_labels,
           (all_labels - coalesce(len(e.labels), 0))::BIGINT AS traffic_only,
           (all_labels - coalesce(len(t.labels), 0))::BIGINT AS entropy_only
    FROM traffic t FULL JOIN entropies e USING (run_id, host_ip)
)
SELECT * EXCLUDE (all_labels),
       CASE WHEN traffic_rows = 0 OR entropy_rows = 0 THEN 'incomplete'
            WHEN traffic_only + entropy_only > 0 THEN 'mismatched'
            WHEN repeated_rows > 0 THEN 'doubled'
            ELSE 'ok'
       END AS verdict
FROM compared
"""
