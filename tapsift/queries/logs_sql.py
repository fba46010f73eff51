"""DuckDB reference SQL for the log queries."""

from tapsift.queries.sql_parts import (
    ALL_FEATURE_NAMES,
    MODEL_FEATURE_NAMES,
    IS_OUTBOUND,
    features,
    pca_ctes,
    place,
)

_PARSED_LINES = """(
    SELECT file_name, line_no, f,
           CASE WHEN bare = '' THEN 'blank'
                WHEN len(f) < 7 THEN 'short'
                WHEN NOT regexp_full_match(f[7], '[+-]?[0-9]+')
                     OR try_cast(f[7] AS INT) IS NULL THEN 'bad_bytes'
           END AS reject_reason
    FROM (SELECT *, rtrim(line, chr(13)) AS bare, string_split(bare, chr(9)) AS f FROM packet_log)
)"""

_VALID_LINES = f"""(
    SELECT file_name, line_no, f[1] AS packet_time, f[2] AS src_ip, f[3] AS dst_ip,
           f[4] AS src_port, f[5] AS dst_port, f[6] AS tcp_flag, try_cast(f[7] AS INT) AS bytes
    FROM {_PARSED_LINES} WHERE reject_reason IS NULL
)"""


def _trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _closed_run_profile_sql(partition_key: str) -> str:
    """Build a subquery profiling closed runs per ``partition_key`` (file name or a constant)."""
    window_spec = f"(PARTITION BY {partition_key} ORDER BY file_name, line_no)"
    return f"""(
        WITH marked AS (
            SELECT *, {IS_OUTBOUND} AS outbound,
                   packet_time IS DISTINCT FROM lag(packet_time) OVER {window_spec} AS opens
            FROM {_VALID_LINES}
        ), numbered AS (
            SELECT *, {partition_key} AS log, (sum(opens::INT) OVER {window_spec})::BIGINT AS bucket FROM marked
        )
        SELECT log, bucket, {_trim_sql("min(packet_time)")} AS label, count(*) AS packets,
               sum(bytes)::BIGINT AS total_bytes, count(*) FILTER (outbound) AS out_packets,
               count(*) FILTER (NOT outbound) AS in_packets, {features(ALL_FEATURE_NAMES)}
        FROM numbered GROUP BY log, bucket
        QUALIFY bucket < max(bucket) OVER (PARTITION BY log)
    )"""


_WHOLE_LOG = _closed_run_profile_sql("'all'")
_EACH_FILE = _closed_run_profile_sql("file_name")

_ENTROPY_COLUMNS = """
    in_src_ip AS entropy_srcip, in_src_port AS entropy_srcport, in_dst_port AS entropy_dstport"""

_COMBINED_REPORT_COLUMNS = f"""
    bucket, label AS packet_time, total_bytes AS packet_bytes, packets AS packet_number,
    {_ENTROPY_COLUMNS}"""

DETECT_LOG_ANOMALIES = f"""
WITH {pca_ctes(_WHOLE_LOG)}
SELECT {place("bucket")}::INT AS place, bucket, label AS packet_time, pca_d1, pca_d2, score
FROM scored QUALIFY place <= 5
"""

DETECT_LOG_ANOMALIES_BY_LABEL = f"""
WITH labelled AS (
    SELECT *, {IS_OUTBOUND} AS outbound, {_trim_sql("packet_time")} AS bucket FROM {_VALID_LINES}
), closed AS (
    SELECT bucket, count(*) AS packets, {features(MODEL_FEATURE_NAMES)} FROM labelled
    WHERE bucket <> (SELECT bucket FROM labelled ORDER BY file_name DESC, line_no DESC LIMIT 1)
    GROUP BY 1
), {pca_ctes("closed")}
SELECT {place("bucket")}::INT AS place, bucket AS packet_time, pca_d1, pca_d2, score, packets
FROM scored QUALIFY place <= 5
"""

DETECT_ANOMALIES_PER_FILE = f"""
WITH {pca_ctes(_EACH_FILE, by="log")}
SELECT log AS file_name, {place("bucket")}::INT AS place, bucket, label AS packet_time, score
FROM scored
WHERE n >= 5 AND log NOT IN (SELECT file_name FROM {_PARSED_LINES} WHERE reject_reason IS NOT NULL)
QUALIFY place <= 5
"""

LOG_TRAFFIC_REPORT = f"""
SELECT bucket, label AS bytes_time, total_bytes::VARCHAR AS packet_bytes,
       packets::VARCHAR AS packet_number
FROM {_WHOLE_LOG}
"""

LOG_ENTROPY_REPORT = (
    f"SELECT bucket, label AS entropy_time, {_ENTROPY_COLUMNS} FROM {_WHOLE_LOG}"
)

LOG_ENTROPY_PROFILE = (
    f"SELECT * EXCLUDE (log) RENAME (label AS packet_time) FROM {_WHOLE_LOG}"
)

LOG_PCA_REPORT = f"""
WITH {pca_ctes(_WHOLE_LOG)}
SELECT bucket, label AS pca_time, pca_d1, pca_d2 FROM scored
"""

RAW_PACKET_ARCHIVE = f"""
SELECT file_name, line_no, t[1] AS packet_time, t[2] AS packet_srcip, t[3] AS packet_dstip,
       t[4] AS packet_srcport, t[5] AS packet_dstport, t[6] AS packet_tcpflag, t[7] AS packet_bytes
FROM (SELECT *, [{_trim_sql("field")} FOR field IN f] AS t FROM {_PARSED_LINES})
WHERE reject_reason IS NULL
"""

INGEST_PACKET_LOG = f"""
SELECT * EXCLUDE (f) FROM {_PARSED_LINES} LEFT JOIN {_VALID_LINES} USING (file_name, line_no)
"""

VALIDATE_LOG_FILES = f"""
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (reject_reason = 'blank') AS blank_lines,
       count(*) FILTER (reject_reason = 'short') AS short_lines,
       count(*) FILTER (reject_reason = 'bad_bytes') AS bad_bytes_lines,
       min(line_no) FILTER (reject_reason IS NOT NULL) AS first_bad_line,
       coalesce(min(runs), 0) AS closed_buckets,
       first_bad_line IS NULL AND closed_buckets >= 5 AS accepted
FROM {_PARSED_LINES}
LEFT JOIN (SELECT log, count(*) AS runs FROM {_EACH_FILE} GROUP BY log) ON log = file_name
GROUP BY file_name
"""

RESUME_LOG_REPORTS = (
    f"SELECT log AS file_name, {_COMBINED_REPORT_COLUMNS} FROM {_EACH_FILE}"
)

STREAM_LOG_REPORTS = f"SELECT {_COMBINED_REPORT_COLUMNS} FROM {_WHOLE_LOG}"
