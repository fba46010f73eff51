"""DuckDB reference SQL for the entropy and divergence queries."""

from tapsift.queries.sql_parts import (
    ALL_FEATURE_NAMES,
    ENDPOINT_VALUES,
    INBOUND_PACKETS,
    IPV4_SOURCES,
    MINUTE_BUCKET,
    PACKETS_WITH_DIRECTION,
    VALID_PACKETS,
    closed_second_profile_sql,
    entropy,
    host_minute_profile_sql,
    entropy_report_columns_sql,
)

FEATURE_HISTOGRAMS = f"""
WITH cells AS (
    SELECT {MINUTE_BUCKET} AS bucket_start,
           unnest(if(outbound, {list(ALL_FEATURE_NAMES[:4])}, {list(ALL_FEATURE_NAMES[4:])})) AS feature,
           unnest([dst_port, if(outbound, dst_ip, src_ip), src_port,
                   ((bytes::BIGINT // 100 + 1) * 100)::VARCHAR]) AS feature_value
    FROM {PACKETS_WITH_DIRECTION}
)
SELECT *, count(*) AS packets FROM cells GROUP BY ALL
"""

ENTROPY_PROFILE = f"SELECT * EXCLUDE (packets, total_bytes) FROM {closed_second_profile_sql(ALL_FEATURE_NAMES)}"

ENTROPY_CORRELATIONS = f"""
WITH measures AS (
    SELECT bucket_start, unnest({["packets", *ALL_FEATURE_NAMES]}) AS name,
           unnest([packets::DOUBLE, {", ".join(ALL_FEATURE_NAMES)}]) AS amount
    FROM {closed_second_profile_sql(ALL_FEATURE_NAMES)}
)
SELECT a.name AS measure_a, b.name AS measure_b,
       if(least(stddev_samp(a.amount), stddev_samp(b.amount)) >= 1e-9,
          corr(a.amount, b.amount), NULL) AS correlation
FROM measures a JOIN measures b USING (bucket_start) WHERE a.name < b.name GROUP BY 1, 2
"""

GROUPED_ENTROPY = f"""
SELECT ts::DATE AS event_date, event_type, count(*) AS event_count,
       count(DISTINCT [user_id]) AS distinct_users, {entropy("user_id")} AS entropy
FROM events WHERE ts IS NOT NULL GROUP BY 1, 2
"""

HOST_ENTROPY_PROFILES = (
    f"SELECT * EXCLUDE (packets) FROM {host_minute_profile_sql(ALL_FEATURE_NAMES)}"
)

MULTI_RESOLUTION_ENTROPY = f"""
SELECT width_seconds,
       time_bucket(to_seconds(width_seconds), packet_time, TIMESTAMP 'epoch') AS bucket_start,
       count(*) AS packets, {entropy_report_columns_sql()}
FROM (SELECT *, unnest([1, 10, 60, 600, 3600]) AS width_seconds FROM {INBOUND_PACKETS}) GROUP BY 1, 2
"""

SLIDING_WINDOW_ENTROPY = f"""
SELECT time_bucket(INTERVAL 5 SECOND, packet_time) - to_seconds(5 * slides) AS window_start,
       count(*) AS packets, {entropy_report_columns_sql()}
FROM (SELECT *, unnest(range(12)) AS slides FROM {INBOUND_PACKETS}) GROUP BY 1
"""

GENERALIZED_ENTROPIES = f"""
WITH shares AS (
    SELECT {MINUTE_BUCKET} AS bucket_start, field_name,
           count(*) / sum(count(*)) OVER field AS p,
           sum(bytes) FILTER (bytes > 0) / sum(sum(bytes) FILTER (bytes > 0)) OVER field AS b
    FROM {ENDPOINT_VALUES} GROUP BY bucket_start, field_name, field_value
    WINDOW field AS (PARTITION BY bucket_start, field_name)
)
SELECT bucket_start, field_name, count(*) AS distinct_values, sum(p * ln(1 / p)) AS shannon,
       if(distinct_values > 1, shannon / ln(distinct_values), 0) AS normalized,
       ln(1 / sum(p * p)) AS renyi_two, ln(1 / max(p)) AS min_entropy,
       coalesce(sum(b * ln(1 / b)), 0) AS byte_weighted
FROM shares GROUP BY 1, 2
"""

SOURCE_SERVICE_INFORMATION = f"""
SELECT bucket_start, joint AS joint_entropy, greatest(joint - source, 0) AS port_given_source,
       greatest(joint - port, 0) AS source_given_port,
       greatest(source + port - joint, 0) AS mutual_information
FROM (
    SELECT {MINUTE_BUCKET} AS bucket_start, {entropy("src_ip, dst_port")} AS joint,
           {entropy("src_ip")} AS source, {entropy("dst_port")} AS port
    FROM {INBOUND_PACKETS} GROUP BY 1
)
"""

SUBNET_ENTROPY = f"""
SELECT {MINUTE_BUCKET} AS bucket_start, prefix_length,
       count(DISTINCT address >> (32 - prefix_length)) AS prefixes,
       {entropy("address >> (32 - prefix_length)")} AS entropy
FROM (SELECT *, unnest([8, 16, 24, 32]) AS prefix_length FROM {IPV4_SOURCES}) GROUP BY 1, 2
"""

FLOW_ENTROPY_PROFILE = f"""
WITH marked AS (
    SELECT *, [src_ip, dst_ip, src_port, dst_port] AS ends,
           packet_time > INTERVAL 60 SECOND
               + lag(packet_time) OVER (PARTITION BY ends ORDER BY packet_time) AS resumes
    FROM {VALID_PACKETS}
), numbered AS (
    SELECT *, sum(if(resumes, 1, 0)) OVER (PARTITION BY ends ORDER BY packet_time) AS flow
    FROM marked
), flows AS (
    SELECT src_ip, dst_ip, dst_port, min({MINUTE_BUCKET}) AS bucket_start, count(*) AS length
    FROM numbered GROUP BY src_ip, dst_ip, src_port, dst_port, flow
)
SELECT bucket_start, count(*) AS flows, sum(length)::BIGINT AS packets,
       {entropy("src_ip")} AS src_ip_entropy, {entropy("dst_ip")} AS dst_ip_entropy,
       {entropy("dst_port")} AS dst_port_entropy, {entropy("length")} AS length_entropy
FROM flows GROUP BY 1
"""

BASELINE_DIVERGENCE = f"""
WITH counts AS (
    SELECT {MINUTE_BUCKET} AS bucket_start, field_name, field_value, count(*) AS n
    FROM {ENDPOINT_VALUES} GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY bucket_start, field_name) AS p,
           sum(n) OVER (PARTITION BY field_name, field_value)
               / sum(n) OVER (PARTITION BY field_name) AS q
    FROM counts
)
SELECT bucket_start, field_name, greatest(sum(term) OVER field, 0) AS divergence,
       field_value AS top_value, term AS top_term
FROM (SELECT *, p * ln(p / q) AS term FROM shares)
WINDOW field AS (PARTITION BY bucket_start, field_name)
QUALIFY row_number() OVER (field ORDER BY round(term, 9) DESC, field_value NULLS FIRST) = 1
"""

SOURCE_MIX_SHIFT = f"""
WITH shares AS (
    SELECT {MINUTE_BUCKET} AS bucket_start, src_ip,
           count(*) / sum(count(*)) OVER (PARTITION BY bucket_start) AS p,
           bucket_start = min(bucket_start) OVER (PARTITION BY src_ip) AS is_new
    FROM {INBOUND_PACKETS} GROUP BY bucket_start, src_ip
), buckets AS (
    SELECT bucket_start, count(*) AS sources, count(*) FILTER (is_new) AS new_sources,
           lag(bucket_start) OVER (ORDER BY bucket_start) AS previous_start,
           -sum(p * ln(p)) AS h, lag(h) OVER (ORDER BY bucket_start) AS previous_h
    FROM shares GROUP BY bucket_start
), mixed AS (
    SELECT b.bucket_start, sum(p) / 2 AS m
    FROM buckets b JOIN shares s ON s.bucket_start IN (b.bucket_start, b.previous_start)
    GROUP BY b.bucket_start, src_ip
)
SELECT bucket_start, sources, new_sources, previous_start,
       -sum(m * ln(m)) - min(h + previous_h) / 2 AS divergence
FROM buckets JOIN mixed USING (bucket_start) GROUP BY ALL
"""
