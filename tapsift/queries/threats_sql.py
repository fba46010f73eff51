"""DuckDB reference SQL for the scan, flood, beaconing and prefix queries."""

from tapsift.queries.sql_parts import (
    IPV4_SOURCES,
    MINUTE_BUCKET,
    VALID_PACKETS,
    entropy,
)

SCANNING_SOURCES = f"""
SELECT src_ip, {MINUTE_BUCKET} AS bucket_start, count(*) AS probes,
       count(DISTINCT dst_ip) AS hosts, count(DISTINCT dst_port) AS ports,
       {entropy("dst_ip")} AS host_entropy, {entropy("dst_port")} AS port_entropy,
       CASE WHEN port_entropy <= 2.5 THEN 'host_sweep'
            WHEN host_entropy <= 2.5 THEN 'port_scan'
            ELSE 'block_scan'
       END AS scan_type
FROM {VALID_PACKETS} WHERE tcp_flag = 'S' AND (src_ip || dst_ip || dst_port) IS NOT NULL
GROUP BY 1, 2 HAVING greatest(host_entropy, port_entropy) > 2.5
"""

BRUTE_FORCE_SOURCES = f"""
SELECT src_ip, dst_ip, dst_port, {MINUTE_BUCKET} AS bucket_start, count(*) AS attempts,
       count(DISTINCT src_port) AS connections, {entropy("src_port")} AS port_entropy
FROM {VALID_PACKETS} WHERE tcp_flag = 'S' AND (src_ip || dst_ip || src_port || dst_port) IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING port_entropy > 2
"""

FLOOD_VICTIMS = f"""
WITH complete AS (
    SELECT *, [src_ip, dst_ip, src_port, dst_port] AS ends FROM {VALID_PACKETS}
    WHERE (src_ip || dst_ip || src_port || dst_port) IS NOT NULL
), attempts AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM complete ack
        WHERE ack.tcp_flag = 'A' AND ack.ends = syn.ends
          AND ack.packet_time BETWEEN syn.packet_time AND syn.packet_time + INTERVAL 5 SECOND
    ) AS is_unfinished
    FROM complete syn WHERE tcp_flag = 'S'
)
SELECT dst_ip, dst_port, {MINUTE_BUCKET} AS bucket_start, count(*) AS attempts,
       count(*) FILTER (is_unfinished) AS unfinished,
       {entropy("src_ip", "is_unfinished")} AS source_entropy
FROM attempts GROUP BY 1, 2, 3 HAVING source_entropy > 2.5
"""

AMPLIFICATION_VICTIMS = f"""
WITH udp AS (
    SELECT *, {MINUTE_BUCKET} AS bucket_start FROM {VALID_PACKETS}
    WHERE tcp_flag IS NULL AND (src_ip || dst_ip || src_port || dst_port) IS NOT NULL
)
SELECT dst_ip, src_port, bucket_start, count(DISTINCT src_ip) AS reflectors, count(*) AS packets,
       sum(bytes)::BIGINT AS total_bytes, {entropy("src_ip")} AS reflector_entropy
FROM udp answer
WHERE NOT EXISTS (
    SELECT 1 FROM udp question
    WHERE question.src_ip = answer.dst_ip AND question.dst_ip = answer.src_ip
      AND question.dst_port = answer.src_port
      AND date_diff('minute', question.bucket_start, answer.bucket_start) IN (0, 1)
)
GROUP BY 1, 2, 3 HAVING reflector_entropy > 1.5
"""

BULK_UPLOADS = f"""
SELECT host_ip, dst_ip, {MINUTE_BUCKET} AS bucket_start, count(*) AS packets,
       count(*) FILTER (bytes >= 1000) AS large_packets, sum(bytes)::BIGINT AS total_bytes,
       {entropy("bytes // 100")} AS size_entropy
FROM {VALID_PACKETS} JOIN monitored_hosts ON host_ip = src_ip
WHERE dst_ip IS NOT NULL AND regexp_full_match(src_port, '[+]?[0-9]+')
  AND try_cast(src_port AS INT) BETWEEN 32768 AND 65535
GROUP BY 1, 2, 3 HAVING large_packets >= 10 AND 2 * large_packets > count(*)
"""

BEACONING_PAIRS = f"""
WITH gaps AS (
    SELECT src_ip, dst_ip,
           (epoch_us(packet_time) - epoch_us(lag(packet_time) OVER pair) + 500000) // 1000000 AS gap
    FROM {VALID_PACKETS} WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
    WINDOW pair AS (PARTITION BY src_ip, dst_ip ORDER BY packet_time)
), long_gaps AS (
    SELECT *, count(*) OVER (PARTITION BY src_ip, dst_ip, gap) AS alike FROM gaps WHERE gap >= 10
)
SELECT src_ip, dst_ip, count(*) AS pauses, first(gap ORDER BY alike DESC, gap) AS period_seconds,
       {entropy("gap")} AS pause_entropy
FROM long_gaps GROUP BY 1, 2 HAVING pauses >= 20 AND pause_entropy < 1
"""


def _assign_prefix_sql(length: int) -> str:
    """Build a CTE that assigns packets to heavy-hitter prefixes of the given length.

    Packets already assigned to a longer prefix keep their assignment.
    """
    return f"""
    up_to_{length} AS (
        SELECT hour_start, address, coalesce(claimed, if(
            100 * count(*) FILTER (claimed IS NULL)
                OVER (PARTITION BY hour_start, address >> {32 - length})
                >= count(*) OVER (PARTITION BY hour_start),
            {length}, NULL
        )) AS claimed
        FROM up_to_{length + 4}
    )"""


HEAVY_SOURCE_PREFIXES = f"""
WITH up_to_36 AS (
    SELECT date_trunc('hour', packet_time) AS hour_start, address, NULL::INT AS claimed
    FROM {IPV4_SOURCES}
), {",".join(map(_assign_prefix_sql, range(32, -1, -4)))}, heavy AS (
    SELECT hour_start, address >> (32 - claimed) << (32 - claimed) AS lowest,
           claimed AS prefix_length, count(*) AS own_packets
    FROM up_to_0 WHERE claimed IS NOT NULL GROUP BY ALL
)
SELECT hour_start,
       concat_ws('.', lowest >> 24, (lowest >> 16) % 256, (lowest >> 8) % 256, lowest % 256)
           AS network,
       prefix_length, own_packets, count(*) AS packets
FROM heavy JOIN up_to_36 USING (hour_start)
WHERE address >> (32 - prefix_length) = lowest >> (32 - prefix_length) GROUP BY ALL
"""
