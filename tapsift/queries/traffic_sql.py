"""DuckDB reference SQL for the traffic volume and sensor queries."""

from tapsift.queries.settings import DEFAULT_HOST
from tapsift.queries.sql_parts import (
    IS_LATE,
    MINUTE_BUCKET,
    SECOND_BUCKET,
    PACKETS_WITH_DIRECTION,
    VALID_PACKETS,
)

DIRECTION_VOLUME = f"""
SELECT {SECOND_BUCKET} AS bucket_start, count(*) AS packets, sum(bytes)::BIGINT AS total_bytes,
       count(*) FILTER (outbound) AS out_packets,
       coalesce(sum(bytes) FILTER (outbound), 0)::BIGINT AS out_bytes,
       count(*) FILTER (NOT outbound) AS in_packets,
       coalesce(sum(bytes) FILTER (NOT outbound), 0)::BIGINT AS in_bytes,
       count(*) FILTER (NOT outbound AND dst_ip IS DISTINCT FROM '{DEFAULT_HOST}')
           AS third_party_packets
FROM {PACKETS_WITH_DIRECTION} GROUP BY 1
QUALIFY bucket_start < max(bucket_start) OVER ()
"""

PACKET_SIZE_DISTRIBUTION = f"""
WITH bins AS (
    SELECT if(outbound, 'out', 'in') AS direction, (bytes::BIGINT // 100 + 1) * 100 AS size_bin,
           count(*) AS packets, sum(bytes)::BIGINT AS total_bytes
    FROM {PACKETS_WITH_DIRECTION} GROUP BY 1, 2
)
SELECT *, packets / sum(packets) OVER whole AS packet_share,
       sum(packets) OVER (whole ORDER BY size_bin) / sum(packets) OVER whole AS cumulative_share
FROM bins WINDOW whole AS (PARTITION BY direction)
"""

TOP_TALKERS = f"""
WITH sources AS (
    SELECT {MINUTE_BUCKET} AS bucket_start, src_ip, sum(bytes)::BIGINT AS total_bytes,
           count(*) AS packets, count(DISTINCT [dst_ip]) AS destinations
    FROM {VALID_PACKETS} GROUP BY 1, 2
)
SELECT bucket_start, (row_number() OVER busiest)::INT AS place, * EXCLUDE (bucket_start)
FROM sources
WINDOW busiest AS (
    PARTITION BY bucket_start ORDER BY total_bytes DESC, packets DESC, src_ip NULLS FIRST
)
QUALIFY place <= 10
"""

ROBUST_VOLUME_OUTLIERS = f"""
WITH amounts AS (
    SELECT dst_ip, unnest(['packets', 'bytes']) AS measure_name, {MINUTE_BUCKET} AS bucket_start,
           unnest([count(*), sum(bytes)::BIGINT]) AS amount
    FROM {VALID_PACKETS} WHERE dst_ip IS NOT NULL GROUP BY dst_ip, bucket_start
), centred AS (
    SELECT *, median(amount::DOUBLE) OVER series AS median_amount
    FROM amounts WINDOW series AS (PARTITION BY dst_ip, measure_name)
    QUALIFY count(*) OVER series >= 10
)
SELECT *, median(abs(amount - median_amount)) OVER (PARTITION BY dst_ip, measure_name) AS mad
FROM centred QUALIFY amount - median_amount > 10 * greatest(mad, 1)
"""

RUN_BUCKETS = f"""
WITH marked AS (
    SELECT *, {SECOND_BUCKET} AS bucket_start,
           {SECOND_BUCKET} IS DISTINCT FROM lag({SECOND_BUCKET}) OVER (PARTITION BY sensor_id ORDER BY seq)
               AS opens
    FROM {VALID_PACKETS}
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY sensor_id ORDER BY seq))::BIGINT AS bucket
    FROM marked
)
SELECT sensor_id, bucket, bucket_start, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) AS packets, sum(bytes)::BIGINT AS total_bytes
FROM numbered GROUP BY 1, 2, 3
QUALIFY bucket < max(bucket) OVER (PARTITION BY sensor_id)
"""

CAPTURE_HEALTH = f"""
WITH once AS (
    SELECT *, count(*) AS copies FROM packets GROUP BY ALL
), compared AS (
    SELECT *, max(packet_time) OVER (PARTITION BY sensor_id ORDER BY seq) AS reached,
           lag(packet_time) OVER (PARTITION BY sensor_id ORDER BY packet_time) AS neighbour
    FROM once
)
SELECT sensor_id, sum(copies)::BIGINT AS received_rows, count(*) AS packets,
       count(*) FILTER (packet_time IS NULL OR bytes IS NULL) AS unusable,
       count(*) FILTER (packet_time < reached) AS out_of_order,
       count(*) FILTER ({IS_LATE}) AS late,
       max(epoch_us(packet_time) - epoch_us(neighbour)) AS longest_silence_us
FROM compared GROUP BY sensor_id
"""
