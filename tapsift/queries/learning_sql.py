"""DuckDB reference SQL for the detector evaluation query."""

from tapsift.queries.sql_parts import (
    MODEL_FEATURE_NAMES,
    host_minute_profile_sql,
    pca_ctes,
)

IS_ATTACK = """EXISTS (
    SELECT 1 FROM incidents ticket
    WHERE ticket.host_ip = bucket.host_ip AND kind <> 'benign' AND ended_at >= started_at
      AND started_at < bucket_start + INTERVAL 1 MINUTE AND ended_at >= bucket_start
)"""

DETECTION_QUALITY = f"""
WITH {pca_ctes(host_minute_profile_sql(MODEL_FEATURE_NAMES))}, labelled AS (
    SELECT {IS_ATTACK} AS is_attack,
           unnest(['origin', 'centred', 'residual', 'volume']) AS detector,
           round(unnest([score, centred, sqrt(residual_energy), packets]), 9) AS amount
    FROM scored bucket
), ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM labelled WINDOW ascending AS (PARTITION BY detector ORDER BY amount)
)
SELECT detector, count(*) FILTER (is_attack) AS positives,
       count(*) FILTER (NOT is_attack) AS negatives,
       (sum(mid_rank) FILTER (is_attack) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY detector
"""
