"""SQL fragments shared by the DuckDB reference queries.

The queries assume the default settings and a view for each table. They favour clarity over
performance, using global windows and self-joins, and are intended for small datasets only.
"""

from collections.abc import Iterable, Sequence

from tapsift.queries.settings import DEFAULT_HOST

VALID_PACKETS = (
    "(SELECT * FROM packets WHERE packet_time IS NOT NULL AND bytes IS NOT NULL)"
)
IS_OUTBOUND = f"(src_ip IS NOT DISTINCT FROM '{DEFAULT_HOST}')"
INBOUND_PACKETS = f"(SELECT * FROM {VALID_PACKETS} WHERE NOT {IS_OUTBOUND})"
PACKETS_WITH_DIRECTION = f"(SELECT *, {IS_OUTBOUND} AS outbound FROM {VALID_PACKETS})"
HOST_INBOUND_PACKETS = (
    f"(SELECT * FROM {VALID_PACKETS} JOIN monitored_hosts ON host_ip = dst_ip)"
)
IS_LATE = "(loaded_at > packet_time + INTERVAL 5 MINUTE)"
SECOND_BUCKET = "date_trunc('second', packet_time)"
MINUTE_BUCKET = "date_trunc('minute', packet_time)"

HOST_PACKETS = f"""(
    SELECT *, true AS outbound FROM {VALID_PACKETS} JOIN monitored_hosts ON host_ip = src_ip
    UNION ALL
    SELECT *, false FROM {HOST_INBOUND_PACKETS} WHERE src_ip IS DISTINCT FROM dst_ip
)"""

ENDPOINT_VALUES = f"""(
    SELECT *,
           unnest(['src_ip', 'dst_ip', 'src_port', 'dst_port']) AS field_name,
           unnest([src_ip, dst_ip, src_port, dst_port]) AS field_value
    FROM {VALID_PACKETS}
)"""

IPV4_SOURCES = f"""(
    SELECT packet_time, list_reduce(octets, lambda high, low: high * 256 + low) AS address
    FROM (SELECT *, try_cast(string_split(src_ip, '.') AS BIGINT[]) AS octets FROM {INBOUND_PACKETS})
    WHERE len(octets) = 4 AND list_min(octets) >= 0 AND list_max(octets) <= 255
      AND array_to_string(octets, '.') = src_ip
)"""

MODEL_FEATURE_NAMES = ("out_size", "in_size", "in_src_ip", "in_src_port", "in_dst_port")
ALL_FEATURE_NAMES = (
    *("out_dst_port", "out_dst_ip", "out_src_port", "out_size"),
    *("in_dst_port", "in_src_ip", "in_src_port", "in_size"),
)

STORED_ENTROPY_PATTERN = "'[0-9]+[.][0-9]+(E-[0-9]+)?'"


def entropy(expr: str, where: str = "true") -> str:
    """Build SQL for the entropy of ``expr`` in nats, wrapping it in a list so nulls are counted."""
    return f"coalesce(entropy([{expr}]) FILTER (WHERE {where}), 0) * ln(2)"


def features(names: Iterable[str]) -> str:
    """Build the select list of directional entropy features. Requires an ``outbound`` column."""
    columns = []
    for name in names:
        direction, field = name.split("_", 1)
        expr = "bytes // 100" if field == "size" else field
        where = "outbound" if direction == "out" else "NOT outbound"
        columns.append(f"{entropy(expr, where)} AS {name}")
    return ", ".join(columns)


def entropy_report_columns_sql(where: str = "true") -> str:
    """Build the select list for the three entropy report metrics."""
    fields = ("src_ip", "src_port", "dst_port")
    return ", ".join(
        f"{entropy(f, where)} AS entropy_{f.replace('_', '')}" for f in fields
    )


def closed_second_profile_sql(names: Iterable[str], where: str = "true") -> str:
    """Build a per-second profile subquery that excludes the latest, still open bucket."""
    return f"""(
        SELECT {SECOND_BUCKET} AS bucket_start, count(*) AS packets,
               sum(bytes)::BIGINT AS total_bytes, {features(names)}
        FROM {PACKETS_WITH_DIRECTION} WHERE {where} GROUP BY 1
        QUALIFY bucket_start < max(bucket_start) OVER ()
    )"""


def host_minute_profile_sql(names: Iterable[str]) -> str:
    """Build a profile subquery grouped by monitored host and minute."""
    return f"""(
        SELECT host_ip, {MINUTE_BUCKET} AS bucket_start, count(*) AS packets,
               count(*) FILTER (outbound) AS out_packets,
               count(*) FILTER (NOT outbound) AS in_packets,
               sum(bytes)::BIGINT AS total_bytes, {features(names)}
        FROM {HOST_PACKETS} GROUP BY 1, 2
    )"""


def moments_sql(points: str, num_features: int) -> str:
    """Build SQL for the count ``n``, ``mean`` and covariance ``c`` of vectors ``x`` per model."""
    indices = range(1, num_features + 1)
    mean_exprs = ", ".join(f"avg(x[{i}])" for i in indices)
    covariance_rows = (
        "[" + ", ".join(f"covar_samp(x[{i}], x[{j}])" for j in indices) + "]"
        for i in indices
    )
    return f"""
        SELECT model, count(*) AS n, [{mean_exprs}] AS mean, [{", ".join(covariance_rows)}] AS c
        FROM {points} GROUP BY model HAVING n > 1"""


def eigenvectors_sql(moments_query: str, num_components: int = 2) -> str:
    """Extend a :func:`moments_sql` query with total ``variance`` and eigenpairs ``v1``, ``e1``...

    Uses power iteration with deflation: repeated squaring converges to the outer product of the
    leading eigenvector, and deflating the matrix by that eigenpair makes the next one dominant.
    """
    query = (
        f"SELECT *, list_sum([r[i] FOR r, i IN c]) AS variance FROM ({moments_query})"
    )
    for component in range(1, num_components + 1):
        query = f"""
        WITH RECURSIVE power AS (
            SELECT *, 0 AS step, c AS m FROM ({query})
            UNION ALL
            SELECT * EXCLUDE (step, m, norm), step + 1,
                   [[list_dot_product(a, b) / norm FOR b IN m] FOR a IN m]
            FROM (SELECT *, list_sum([list_dot_product(a, a) FOR a IN m]) + 1e-300 AS norm
                  FROM power WHERE step < 50)
        ), diagonal AS (
            SELECT *, [round(r[i], 12) FOR r, i IN m] AS d, list_position(d, list_max(d)) AS top
            FROM power WHERE step = 50
        ), leading_vector AS (
            SELECT * EXCLUDE (step, m, d, top),
                   [a / sqrt(m[top][top] + 1e-300) FOR a IN m[top]] AS v
            FROM diagonal
        ), leading_pair AS (
            SELECT *, list_dot_product(v, [list_dot_product(r, v) FOR r IN c]) AS e
            FROM leading_vector
        )
        SELECT * EXCLUDE (c, v, e), v AS v{component}, e AS e{component},
               [[a - e * v[i] * v[j] FOR a, j IN r] FOR r, i IN c] AS c
        FROM leading_pair"""
    return query


def projections_sql(points: str, models: str) -> str:
    """Build SQL joining points to models, adding uncentred and centred projections and residuals."""
    return f"""
        SELECT *, list_dot_product(residual, residual) AS residual_energy
        FROM (
            SELECT *, sqrt(pca_d1 ^ 2 + pca_d2 ^ 2) AS score, sqrt(t1 ^ 2 + t2 ^ 2) AS centred,
                   [a - mean[i] - t1 * v1[i] - t2 * v2[i] FOR a, i IN x] AS residual
            FROM (
                SELECT *, list_dot_product(x, v1) AS pca_d1, list_dot_product(x, v2) AS pca_d2,
                       pca_d1 - list_dot_product(mean, v1) AS t1,
                       pca_d2 - list_dot_product(mean, v2) AS t2
                FROM {points} JOIN {models} USING (model)
            )
        )"""


def pca_ctes(
    profile: str,
    by: str = "0",
    names: Sequence[str] = MODEL_FEATURE_NAMES,
    pairs: int = 2,
) -> str:
    """Build the ``points``, ``models`` and ``scored`` CTEs that fit PCA and score a profile."""
    return f"""
    points AS MATERIALIZED (SELECT *, {by} AS model, [{", ".join(names)}] AS x FROM {profile}),
    models AS MATERIALIZED ({eigenvectors_sql(moments_sql("points", len(names)), pairs)}),
    scored AS MATERIALIZED ({projections_sql("points", "models")})"""


def place(bucket_column: str = "bucket_start", score: str = "score") -> str:
    """Build a window expression that ranks each model's rows by descending anomaly score."""
    return f"row_number() OVER (PARTITION BY model ORDER BY round({score}, 9) DESC, {bucket_column} DESC)"
