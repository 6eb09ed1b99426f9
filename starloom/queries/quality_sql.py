"""DuckDB SQL equivalents of the queries in ``quality``."""

from starloom.queries.shared_sql import (
    FACT_KEY,
    GRAIN,
    LOG_GRAINS,
    LOG_ROWS,
    N_FAILURES,
    N_SUCCESSES,
    GRAIN_NOT_NULL,
)

_DIMENSIONS = ("tiempo", "ubicacion", "plataforma", "dispositivo")
_RAW_VALUES = (
    "fecha, localidad, plataforma, dispositivo, sistema_operativo, conexion_exitosa"
)

_DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {" || '|' || ".join(key.split(", "))} || '' AS key_value,
        count(*) AS n_rows, min({row_id}) AS first_id
    FROM {table} GROUP BY {key} HAVING n_rows > 1 AND key_value IS NOT NULL"""
    for table, row_id, key in (
        ("ubicacion", "id_ubicacion", "ciudad, provincia"),
        ("plataforma", "id_plataforma", "nombre_plataforma"),
        ("dispositivo", "id_dispositivo", "tipo_dispositivo"),
        ("tiempo", "id_tiempo", "dia, mes, anio"),
        ("consumo", "id_consumo", FACT_KEY),
        ("ubicacion_nueva", "id_ubicacion", "id_ubicacion"),
    )
)

CHECK_UNIQUE = f"""
    {_DUPLICATE_KEYS}
    UNION ALL
    SELECT 'ubicacion_nueva', NULL, count(*), NULL FROM ubicacion_nueva
    WHERE id_ubicacion IS NULL HAVING count(*) > 0"""

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {row_id} AS row_id, 'id_{dimension}' AS column_name,
        id_{dimension} AS missing_id
    FROM {table} ANTI JOIN {dimension} USING (id_{dimension}) WHERE id_{dimension} IS NOT NULL"""
    for table, row_id in (("consumo", "id_consumo"), ("extracto", "id_fila"))
    for dimension in _DIMENSIONS
)

CHECK_LENGTHS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {row_id} AS row_id, '{column}' AS column_name,
        length({column})::INT AS n_chars
    FROM {table} WHERE n_chars > 255"""
    for table, row_id, columns in (
        ("ubicacion", "id_ubicacion", ("ciudad", "provincia")),
        ("plataforma", "id_plataforma", ("nombre_plataforma", "conexion")),
        ("dispositivo", "id_dispositivo", ("tipo_dispositivo", "sistema_operativo")),
        ("ubicacion_nueva", "id_ubicacion", ("ciudad", "provincia")),
    )
    for column in columns
)

_MISNAMED_ROWS = " UNION ".join(
    f"""
    SELECT id_fila AS misnamed FROM extracto e JOIN {dimension} d USING (id_{dimension})
    WHERE nullif(e.{column}::VARCHAR, '') IS DISTINCT FROM nullif(d.{column}::VARCHAR, '')"""
    for dimension, column in (
        ("tiempo", "trimestre"),
        ("ubicacion", "ciudad"),
        ("ubicacion", "provincia"),
        ("plataforma", "nombre_plataforma"),
        ("dispositivo", "tipo_dispositivo"),
    )
)

CHECK_STAGED_NAMES = f"""
    SELECT lote, count(*) AS n_rows, count(misnamed) AS misnamed_rows,
        min(misnamed) AS first_misnamed_row
    FROM extracto LEFT JOIN ({_MISNAMED_ROWS}) ON id_fila = misnamed GROUP BY lote"""

UNUSED_MEMBERS = " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS table_name, id_{dimension} AS member_id
    FROM {dimension} ANTI JOIN consumo USING (id_{dimension})"""
    for dimension in _DIMENSIONS
)

RECONCILE_TOTALS = f"""
    WITH {LOG_ROWS},
    fates AS (
        SELECT conexion_exitosa,
            CASE WHEN fault IS NOT NULL THEN 'malformed'
                 WHEN NOT ({GRAIN_NOT_NULL}) THEN 'incomplete'
                 WHEN {N_SUCCESSES} OVER (PARTITION BY fault, {GRAIN}) = 0 THEN 'failure_only'
                 ELSE 'counted' END AS fate
        FROM parsed
    )
    SELECT measure, count(fate) AS source_total,
        count(*) FILTER (fate = 'counted') AS aggregated_total,
        source_total - aggregated_total AS difference,
        count(*) FILTER (fate = 'malformed') AS malformed,
        count(*) FILTER (fate = 'incomplete') AS incomplete,
        count(*) FILTER (fate = 'failure_only') AS failure_only
    FROM (VALUES ('successes', 1), ('failures', 0)) AS measures(measure, conexion_exitosa)
    LEFT JOIN fates USING (conexion_exitosa) GROUP BY measure"""

LOST_FAILURES = f"""
    WITH {LOG_GRAINS}
    SELECT nombre_plataforma, trimestre, sum(fail)::BIGINT AS failures,
        count(*) FILTER (ok = 0) AS lost_grains, sum(if(ok = 0, fail, 0))::BIGINT AS lost_failures,
        lost_failures / failures AS lost_share
    FROM grains GROUP BY nombre_plataforma, trimestre HAVING failures > 0"""

LOAD_MODE_DIFFERENCE = f"""
    WITH {LOG_ROWS},
    spans AS (
        SELECT {GRAIN}, min(entrega) AS earliest, max(entrega) AS latest
        FROM attempts WHERE conexion_exitosa = 1 GROUP BY ALL
    )
    SELECT {GRAIN}, {N_SUCCESSES} AS successes, {N_FAILURES} AS failures,
        count(*) FILTER (conexion_exitosa = 1 AND entrega = latest) AS overwrite_successes,
        count(*) FILTER (conexion_exitosa = 0 AND entrega = latest) AS overwrite_failures,
        count(*) FILTER (conexion_exitosa = 0 AND entrega >= earliest) AS additive_failures
    FROM attempts JOIN spans USING ({GRAIN}) GROUP BY ALL"""

STORED_SYSTEMS = """
    SELECT tipo_dispositivo, id_dispositivo, sistema_operativo AS stored_os FROM dispositivo
    QUALIFY id_dispositivo = min(id_dispositivo) OVER (PARTITION BY tipo_dispositivo)"""

OS_ATTRIBUTION_GAP = f"""
    WITH {LOG_ROWS}
    SELECT sistema_operativo AS reported_os, stored_os, {N_SUCCESSES} AS successes,
        {N_FAILURES} AS failures, sistema_operativo IS NOT DISTINCT FROM stored_os AS agrees
    FROM attempts JOIN ({STORED_SYSTEMS}) USING (tipo_dispositivo) GROUP BY ALL"""

PROFILE_LOG = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS n_null,
        count(v) AS n_distinct, max(length(v))::INT AS max_length,
        first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
        max(n) FILTER (v IS NOT NULL) AS top_count
    FROM (SELECT {column}::VARCHAR AS v, count(*) AS n FROM intentos GROUP BY ALL)"""
    for column in _RAW_VALUES.split(", ")
)

DELIVERY_AUDIT = f"""
    WITH {LOG_ROWS}
    SELECT entrega, count(*) AS n_rows, count(fault) AS malformed_rows,
        count(*) FILTER (entrega - fecha_date > 31) AS late_rows,
        count(*) FILTER (earliest < entrega) AS seen_before,
        min(fecha_date) AS first_day, max(fecha_date) AS last_day
    FROM (SELECT *, min(entrega) OVER (PARTITION BY {_RAW_VALUES}) AS earliest FROM parsed)
    GROUP BY entrega"""

DELIVERY_LAG = f"""
    WITH {LOG_ROWS},
    lags AS (
        SELECT date_trunc('month', fecha_date)::DATE AS month_start,
            date_diff('month', fecha_date, entrega)::INT AS months_later
        FROM attempts
    )
    SELECT month_start, months_later, count(*) AS attempts, share_delivered
    FROM (SELECT *, cume_dist() OVER (PARTITION BY month_start ORDER BY months_later)
            AS share_delivered FROM lags)
    GROUP BY ALL"""

REPLAYED_FILES = """
    WITH contents AS (
        SELECT archivo,
            coalesce(list(linea ORDER BY linea) FILTER (replace(linea, ' ', '') <> ''), []) AS lines
        FROM lineas_csv GROUP BY archivo
    )
    SELECT archivo, len(lines) AS n_lines, min(archivo) OVER (PARTITION BY lines) AS original,
        archivo <> original AS is_replay
    FROM contents"""

REPAIR_MISSING_PROVINCE = """
    SELECT seq, localidad AS ciudad, count(DISTINCT u.provincia) AS candidates,
        CASE candidates WHEN 0 THEN 'unknown' WHEN 1 THEN 'repaired' ELSE 'ambiguous' END
            AS outcome,
        CASE WHEN candidates = 1 THEN min(u.provincia) END AS provincia
    FROM intentos LEFT JOIN ubicacion u ON u.ciudad = localidad
    WHERE NOT contains(localidad, ', ') GROUP BY seq, localidad"""

PLATFORM_OS_CONFLICTS = f"""
    WITH {LOG_ROWS},
    pairs AS (
        SELECT nombre_plataforma, sistema_operativo, {N_SUCCESSES} AS ok, {N_FAILURES} AS fail
        FROM attempts WHERE sistema_operativo IS NOT NULL GROUP BY ALL
    ),
    groups AS (
        SELECT p.*, if(same_platform = same_system, 1, -1) AS power,
            0.5::DOUBLE + coalesce(sum(o.ok), 0) AS good,
            0.5::DOUBLE + coalesce(sum(o.fail), 0) AS bad
        FROM pairs p
        CROSS JOIN (VALUES (true), (false)) a(same_platform)
        CROSS JOIN (VALUES (true), (false)) b(same_system)
        LEFT JOIN pairs o ON (o.nombre_plataforma = p.nombre_plataforma) = same_platform
            AND (o.sistema_operativo = p.sistema_operativo) = same_system
        GROUP BY p.nombre_plataforma, p.sistema_operativo, p.ok, p.fail, same_platform, same_system
    )
    SELECT nombre_plataforma, sistema_operativo, ok + fail AS attempts, fail AS failures,
        product(pow(bad / good, power)) AS odds_ratio,
        odds_ratio * exp(-1.96 * sqrt(sum(1 / good + 1 / bad))) AS lower_bound,
        lower_bound > 3 AS conflict
    FROM groups GROUP BY nombre_plataforma, sistema_operativo, ok, fail"""
