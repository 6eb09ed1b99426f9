"""DuckDB reference SQL for the queries in ``ingest``."""

from starloom.queries.shared_sql import (
    COMBINATION,
    CSV_FILES,
    FACT_KEY,
    GRAIN,
    JOIN_MEMBER_IDS,
    LOG_GRAINS,
    LOG_ROWS,
)

_RAW_VALUES = (
    "fecha, localidad, plataforma, dispositivo, sistema_operativo, conexion_exitosa"
)

SCAN_CSV = f"""
    WITH {CSV_FILES}
    SELECT archivo, {_RAW_VALUES} FROM records WHERE header_ok AND NOT unreadable"""

VALIDATE_CSV_FILES = f"WITH {CSV_FILES} SELECT * FROM verdicts"

NORMALIZE_ATTEMPTS = f"""
    WITH {LOG_ROWS}
    SELECT seq, dia, mes, anio, trimestre, {COMBINATION}, sistema_operativo, conexion_exitosa
    FROM well_formed"""

QUARANTINE_ATTEMPTS = f"""
    WITH {LOG_ROWS}
    SELECT seq,
        CASE WHEN fault IS NOT NULL THEN fault
             WHEN fecha IS NULL THEN 'no_date'
             WHEN provincia IS NULL THEN 'no_place'
             WHEN plataforma IS NULL THEN 'no_platform'
             WHEN dispositivo IS NULL THEN 'no_device'
             ELSE 'no_outcome' END AS reason,
        fault IS NOT NULL AS malformed, {_RAW_VALUES}
    FROM parsed ANTI JOIN attempts USING (seq)"""

GRAIN_MEASURES = f"""
    WITH {LOG_GRAINS}
    SELECT {GRAIN}, ok AS total_conexiones_exitosas, fail AS intentos_acceso_fallido FROM grains"""

RESOLVE_KEYS = (
    f"WITH {LOG_ROWS} SELECT seq, {FACT_KEY} FROM well_formed {JOIN_MEMBER_IDS}"
)

EXPORT_EXTRACT = f"""
    WITH {LOG_GRAINS}
    SELECT nullif(tipo_dispositivo, '') AS tipo_dispositivo, nullif(ciudad, '') AS ciudad,
        nullif(provincia, '') AS provincia, trimestre,
        nullif(nombre_plataforma, '') AS nombre_plataforma,
        ok AS total_conexiones_exitosas, fail AS intentos_acceso_fallido, {FACT_KEY}
    FROM grains {JOIN_MEMBER_IDS}
    WHERE ok > 0"""

DROP_RESENT_ROWS = """
    WITH stretches AS (
        SELECT *, list(to_json([fecha, localidad, plataforma, dispositivo, sistema_operativo,
                                conexion_exitosa::VARCHAR]))
            OVER (PARTITION BY entrega ORDER BY seq ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) five
        FROM intentos
    ),
    starts AS (
        SELECT * EXCLUDE (five),
            len(five) = 5 AND entrega > min(entrega) OVER (PARTITION BY five) AS sent_before
        FROM stretches
    )
    SELECT * EXCLUDE (sent_before) FROM starts
    QUALIFY NOT bool_or(sent_before) OVER (PARTITION BY entrega ORDER BY seq ROWS 4 PRECEDING)"""
