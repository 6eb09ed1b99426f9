"""DuckDB SQL equivalents of the queries in ``steps``."""

from starloom.queries.dimensions_sql import (
    DIM_LOCATION,
    PLACES_WITH_UNSEEN_VALUES,
    UNSEEN_PLACES,
)
from starloom.queries.reports_sql import EXPORT_FLAT_STAR, PLATFORM_TOTALS
from starloom.queries.shared_sql import (
    FACT_KEY,
    GRAIN,
    JOIN_MEMBER_IDS,
    LOG_GRAINS,
    LOG_ROWS,
    N_FAILURES,
    N_SUCCESSES,
    GRAIN_NOT_NULL,
    FACT_KEY_NOT_NULL,
    status_view,
)

_MEASURES = "total_conexiones_exitosas, intentos_acceso_fallido"

SCAN_TABLE = "SELECT * FROM consumo"

APPEND_TABLE = "SELECT * FROM ubicacion UNION ALL SELECT * FROM ubicacion_nueva"

EXPORT_CSV = f"""
    SELECT nullif(tipo_dispositivo, '') AS tipo_dispositivo, nullif(ciudad, '') AS ciudad,
        nullif(provincia, '') AS provincia, trimestre,
        nullif(nombre_plataforma, '') AS nombre_plataforma, {_MEASURES}, {FACT_KEY}
    FROM extracto"""

RELOAD_STAGED_CSV = f"""
    SELECT {FACT_KEY}, sum(total_conexiones_exitosas)::BIGINT AS total_conexiones_exitosas
    FROM extracto WHERE {FACT_KEY_NOT_NULL} GROUP BY ALL"""

PARSE_DATE = f"WITH {LOG_ROWS} SELECT seq, fecha, fecha_date AS day FROM parsed"

DATE_PARTS = f"""
    WITH {LOG_ROWS} SELECT seq, fecha_date AS fecha, dia, mes, anio, trimestre FROM well_formed"""

SPLIT_LOCATION = f"""
    WITH {LOG_ROWS}
    SELECT seq, localidad, ciudad, provincia FROM parsed
    WHERE localidad IS NULL OR localidad NOT LIKE '%, %, %'"""

CAST_VALUES = f"WITH {LOG_ROWS} SELECT seq, conexion_exitosa, conexion FROM well_formed"

PROJECT_COLUMNS = f"WITH {LOG_ROWS} SELECT seq, {GRAIN} FROM well_formed"

DROP_COLUMNS = "SELECT ciudad, provincia FROM ubicacion_nueva"

DROP_NULL_ROWS = f"{PROJECT_COLUMNS} WHERE {GRAIN_NOT_NULL}"

FILTER_SUCCESS = "SELECT * FROM intentos WHERE conexion_exitosa = 1"

FILTER_FAILURE = "SELECT * FROM intentos WHERE conexion_exitosa = 0"

FAILURE_INDICATOR = """
    SELECT seq, conexion_exitosa, if(conexion_exitosa = 0, 1, 0) AS intentos_acceso_fallido
    FROM intentos"""

GLOBAL_TOTALS = f"""
    SELECT count(*) AS n_rows, {N_SUCCESSES} AS total_conexiones_exitosas,
        {N_FAILURES} AS intentos_acceso_fallido
    FROM intentos"""

COUNT_SUCCESSES = f"""
    WITH {LOG_GRAINS} SELECT {GRAIN}, ok AS total_conexiones_exitosas FROM grains WHERE ok > 0"""

COUNT_FAILURES = f"""
    WITH {LOG_GRAINS} SELECT {GRAIN}, fail AS intentos_acceso_fallido FROM grains WHERE fail > 0"""

SUM_FAILURES = f"""
    WITH {LOG_ROWS}
    SELECT {GRAIN}, {N_FAILURES} AS intentos_acceso_fallido
    FROM well_formed WHERE {GRAIN_NOT_NULL} GROUP BY ALL"""

JOIN_MEASURES = (
    f"SELECT * FROM ({COUNT_SUCCESSES}) JOIN ({SUM_FAILURES}) USING ({GRAIN})"
)

EXCEPT_CELLS = PLACES_WITH_UNSEEN_VALUES

EXCEPT_ROWS = UNSEEN_PLACES

SURROGATE_KEYS = f"""
    SELECT id_ubicacion, ciudad, provincia FROM ({DIM_LOCATION}) WHERE stored_id IS NULL"""

FIRST_PER_KEY = """
    SELECT ciudad, provincia, min(id_ubicacion) AS id_ubicacion FROM ubicacion GROUP BY ALL"""

_ROWS_WITH_DIMENSION_KEYS = f"(SELECT id_fila, {GRAIN} FROM extracto) {JOIN_MEMBER_IDS}"

LOOKUP_KEY = (
    f"SELECT id_fila, id_plataforma, id_dispositivo FROM {_ROWS_WITH_DIMENSION_KEYS}"
)

LOOKUP_COMPOSITE_KEY = f"SELECT id_fila, id_ubicacion FROM {_ROWS_WITH_DIMENSION_KEYS}"

LOOKUP_QUARTER_KEY = f"SELECT id_fila, id_tiempo FROM {_ROWS_WITH_DIMENSION_KEYS}"

FILTER_BY_KEY = f"SELECT * FROM consumo SEMI JOIN extracto USING ({FACT_KEY})"

ADD_MEASURES = f"""
    SELECT id_consumo, {_MEASURES}, total_conexiones_exitosas + intentos_acceso_fallido AS attempts
    FROM consumo"""

JOIN_FACT_DIMENSION = f"""
    SELECT id_consumo, tipo_dispositivo, sistema_operativo, {_MEASURES}
    FROM consumo JOIN dispositivo USING (id_dispositivo)"""

JOIN_STAR = EXPORT_FLAT_STAR

CLASSIFY_STATUS = f"""
    SELECT {GRAIN}, ok::BIGINT AS total_conexiones_exitosas,
        fail::BIGINT AS intentos_acceso_fallido, estado_actualizacion
    FROM {status_view()}"""

GROUPED_SUM = f"SELECT * EXCLUDE (estado_actualizacion) FROM ({CLASSIFY_STATUS})"

SUM_OF_MEASURES = """
    SELECT trimestre,
        sum(total_conexiones_exitosas + intentos_acceso_fallido)::BIGINT AS added_first,
        (sum(total_conexiones_exitosas) + sum(intentos_acceso_fallido))::BIGINT AS summed_first
    FROM consumo JOIN tiempo USING (id_tiempo) GROUP BY ALL"""

RANK_BY_TOTAL = f"""
    SELECT *, rank() OVER (ORDER BY total_intentos_conexion DESC NULLS FIRST) AS ranking_plataforma
    FROM ({PLATFORM_TOTALS})"""

TOP_K = f"""
    SELECT *, rank() OVER (ORDER BY attempts DESC) AS ranking
    FROM ({ADD_MEASURES}) WHERE attempts IS NOT NULL ORDER BY ranking, id_consumo LIMIT 5"""

SORT_ROWS = "SELECT * FROM ubicacion ORDER BY provincia NULLS LAST, ciudad NULLS LAST, id_ubicacion"
