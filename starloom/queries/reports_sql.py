"""DuckDB SQL equivalents of the queries in ``reports``."""

from starloom.queries.shared_sql import GRAIN, star, status_view

_OUTCOME_TOTALS = """
    coalesce(sum(total_conexiones_exitosas), 0)::BIGINT AS successes,
    coalesce(sum(intentos_acceso_fallido), 0)::BIGINT AS failures"""

QUARTER_RANKING = """
    WITH totals AS (
        SELECT trimestre,
            sum(total_conexiones_exitosas + intentos_acceso_fallido)::BIGINT AS total_conexiones
        FROM consumo JOIN tiempo USING (id_tiempo) GROUP BY ALL
    )
    SELECT rank() OVER (ORDER BY total_conexiones DESC NULLS FIRST) AS puesto,
        total_conexiones, trimestre
    FROM totals ORDER BY puesto, trimestre NULLS LAST"""


def _measure_by_os(measure: str, alias: str) -> str:
    return f"""
    SELECT sistema_operativo, sum({measure})::BIGINT AS {alias}
    FROM consumo JOIN dispositivo USING (id_dispositivo) GROUP BY ALL ORDER BY 1 NULLS LAST"""


SUCCESSES_BY_OS = _measure_by_os(
    "total_conexiones_exitosas", "total_conexiones_exitosas"
)

FAILURES_BY_OS = _measure_by_os("intentos_acceso_fallido", "total_intentos_fallidos")

CONNECTION_STATUS_VIEW = f"SELECT * EXCLUDE (ok, fail) FROM {status_view()}"

PLATFORM_TOTALS = f"""
    SELECT nombre_plataforma, sum(total_intentos_conexion)::BIGINT AS total_intentos_conexion
    FROM {status_view()} GROUP BY ALL"""

TOP_PLATFORMS = f"""
    SELECT *, rank() OVER (ORDER BY total_intentos_conexion DESC NULLS FIRST) AS ranking_plataforma
    FROM ({PLATFORM_TOTALS}) ORDER BY ranking_plataforma, nombre_plataforma NULLS LAST LIMIT 5"""

EXPORT_FLAT_STAR = f"""
    SELECT id_consumo, {GRAIN}, conexion, sistema_operativo,
        total_conexiones_exitosas, intentos_acceso_fallido
    FROM {star()}"""

GEOGRAPHY_ROLLUP = f"""
    SELECT CASE grouping(provincia, ciudad) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'all' END
            AS level,
        provincia, ciudad, {_OUTCOME_TOTALS},
        failures / nullif(successes + failures, 0) AS failure_rate
    FROM consumo JOIN ubicacion USING (id_ubicacion)
    GROUP BY ROLLUP (provincia, ciudad) HAVING count(*) > 0"""

PLATFORM_OS_QUARTER_CUBE = f"""
    SELECT grouping(nombre_plataforma, sistema_operativo, trimestre)::INT AS rolled_up,
        nombre_plataforma, sistema_operativo, trimestre, {_OUTCOME_TOTALS},
        count(DISTINCT id_ubicacion) AS places
    FROM consumo JOIN plataforma USING (id_plataforma) JOIN dispositivo USING (id_dispositivo)
        JOIN tiempo USING (id_tiempo)
    GROUP BY CUBE (nombre_plataforma, sistema_operativo, trimestre) HAVING count(*) > 0"""

TOP_PLATFORMS_PER_PLACE = f"""
    WITH totals AS (
        SELECT ciudad, provincia, nombre_plataforma, {_OUTCOME_TOTALS},
            successes + failures AS attempts
        FROM consumo JOIN ubicacion USING (id_ubicacion) JOIN plataforma USING (id_plataforma)
        WHERE ciudad IS NOT NULL AND provincia IS NOT NULL AND nombre_plataforma IS NOT NULL
        GROUP BY ciudad, provincia, nombre_plataforma
    )
    SELECT ciudad, provincia, nombre_plataforma, attempts,
        rank() OVER (PARTITION BY ciudad, provincia ORDER BY attempts DESC) AS ranking
    FROM totals
    QUALIFY row_number() OVER (
        PARTITION BY ciudad, provincia ORDER BY attempts DESC, nombre_plataforma
    ) <= 5"""

OUTDATED_DEVICES = f"""
    SELECT tipo_dispositivo, count(*) AS view_rows,
        count(*) FILTER (estado_actualizacion = 'No actualizado') AS outdated_rows,
        outdated_rows / view_rows AS outdated_share,
        count(DISTINCT [ciudad, provincia]) FILTER (estado_actualizacion = 'No actualizado')
            AS outdated_places
    FROM {status_view()} GROUP BY tipo_dispositivo"""

STATUS_THRESHOLD_SWEEP = f"""
    WITH grid AS (
        SELECT (n // 10 + 1)::INT AS success_threshold, (n % 10 + 1)::INT AS failure_threshold
        FROM range(100) AS cells(n)
    )
    SELECT success_threshold, failure_threshold, count(ok) AS updated_rows,
        coalesce(sum(ok + fail), 0)::BIGINT AS updated_attempts
    FROM grid LEFT JOIN {status_view()} ON ok > success_threshold AND fail < failure_threshold
    GROUP BY ALL"""

PLATFORM_OVERLAP = """
    WITH used AS (
        SELECT nombre_plataforma AS platform, id_ubicacion,
            count(*) OVER (PARTITION BY nombre_plataforma) AS places
        FROM consumo JOIN plataforma USING (id_plataforma)
        WHERE id_ubicacion IS NOT NULL AND total_conexiones_exitosas > 0
        GROUP BY nombre_plataforma, id_ubicacion
    )
    SELECT a.platform AS platform_a, b.platform AS platform_b, count(*) AS shared_places,
        count(*) / (a.places + b.places - count(*)) AS jaccard
    FROM used a JOIN used b USING (id_ubicacion) WHERE a.platform < b.platform
    GROUP BY a.platform, b.platform, a.places, b.places"""
