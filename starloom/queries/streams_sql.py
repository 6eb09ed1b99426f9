"""DuckDB SQL equivalents of the queries in ``streams`` after all input is processed."""

from starloom.queries.loads_sql import final_facts
from starloom.queries.merges_sql import overwritten_facts
from starloom.queries.quality_sql import STORED_SYSTEMS
from starloom.queries.shared_sql import (
    COMBINATION,
    CSV_FILES,
    GRAIN,
    LOG_GRAINS,
    LOG_ROWS,
    N_FAILURES,
    N_SUCCESSES,
    STATUS,
)

STREAM_CSV_INGEST = f"""
    WITH {CSV_FILES}
    SELECT archivo, fecha_date AS fecha, {COMBINATION}, sistema_operativo, conexion_exitosa
    FROM parsed JOIN verdicts USING (archivo) WHERE accepted"""

STREAM_ADDITIVE_LOAD = final_facts(
    LOG_ROWS,
    "'all'",
    f"SELECT {GRAIN}, ok, fail, fail AS fail_if_new FROM batches",
    add=True,
)

STREAM_UPSERT_OVERWRITE = overwritten_facts()

STREAM_NEW_PLACES = f"""
    WITH {LOG_ROWS}
    SELECT ciudad, provincia FROM well_formed WHERE provincia IS NOT NULL
    EXCEPT SELECT ciudad, provincia FROM ubicacion"""

STREAM_STATUS_VIEW = f"""
    WITH {LOG_GRAINS}
    SELECT {GRAIN}, ok + fail AS total_intentos_conexion, {STATUS} AS estado_actualizacion
    FROM grains WHERE ok > 0"""

STREAM_DAILY_OS_COUNTS = f"""
    WITH {LOG_ROWS}
    SELECT fecha_date AS fecha,
        if(id_dispositivo IS NULL, sistema_operativo, stored_os) AS sistema_operativo,
        {N_SUCCESSES} AS successes, {N_FAILURES} AS failures
    FROM attempts LEFT JOIN ({STORED_SYSTEMS}) USING (tipo_dispositivo) GROUP BY 1, 2"""

STREAM_FAILURE_ALERTS = f"""
    WITH {LOG_ROWS}
    SELECT anio, {GRAIN} FROM attempts GROUP BY anio, {GRAIN} HAVING {N_FAILURES} >= 5"""
