"""DuckDB reference SQL for the queries in ``merges``."""

from functools import reduce

from starloom.queries.shared_sql import FACT_KEY, GRAIN, FACT_KEY_NOT_NULL, status_view
from starloom.schema import DIMENSIONS, Dimension


def overwritten_facts(staged: str = "extracto", order_by: str = "id_fila DESC") -> str:
    """Build SQL for all facts after upserting the latest staged row per key, with its `id_fila`."""
    return f"""
    WITH winners AS (
        SELECT * FROM {staged} WHERE {FACT_KEY_NOT_NULL}
        QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY {order_by}) = 1
    )
    SELECT id_consumo AS stored_id, {FACT_KEY},
        if(id_fila IS NULL, c.total_conexiones_exitosas, w.total_conexiones_exitosas)
            AS total_conexiones_exitosas,
        if(id_fila IS NULL, c.intentos_acceso_fallido, w.intentos_acceso_fallido)
            AS intentos_acceso_fallido,
        id_fila
    FROM consumo c FULL JOIN winners w USING ({FACT_KEY})"""


UPSERT_OVERWRITE = f"SELECT * EXCLUDE (id_fila) FROM ({overwritten_facts()})"

_ACCEPTED_ROWS = """(
    SELECT * FROM extracto
    QUALIFY bool_and(coalesce(
        id_tiempo IN (SELECT id_tiempo FROM tiempo)
        AND id_ubicacion IN (SELECT id_ubicacion FROM ubicacion)
        AND id_plataforma IN (SELECT id_plataforma FROM plataforma)
        AND id_dispositivo IN (SELECT id_dispositivo FROM dispositivo), false
    )) OVER (PARTITION BY lote)
)"""

PUBLISH_BATCH = f"""
    SELECT * EXCLUDE (id_fila)
    FROM ({overwritten_facts(_ACCEPTED_ROWS, "lote DESC, id_fila DESC")})"""

MERGE_CSV_EXTRACTS = f"""
    WITH sums AS (
        SELECT {FACT_KEY}, sum(total_conexiones_exitosas)::BIGINT AS ok,
            sum(coalesce(intentos_acceso_fallido, 0))::BIGINT AS fail
        FROM {_ACCEPTED_ROWS} GROUP BY ALL
    )
    SELECT id_consumo AS stored_id, {FACT_KEY},
        total_conexiones_exitosas + coalesce(ok, 0) AS total_conexiones_exitosas,
        intentos_acceso_fallido + coalesce(fail, 0) AS intentos_acceso_fallido
    FROM consumo LEFT JOIN sums USING ({FACT_KEY})
    UNION ALL SELECT NULL, {FACT_KEY}, ok, fail FROM sums ANTI JOIN consumo USING ({FACT_KEY})"""

_STAGED_SUMS = f"""(
    SELECT {FACT_KEY}, sum(total_conexiones_exitosas)::BIGINT AS ok,
        sum(intentos_acceso_fallido)::BIGINT AS fail
    FROM extracto WHERE {FACT_KEY_NOT_NULL} GROUP BY ALL
)"""

UPSERT_ADDITIVE = f"""
    SELECT id_consumo AS stored_id, {FACT_KEY},
        total_conexiones_exitosas + coalesce(ok, 0) AS total_conexiones_exitosas,
        intentos_acceso_fallido
    FROM consumo LEFT JOIN {_STAGED_SUMS} USING ({FACT_KEY})
    UNION ALL
    SELECT NULL, {FACT_KEY}, ok, 0 FROM {_STAGED_SUMS} ANTI JOIN consumo USING ({FACT_KEY})"""

UPDATE_MATCHED = f"""
    SELECT id_consumo, {FACT_KEY}, total_conexiones_exitosas,
        intentos_acceso_fallido + coalesce(fail, 0) AS intentos_acceso_fallido
    FROM consumo LEFT JOIN {_STAGED_SUMS} USING ({FACT_KEY})"""

_SAME_GRAIN = " AND ".join(
    f"o.{name} IS NOT DISTINCT FROM n.{name}" for name in GRAIN.split(", ")
)

REFRESH_STATUS_VIEW = f"""
    WITH merged AS ({UPSERT_OVERWRITE})
    SELECT n.trimestre, n.ciudad, n.provincia, n.nombre_plataforma, n.tipo_dispositivo,
        o.total_intentos_conexion AS old_total, n.total_intentos_conexion AS new_total,
        o.estado_actualizacion AS old_status, n.estado_actualizacion AS new_status
    FROM {status_view("merged")} n LEFT JOIN {status_view()} o ON {_SAME_GRAIN}
    WHERE old_total IS DISTINCT FROM new_total OR old_status IS DISTINCT FROM new_status"""

# Aggregate `moved` to one row per fact key. Rows with a null key column pass through.
_COMBINED_FACTS = f"""
    SELECT min(id_consumo) AS id_consumo, {FACT_KEY},
        sum(total_conexiones_exitosas)::BIGINT AS total_conexiones_exitosas,
        sum(intentos_acceso_fallido)::BIGINT AS intentos_acceso_fallido, count(*) AS merged_rows
    FROM moved WHERE {FACT_KEY_NOT_NULL} GROUP BY {FACT_KEY}
    UNION ALL SELECT *, 1 FROM moved WHERE NOT ({FACT_KEY_NOT_NULL})"""

MERGE_DUPLICATE_PLACES = f"""
    WITH kept AS (
        SELECT id_ubicacion, min(id_ubicacion) OVER (
            PARTITION BY regexp_replace(trim(lower(ciudad), ' '), ' +', ' ', 'g'),
                         regexp_replace(trim(lower(provincia), ' '), ' +', ' ', 'g')
        ) AS kept_id
        FROM ubicacion WHERE ciudad IS NOT NULL AND provincia IS NOT NULL
    ),
    moved AS (
        SELECT c.* REPLACE (coalesce(kept_id, c.id_ubicacion) AS id_ubicacion)
        FROM consumo c LEFT JOIN kept USING (id_ubicacion)
    )
    {_COMBINED_FACTS}"""


def _remap_to_surviving_members(facts: str, dimension: Dimension) -> str:
    """Build SQL that remaps one dimension's foreign key to canonical ids.

    Facts that reference a missing or removed member are dropped. Facts with a null key are kept.
    """
    key = dimension.primary_key
    natural_key = dimension.natural_key
    length_exprs = ", ".join(
        ["0", *(f"length({column})" for column in dimension.text_columns)]
    )
    natural_key_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in natural_key
    )
    return f"""(
        SELECT f.* REPLACE (kept_id AS {key}) FROM {facts} f LEFT JOIN (
            SELECT {key},
                if({natural_key_not_null}, min({key}) OVER (PARTITION BY {", ".join(natural_key)}), {key}) AS kept_id
            FROM {dimension.name} WHERE greatest({length_exprs}) <= 255
        ) USING ({key}) WHERE f.{key} IS NULL OR kept_id IS NOT NULL
    )"""


REPAIR_WAREHOUSE = f"""
    WITH moved AS {reduce(_remap_to_surviving_members, DIMENSIONS, "consumo")}
    {_COMBINED_FACTS}"""

DATABASE_ROUND_TRIP = "SELECT * FROM consumo"
