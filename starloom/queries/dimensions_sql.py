"""DuckDB reference SQL for the queries in ``dimensions``."""

from starloom.queries.shared_sql import LOG_ROWS


def _extended_dimension_sql(table: str, natural_key: str, attribute: str = "") -> str:
    columns = f"{natural_key}, {attribute}" if attribute else natural_key
    key_not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in natural_key.split(", ")
    )
    return f"""
    WITH {LOG_ROWS},
    first_rows AS (
        SELECT seq, {columns} FROM well_formed WHERE {key_not_null}
        QUALIFY seq = min(seq) OVER (PARTITION BY {natural_key})
    )
    SELECT id_{table}, id_{table} AS stored_id, NULL::BIGINT AS first_seq, {columns} FROM {table}
    UNION ALL
    SELECT (SELECT greatest(max(id_{table}), 0) FROM {table}) + row_number() OVER (ORDER BY seq),
        NULL, seq, {columns}
    FROM first_rows ANTI JOIN {table} USING ({natural_key})"""


DIM_LOCATION = _extended_dimension_sql("ubicacion", "ciudad, provincia")

DIM_PLATFORM = _extended_dimension_sql("plataforma", "nombre_plataforma", "conexion")

DIM_DEVICE = _extended_dimension_sql(
    "dispositivo", "tipo_dispositivo", "sistema_operativo"
)

DIM_TIME = _extended_dimension_sql("tiempo", "dia, mes, anio", "trimestre")

PLACES_WITH_UNSEEN_VALUES = """
    SELECT ciudad, provincia FROM ubicacion_nueva n
    WHERE ciudad IS NOT NULL AND provincia IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM ubicacion u
        WHERE n.ciudad IN (u.ciudad, u.provincia) OR n.provincia IN (u.ciudad, u.provincia)
    )"""

UNSEEN_PLACES = """
    SELECT ciudad, provincia FROM ubicacion_nueva WHERE ciudad IS NOT NULL AND provincia IS NOT NULL
    EXCEPT SELECT ciudad, provincia FROM ubicacion"""

# The next two queries omit `id_ubicacion` because its values for new rows are unspecified.
PLACES_UPDATED_BY_CELL = f"""
    SELECT id_ubicacion AS stored_id, ciudad, provincia FROM ubicacion
    UNION ALL SELECT NULL, * FROM ({PLACES_WITH_UNSEEN_VALUES})"""

PLACES_UPDATED_BY_ROW = f"""
    SELECT id_ubicacion AS stored_id, ciudad, provincia FROM ubicacion
    UNION ALL SELECT NULL, * FROM ({UNSEEN_PLACES})"""

UPDATE_DIMENSION_BY_PK = """
    SELECT *, false AS is_new FROM ubicacion
    UNION ALL
    SELECT *, true FROM ubicacion_nueva ANTI JOIN ubicacion USING (id_ubicacion)
    WHERE id_ubicacion IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id_ubicacion) = 1"""
