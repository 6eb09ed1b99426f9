"""Common table expressions (CTEs) and SQL fragments shared across queries."""

from starloom.functions.csv_fields import NULL_TOKENS
from starloom.operators.csv_records import HEADER_NAMES

GRAIN = "trimestre, ciudad, provincia, nombre_plataforma, tipo_dispositivo"
COMBINATION = "ciudad, provincia, nombre_plataforma, tipo_dispositivo"
FACT_KEY = "id_tiempo, id_ubicacion, id_plataforma, id_dispositivo"

GRAIN_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in GRAIN.split(", "))
FACT_KEY_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in FACT_KEY.split(", "))

N_SUCCESSES = "count(*) FILTER (conexion_exitosa = 1)"
N_FAILURES = "count(*) FILTER (conexion_exitosa = 0)"
STATUS = "CASE WHEN ok > 5 AND fail < 5 THEN 'Actualizado' ELSE 'No actualizado' END"

# Looks up each dimension's surrogate key from the grain columns, using the lowest matching ID.
JOIN_MEMBER_IDS = """
    LEFT JOIN (SELECT trimestre, min(id_tiempo) AS id_tiempo FROM tiempo GROUP BY ALL)
        USING (trimestre)
    LEFT JOIN (SELECT ciudad, provincia, min(id_ubicacion) AS id_ubicacion
               FROM ubicacion GROUP BY ALL) USING (ciudad, provincia)
    LEFT JOIN (SELECT nombre_plataforma, min(id_plataforma) AS id_plataforma
               FROM plataforma GROUP BY ALL) USING (nombre_plataforma)
    LEFT JOIN (SELECT tipo_dispositivo, min(id_dispositivo) AS id_dispositivo
               FROM dispositivo GROUP BY ALL) USING (tipo_dispositivo)"""


def _parsed(source: str) -> str:
    """Build the `parsed` CTE: typed rows from `source`, with a `fault` code if malformed."""
    return f"""
    split AS (
        SELECT *,
            CASE WHEN regexp_full_match(fecha, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?')
                 AND fecha NOT LIKE '0000%' THEN try_cast(fecha AS DATE) END AS fecha_date,
            string_split(localidad, ', ') AS parts
        FROM {source}
    ),
    parsed AS (
        SELECT * EXCLUDE (parts),
            day(fecha_date)::INT AS dia, month(fecha_date)::INT AS mes,
            year(fecha_date)::INT AS anio, quarter(fecha_date)::INT AS trimestre,
            parts[1] AS ciudad, parts[2] AS provincia,
            plataforma AS nombre_plataforma, dispositivo AS tipo_dispositivo,
            conexion_exitosa::VARCHAR AS conexion,
            CASE WHEN fecha IS NOT NULL AND fecha_date IS NULL THEN 'bad_date'
                 WHEN len(parts) > 2 THEN 'bad_place'
                 WHEN greatest(length(parts[1]), length(parts[2]), length(plataforma),
                               length(dispositivo), length(sistema_operativo)) > 255
                 THEN 'too_long' END AS fault
        FROM split
    )"""


# Defines `parsed` (all log rows), `well_formed`, and `attempts` (non-null grain and a 0/1 flag).
LOG_ROWS = f"""
    {_parsed("intentos")},
    well_formed AS (SELECT * FROM parsed WHERE fault IS NULL),
    attempts AS (SELECT * FROM well_formed WHERE {GRAIN_NOT_NULL} AND conexion_exitosa IN (0, 1))"""

# Adds `grains`: the log's success (`ok`) and failure (`fail`) counts per grain.
LOG_GRAINS = f"""
    {LOG_ROWS},
    grains AS (
        SELECT {GRAIN}, {N_SUCCESSES} AS ok, {N_FAILURES} AS fail
        FROM attempts GROUP BY ALL
    )"""

_CSV_FIELD = r"""("([^"]|"")*"|[^",][^,]*|)"""


def _csv_value(header_name: str) -> str:
    field = f"l.fields[list_position(h.fields, '{header_name}')]"
    return f"CASE WHEN {field} NOT IN {NULL_TOKENS} THEN {field} END"


# Defines `headers`, `parsed` (one row per record) and `verdicts` (one validation result per file).
CSV_FILES = f"""
    filled AS (
        SELECT archivo, id_linea,
            id_linea = min(id_linea) OVER (PARTITION BY archivo) AS is_header,
            CASE WHEN is_header AND linea[1] = chr(65279) THEN linea[2:] ELSE linea END AS text
        FROM lineas_csv WHERE replace(linea, ' ', '') <> ''
    ),
    csv_lines AS (
        SELECT archivo, id_linea, is_header,
            NOT regexp_full_match(text, '{_CSV_FIELD}(,{_CSV_FIELD})*')
                OR contains(text, chr(10)) OR contains(text, chr(13)) AS broken,
            [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
             FOR field IN regexp_extract_all(',' || text, ',{_CSV_FIELD}', 1)] AS fields
        FROM filled
    ),
    headers AS (
        SELECT archivo, fields,
            NOT broken AND list_has_all(fields, {list(HEADER_NAMES.values())}) AS header_ok
        FROM csv_lines WHERE is_header
    ),
    records AS (
        SELECT archivo, l.id_linea AS seq, h.header_ok,
            {_csv_value("Fecha")} AS fecha,
            {_csv_value("Localidad")} AS localidad,
            {_csv_value("Plataforma")} AS plataforma,
            {_csv_value("Dispositivo")} AS dispositivo,
            {_csv_value("Sistema Operativo")} AS sistema_operativo,
            {_csv_value("Conexion Exitosa")} AS flag,
            CASE WHEN lower(flag) = 'true' THEN 1
                 WHEN lower(flag) = 'false' THEN 0
                 WHEN regexp_full_match(flag, '-?[0-9]{{1,9}}([.]0)?') THEN try_cast(flag AS INT)
            END AS conexion_exitosa,
            l.broken OR len(l.fields) > len(h.fields)
                OR (flag IS NOT NULL AND conexion_exitosa IS NULL) AS unreadable
        FROM csv_lines l JOIN headers h USING (archivo) WHERE NOT l.is_header
    ),
    {_parsed("records")},
    judged AS (
        SELECT archivo, count(*) AS records,
            count(*) FILTER (unreadable OR fault IS NOT NULL) AS bad,
            min(seq) FILTER (unreadable OR fault IS NOT NULL) AS first_bad
        FROM parsed GROUP BY archivo
    ),
    verdicts AS (
        SELECT archivo, coalesce(j.records, 0) AS records,
            coalesce(h.header_ok, false) AS header_ok,
            CASE WHEN h.header_ok THEN coalesce(bad, 0) END AS bad_records,
            CASE WHEN h.header_ok THEN first_bad END AS first_bad_line,
            coalesce(bad_records = 0, false) AS accepted
        FROM (SELECT DISTINCT archivo FROM lineas_csv)
        LEFT JOIN headers h USING (archivo) LEFT JOIN judged j USING (archivo)
    )"""


def star(fact_table: str = "consumo") -> str:
    """Build the SQL that joins `fact_table` to all four dimensions."""
    return f"""{fact_table}
        JOIN tiempo USING (id_tiempo) JOIN ubicacion USING (id_ubicacion)
        JOIN plataforma USING (id_plataforma) JOIN dispositivo USING (id_dispositivo)"""


def status_view(fact_table: str = "consumo") -> str:
    """Build the status view subquery for `fact_table`, with measure sums as `ok` and `fail`."""
    return f"""(
        SELECT {GRAIN},
            sum(total_conexiones_exitosas) AS ok, sum(intentos_acceso_fallido) AS fail,
            (ok + fail)::BIGINT AS total_intentos_conexion, {STATUS} AS estado_actualizacion
        FROM {star(fact_table)} GROUP BY {GRAIN}
    )"""
