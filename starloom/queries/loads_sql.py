"""DuckDB reference SQL for the queries in ``loads``."""

from starloom.queries.shared_sql import (
    COMBINATION,
    CSV_FILES,
    FACT_KEY,
    GRAIN,
    JOIN_MEMBER_IDS,
    LOG_GRAINS,
    LOG_ROWS,
    N_FAILURES,
    N_SUCCESSES,
    GRAIN_NOT_NULL,
)

_ACCEPTED_ATTEMPTS = f"""
    {CSV_FILES},
    attempts AS (
        SELECT * FROM parsed SEMI JOIN (SELECT * FROM verdicts WHERE accepted) USING (archivo)
        WHERE {GRAIN_NOT_NULL} AND conexion_exitosa IN (0, 1)
    )"""

# Both queries reduce `batches` to one row per grain. `fail_if_new` is the failure count on insert.
_LAST_BATCH_WITH_SUCCESS = f"""
    SELECT {GRAIN}, ok, fail, fail AS fail_if_new FROM batches WHERE ok > 0
    QUALIFY batch = max(batch) OVER (PARTITION BY {GRAIN})"""
_ALL_BATCHES_FROM_FIRST_SUCCESS = f"""
    SELECT {GRAIN}, sum(ok) AS ok, sum(fail) AS fail,
        sum(fail) FILTER (batch >= first_success) AS fail_if_new
    FROM (SELECT *, min(batch) FILTER (ok > 0) OVER (PARTITION BY {GRAIN}) AS first_success
          FROM batches)
    GROUP BY ALL"""


def final_facts(attempts_cte: str, batch_expr: str, changes_sql: str, add: bool) -> str:
    """Build SQL for the denormalized facts after `changes_sql` adds to or overwrites measures."""
    successes_expr = "total_conexiones_exitosas + c.ok" if add else "c.ok"
    failures_expr = "intentos_acceso_fallido + c.fail" if add else "c.fail"
    return f"""
    WITH {attempts_cte},
    batches AS (
        SELECT {batch_expr} AS batch, {GRAIN}, {N_SUCCESSES} AS ok, {N_FAILURES} AS fail
        FROM attempts GROUP BY ALL
    ),
    changes AS (SELECT * FROM ({changes_sql}) {JOIN_MEMBER_IDS})
    SELECT id_consumo AS stored_id, {GRAIN},
        if(c.ok IS NULL, total_conexiones_exitosas, {successes_expr})::BIGINT AS total_conexiones_exitosas,
        if(c.ok IS NULL, intentos_acceso_fallido, {failures_expr})::BIGINT AS intentos_acceso_fallido
    FROM consumo
    LEFT JOIN (SELECT {FACT_KEY}, ok, fail FROM changes) c USING ({FACT_KEY})
    LEFT JOIN tiempo USING (id_tiempo) LEFT JOIN ubicacion USING (id_ubicacion)
    LEFT JOIN plataforma USING (id_plataforma) LEFT JOIN dispositivo USING (id_dispositivo)
    UNION ALL
    SELECT NULL, {GRAIN}, ok::BIGINT, fail_if_new::BIGINT
    FROM changes ANTI JOIN consumo USING ({FACT_KEY}) WHERE fail_if_new IS NOT NULL"""


LOAD_OVERWRITE = final_facts(LOG_ROWS, "'all'", _LAST_BATCH_WITH_SUCCESS, add=False)

LOAD_ADDITIVE = final_facts(
    LOG_ROWS, "'all'", _ALL_BATCHES_FROM_FIRST_SUCCESS, add=True
)

PREVIEW_OVERWRITE = f"""
    WITH changed AS (
        SELECT trimestre, nombre_plataforma, stored_id,
            coalesce(n.total_conexiones_exitosas, 0) - coalesce(o.total_conexiones_exitosas, 0)
                AS ok,
            coalesce(n.intentos_acceso_fallido, 0) - coalesce(o.intentos_acceso_fallido, 0) AS fail
        FROM ({LOAD_OVERWRITE}) n LEFT JOIN consumo o ON stored_id = id_consumo
        WHERE stored_id IS NULL
            OR n.total_conexiones_exitosas IS DISTINCT FROM o.total_conexiones_exitosas
            OR n.intentos_acceso_fallido IS DISTINCT FROM o.intentos_acceso_fallido
    )
    SELECT trimestre, nombre_plataforma, count(*) - count(stored_id) AS inserted,
        count(stored_id) AS updated, count(*) FILTER (least(ok, fail) < 0) AS lowered,
        sum(ok)::BIGINT AS success_change, sum(fail)::BIGINT AS failure_change
    FROM changed GROUP BY ALL"""

LOAD_OVERWRITE_FROM_CSV = final_facts(
    _ACCEPTED_ATTEMPTS, "archivo", _LAST_BATCH_WITH_SUCCESS, add=False
)

LOAD_ADDITIVE_FROM_CSV = final_facts(
    _ACCEPTED_ATTEMPTS, "archivo", _ALL_BATCHES_FROM_FIRST_SUCCESS, add=True
)

RESUME_ADDITIVE_LOAD = final_facts(
    LOG_ROWS, "entrega", _ALL_BATCHES_FROM_FIRST_SUCCESS, add=True
)

# A fact created by the retracted delivery retains the failures added by later deliveries.
_ALL_BUT_ONE_BATCH = f"""
    SELECT {GRAIN}, sum(ok) AS ok, sum(fail) AS fail,
        if(sum(ok + fail) FILTER (batch >= first_success) > 0,
           sum(fail) FILTER (batch >= first_success), NULL) AS fail_if_new
    FROM (SELECT *, min(batch) FILTER (ok > 0) OVER (PARTITION BY {GRAIN}) AS first_success
          FROM batches)
    WHERE batch <> DATE '2024-02-01' GROUP BY ALL"""

RETRACT_DELIVERY = final_facts(LOG_ROWS, "entrega", _ALL_BUT_ONE_BATCH, add=True)

# Omits `id_consumo` because its generated values are unspecified.
FIRST_LOAD_FACTS = f"""
    WITH {LOG_ROWS},
    numbered AS (SELECT *, row_number() OVER (ORDER BY seq) AS n FROM well_formed),
    keyed AS (
        SELECT *,
            min(n) OVER (PARTITION BY trimestre) AS id_tiempo,
            min(n) OVER (PARTITION BY ciudad, provincia) AS id_ubicacion,
            min(n) OVER (PARTITION BY nombre_plataforma) AS id_plataforma,
            min(n) OVER (PARTITION BY tipo_dispositivo) AS id_dispositivo
        FROM numbered
    )
    SELECT {FACT_KEY}, {N_SUCCESSES} AS total_conexiones_exitosas,
        {N_FAILURES} AS intentos_acceso_fallido
    FROM keyed WHERE {GRAIN_NOT_NULL} GROUP BY ALL HAVING total_conexiones_exitosas > 0"""

REBUILD_AND_REPORT = f"""
    WITH {LOG_GRAINS},
    systems AS (
        SELECT tipo_dispositivo, first(sistema_operativo ORDER BY seq) AS os
        FROM well_formed GROUP BY ALL
    ),
    facts AS (SELECT * FROM grains JOIN systems USING (tipo_dispositivo) WHERE ok > 0)
    SELECT 'quarter_ranking' AS report, trimestre::VARCHAR AS label,
        sum(ok + fail)::BIGINT AS total, rank() OVER (ORDER BY sum(ok + fail) DESC) AS ranking
    FROM facts GROUP BY trimestre
    UNION ALL (
        SELECT 'top_platforms', nombre_plataforma, sum(ok + fail)::BIGINT,
            rank() OVER (ORDER BY sum(ok + fail) DESC) AS ranking
        FROM facts GROUP BY nombre_plataforma ORDER BY ranking, nombre_plataforma LIMIT 5
    )
    UNION ALL SELECT 'successes_by_os', os, sum(ok)::BIGINT, NULL FROM facts GROUP BY os
    UNION ALL SELECT 'failures_by_os', os, sum(fail)::BIGINT, NULL FROM facts GROUP BY os"""

DAILY_FACT_LOAD = f"""
    WITH {LOG_ROWS}
    SELECT fecha_date AS fecha, {COMBINATION}, {N_SUCCESSES} AS total_conexiones_exitosas,
        {N_FAILURES} AS intentos_acceso_fallido
    FROM attempts GROUP BY ALL"""
