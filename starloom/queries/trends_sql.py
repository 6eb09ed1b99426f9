"""DuckDB SQL equivalents of the queries in ``trends``."""

from starloom.queries.shared_sql import (
    COMBINATION,
    LOG_ROWS,
    N_FAILURES,
    N_SUCCESSES,
    STATUS,
)

YEAR_QUARTER_RANKING = f"""
    WITH {LOG_ROWS},
    totals AS (SELECT anio, trimestre, count(*) AS attempts FROM attempts GROUP BY ALL)
    SELECT t.*, rank() OVER (ORDER BY t.attempts DESC) AS puesto,
        p.attempts AS previous_year_attempts
    FROM totals t LEFT JOIN totals p ON p.anio = t.anio - 1 AND p.trimestre = t.trimestre"""

STATUS_TRANSITIONS = f"""
    WITH {LOG_ROWS},
    statuses AS (
        SELECT {COMBINATION}, anio, trimestre, anio * 4 + trimestre AS n,
            {N_SUCCESSES} AS ok, {N_FAILURES} AS fail, {STATUS} AS status
        FROM attempts GROUP BY {COMBINATION}, anio, trimestre
    )
    SELECT anio, trimestre, coalesce(previous, 'Sin datos') AS previous_status, status,
        count(*) AS combinations
    FROM statuses
    LEFT JOIN (SELECT {COMBINATION}, n + 1 AS n, status AS previous FROM statuses)
        USING ({COMBINATION}, n)
    GROUP BY ALL"""

PLATFORM_SHARE_TREND = f"""
    WITH {LOG_ROWS},
    months AS (
        SELECT nombre_plataforma, localidad, date_trunc('month', fecha_date)::DATE AS month_start,
            count(*) AS n
        FROM attempts GROUP BY ALL
    ),
    marked AS (
        SELECT *,
            month_start = min(month_start) OVER (PARTITION BY nombre_plataforma, localidad)
                AS is_new,
            EXISTS (
                SELECT 1 FROM months p
                WHERE p.nombre_plataforma = m.nombre_plataforma AND p.localidad = m.localidad
                    AND p.month_start + INTERVAL 1 MONTH = m.month_start
            ) AS is_kept
        FROM months m
    )
    SELECT nombre_plataforma, month_start, sum(n)::BIGINT AS attempts,
        sum(n) / sum(sum(n)) OVER (PARTITION BY month_start) AS share, count(*) AS places,
        count(*) FILTER (is_new) AS new_places, count(*) FILTER (is_kept) AS kept_places
    FROM marked GROUP BY nombre_plataforma, month_start"""

ROLLING_FAILURE_RATE = f"""
    WITH {LOG_ROWS},
    days AS (
        SELECT nombre_plataforma, provincia, fecha_date, count(*) AS n, {N_FAILURES} AS fail
        FROM attempts GROUP BY ALL
    )
    SELECT nombre_plataforma, provincia, d.fecha_date AS fecha, sum(w.n)::BIGINT AS attempts_7d,
        sum(w.fail)::BIGINT AS failures_7d, sum(w.fail) / sum(w.n) AS failure_rate_7d
    FROM days d JOIN days w USING (nombre_plataforma, provincia)
    WHERE d.fecha_date - w.fecha_date BETWEEN 0 AND 6 GROUP BY ALL"""

OUTAGE_EPISODES = f"""
    WITH {LOG_ROWS},
    bad_days AS (
        SELECT nombre_plataforma, fecha_date, {N_SUCCESSES} AS ok, {N_FAILURES} AS fail
        FROM attempts GROUP BY ALL HAVING fail >= 5 AND fail > ok
    ),
    starts AS (
        SELECT nombre_plataforma, fecha_date FROM bad_days
        EXCEPT SELECT nombre_plataforma, fecha_date + 1 FROM bad_days
    )
    SELECT b.nombre_plataforma, s.fecha_date AS first_day, max(b.fecha_date) AS last_day,
        count(*)::INT AS n_days, sum(ok)::BIGINT AS successes, sum(fail)::BIGINT AS failures
    FROM bad_days b ASOF JOIN starts s
        ON b.nombre_plataforma = s.nombre_plataforma AND b.fecha_date >= s.fecha_date
    GROUP BY ALL"""

DEVICE_OS_HISTORY = f"""
    WITH {LOG_ROWS},
    reported AS (
        SELECT tipo_dispositivo, date_trunc('month', fecha_date)::DATE AS valid_from,
            sistema_operativo, count(*) AS n
        FROM well_formed
        WHERE fecha IS NOT NULL AND dispositivo IS NOT NULL AND sistema_operativo IS NOT NULL
        GROUP BY ALL
    ),
    months AS (
        SELECT tipo_dispositivo, valid_from,
            first(sistema_operativo ORDER BY n DESC, sistema_operativo) AS os
        FROM reported GROUP BY ALL
    ),
    changes AS (
        SELECT * FROM months
        QUALIFY os IS DISTINCT FROM lag(os) OVER (PARTITION BY tipo_dispositivo ORDER BY valid_from)
    )
    SELECT tipo_dispositivo, (row_number() OVER history)::INT AS version, os AS sistema_operativo,
        valid_from, lead(valid_from) OVER history AS valid_to
    FROM changes WINDOW history AS (PARTITION BY tipo_dispositivo ORDER BY valid_from)"""

_FAILURE_RUNS = f"""
    WITH {LOG_ROWS},
    followed AS (
        SELECT *, min(seq) FILTER (conexion_exitosa = 1)
            OVER (PARTITION BY {COMBINATION} ORDER BY seq DESC) AS recovery_seq
        FROM attempts
    )
    SELECT {COMBINATION}, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS failures,
        recovery_seq
    FROM followed WHERE conexion_exitosa = 0 GROUP BY ALL"""

FAILURE_STREAKS = f"SELECT * FROM ({_FAILURE_RUNS}) WHERE failures >= 5"

RETRY_RECOVERY = f"""
    WITH runs AS ({_FAILURE_RUNS}),
    lengths AS (SELECT DISTINCT nombre_plataforma, failures AS n FROM runs)
    SELECT nombre_plataforma, n AS failures_in_a_row,
        count(*) FILTER (failures > n OR (failures = n AND recovery_seq IS NOT NULL)) AS retries,
        count(recovery_seq) FILTER (failures = n) AS recovered,
        recovered / nullif(retries, 0) AS recovery_rate
    FROM lengths JOIN runs USING (nombre_plataforma) GROUP BY nombre_plataforma, n"""
