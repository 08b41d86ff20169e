"""Reference statements for the clinic reports (payment year 2024 unless
stated; ``as_of`` 2025-07-01)."""

from rulebatch.plans.sql_snippets import (
    email,
    placement,
    service_cte,
    visit_counts_cte,
    completed_years,
    daily_fine,
    discount,
    fines_cte,
    full_name,
    whole_days,
    year_range,
)

_FINE_COLUMNS = (
    "pac_run, pac_dv_run, pac_nombre, ate_id, fecha_venc_pago, fecha_pago, "
    "dias_morosidad, especialidad_atencion, monto_multa"
)

LATE_PAYMENT_FINES_SQL = f"WITH {fines_cte(2024)}\nSELECT {_FINE_COLUMNS} FROM fines"

DAILY_FINE_RATE_SQL = f"""
SELECT esp_id, nombre, CAST({daily_fine('nombre')} AS BIGINT) AS multa_diaria FROM especialidad"""

LATE_PAYMENT_FINES_BACKFILL_SQL = f"""WITH {fines_cte(2020, 2025)}
SELECT CAST(year(fecha_pago) AS INTEGER) AS anno, ate_id, pac_run, dias_morosidad,
       especialidad_atencion, monto_multa
FROM fines"""

PATIENT_ACCOUNT_STATEMENT_SQL = f"""WITH {fines_cte(2020, 2025)},
visits AS (SELECT ate_id, pac_run, costo FROM atencion WHERE fecha_atencion < TIMESTAMP '2025-07-01'),
bills AS (
  SELECT v.pac_run, b.monto_a_cancelar AS amount, b.fecha_venc_pago < TIMESTAMP '2025-07-01' AS due,
         coalesce(b.fecha_pago <= TIMESTAMP '2025-07-01', false) AS paid
  FROM (SELECT DISTINCT * FROM pago_atencion) b JOIN visits v USING (ate_id)
),
by_patient AS (
  SELECT pac_run, sum(amount) AS facturado, sum(amount) FILTER (paid) AS pagado,
         sum(amount) FILTER (NOT paid AND due) AS vencido, sum(amount) FILTER (NOT paid AND NOT due) AS por_vencer
  FROM bills GROUP BY pac_run
),
seen AS (
  SELECT pac_run, count(*) AS n, sum(costo) FILTER (ate_id NOT IN (SELECT ate_id FROM pago_atencion WHERE ate_id IS NOT NULL)) AS unbilled
  FROM visits GROUP BY pac_run
),
fined AS (
  SELECT f.pac_run, sum(f.monto_multa) AS multas FROM fines f JOIN visits v USING (ate_id)
  WHERE f.fecha_pago <= TIMESTAMP '2025-07-01' GROUP BY f.pac_run
)
SELECT p.pac_run, CAST(coalesce(n, 0) AS BIGINT) AS n_visitas, CAST(coalesce(facturado, 0) AS BIGINT) AS facturado,
       CAST(coalesce(pagado, 0) AS BIGINT) AS pagado, CAST(coalesce(vencido, 0) AS BIGINT) AS vencido,
       CAST(coalesce(por_vencer, 0) AS BIGINT) AS por_vencer, CAST(coalesce(unbilled, 0) AS BIGINT) AS sin_facturar,
       CAST(coalesce(multas, 0) AS BIGINT) AS multas
FROM paciente p LEFT JOIN seen USING (pac_run) LEFT JOIN by_patient USING (pac_run) LEFT JOIN fined USING (pac_run)"""

FINES_BY_SPECIALITY_SQL = f"""WITH {fines_cte(2024)}
SELECT especialidad_atencion, CAST(count(*) AS BIGINT) AS n_pagos,
       CAST(sum(dias_morosidad) AS BIGINT) AS dias_total, CAST(sum(monto_multa) AS BIGINT) AS multa_total
FROM fines GROUP BY especialidad_atencion"""

TOP_FINED_PATIENTS_SQL = f"""WITH {fines_cte(2024)},
totals AS (
  SELECT pac_run, any_value(pac_nombre) AS pac_nombre, CAST(count(*) AS BIGINT) AS n_multas,
         CAST(sum(monto_multa) AS BIGINT) AS multa_total
  FROM fines GROUP BY pac_run
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY multa_total DESC NULLS LAST, pac_run) AS INTEGER) AS posicion, *
  FROM totals
)
SELECT posicion, pac_run, pac_nombre, n_multas, multa_total FROM ranked WHERE posicion <= 100"""

LATE_FINES_ORDERED_REPORT_SQL = f"""WITH {fines_cte(2024)}
SELECT {_FINE_COLUMNS},
       CAST(row_number() OVER (ORDER BY fecha_venc_pago NULLS LAST, pac_nombre NULLS LAST,
                                        ate_id NULLS LAST) AS BIGINT) AS posicion
FROM fines"""

SENIOR_DISCOUNT_BY_PAYMENT_SQL = f"""
WITH late AS (
  SELECT DISTINCT * FROM pago_atencion
  WHERE fecha_pago > fecha_venc_pago AND {year_range('fecha_pago', 2024)}
), aged AS (
  SELECT l.ate_id, a.pac_run, {completed_years('l.fecha_pago', 'p.fecha_nacimiento')} AS edad
  FROM late l JOIN atencion a ON a.ate_id = l.ate_id JOIN paciente p ON p.pac_run = a.pac_run
)
SELECT ate_id, pac_run, edad, {discount('edad')} AS porcentaje_descto FROM aged"""

LATE_PAYMENT_SHARE_BY_MONTH_SQL = """
WITH p AS (SELECT DISTINCT * FROM pago_atencion)
SELECT CAST(date_trunc('month', fecha_venc_pago) AS DATE) AS mes,
       CAST(count(*) AS BIGINT) AS n_filas,
       CAST(count(*) FILTER (WHERE fecha_pago IS NULL) AS BIGINT) AS n_impagos,
       CAST(count(*) FILTER (WHERE fecha_pago > fecha_venc_pago) AS BIGINT) AS n_atrasados,
       CASE WHEN count(fecha_pago) > 0
            THEN count(*) FILTER (WHERE fecha_pago > fecha_venc_pago) / count(fecha_pago) END AS tasa_atraso
FROM p GROUP BY 1"""

PAYMENT_LOAD_LAG_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM pago_atencion WHERE fecha_pago IS NOT NULL)
SELECT CAST(date_trunc('month', fecha_pago) AS DATE) AS mes,
       CAST(count(*) AS BIGINT) AS n_pagos,
       CAST(count(*) FILTER (WHERE epoch_us(fecha_carga) - epoch_us(fecha_pago) > 720 * 3600000000) AS BIGINT)
         AS n_tardios,
       CAST(max({whole_days('fecha_pago', 'fecha_carga')}) AS BIGINT) AS max_retraso_dias
FROM p GROUP BY 1"""

PATIENT_ROSTER_SQL = f"""
SELECT pac_run, CAST(pac_run AS VARCHAR) || '-' || coalesce(dv_run, '') AS run_paciente,
       {full_name('pnombre', 'snombre', 'apaterno', 'amaterno')} AS nombre_paciente,
       {completed_years("TIMESTAMP '2025-07-01 00:00:00'", 'fecha_nacimiento')} AS edad
FROM paciente"""


COMMUNITY_SERVICE_ASSIGNMENT_SQL = f"WITH {service_cte(2024)}\nSELECT * FROM service"

COMMUNITY_SERVICE_BY_UNIT_SQL = f"""WITH {service_cte(2024)}
SELECT unidad, destinacion, CAST(count(*) AS BIGINT) AS n_medicos,
       CAST(sum(total_aten_medicas) AS BIGINT) AS total_aten
FROM service GROUP BY unidad, destinacion"""

COMMUNITY_SERVICE_AUDIT_SQL = f"""WITH {service_cte(2024)},
rule_counts AS (
  SELECT count(*) FILTER (WHERE length(unidad) > 50) AS unidad_50,
         count(*) FILTER (WHERE length(run_medico) > 15) AS run_15,
         count(*) FILTER (WHERE length(nombre_medico) > 50) AS nombre_50,
         count(*) FILTER (WHERE length(correo_institucional) > 25) AS correo_25,
         count(*) FILTER (WHERE length(destinacion) > 50) AS destinacion_50,
         count(*) FILTER (WHERE total_aten_medicas > 99999) AS total_5_digitos,
         count(*) FILTER (WHERE id_med_scomun IS NULL OR unidad IS NULL OR run_medico IS NULL
                          OR nombre_medico IS NULL OR correo_institucional IS NULL
                          OR total_aten_medicas IS NULL OR destinacion IS NULL) AS no_nulos,
         count(*) - count(DISTINCT id_med_scomun) AS id_unico
  FROM service
)
SELECT regla, CAST(violaciones AS BIGINT) AS violaciones FROM rule_counts
UNPIVOT (violaciones FOR regla IN (unidad_50, run_15, nombre_50, correo_25, destinacion_50,
                                   total_5_digitos, no_nulos, id_unico))"""

DOCTOR_VISIT_COUNTS_SQL = f"""
WITH counts AS (
  SELECT med_run, count(*) AS n FROM atencion
  WHERE {year_range('fecha_atencion', 2024)} GROUP BY med_run
)
SELECT m.med_run, CAST(coalesce(c.n, 0) AS BIGINT) AS total_aten
FROM medico m LEFT JOIN counts c ON c.med_run = m.med_run"""

CLINIC_RUN_SUMMARY_SQL = f"""
WITH counts AS (
  SELECT med_run, count(*) AS n FROM atencion
  WHERE {year_range('fecha_atencion', 2024)} GROUP BY med_run
)
SELECT CAST(2024 AS INTEGER) AS anno, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_visitas,
       CAST(coalesce(max(n), 0) AS BIGINT) AS max_aten
FROM counts"""

DOCTOR_PLACEMENT_SQL = f"""WITH {visit_counts_cte(2024)}
SELECT med_run, unidad, total AS total_aten, {placement('unidad', 'total')} AS destinacion
FROM doctors"""

DOCTOR_DIRECTORY_SQL = f"""
SELECT m.med_run, u.nombre AS unidad,
       CAST(m.med_run AS VARCHAR) || '-' || coalesce(m.dv_run, '') AS run_medico,
       {full_name('m.pnombre', 'm.snombre', 'm.apaterno', 'm.amaterno')} AS nombre_medico,
       {email('u.nombre', 'm.apaterno', 'm.telefono')} AS correo_institucional
FROM medico m JOIN unidad u ON u.uni_id = m.uni_id"""

VISITS_BY_UNIT_MONTH_SQL = """
WITH units AS (
  SELECT m.med_run, u.uni_id, u.nombre FROM medico m JOIN unidad u ON u.uni_id = m.uni_id
)
SELECT un.uni_id, CAST(date_trunc('month', a.fecha_atencion) AS DATE) AS mes, any_value(un.nombre) AS unidad,
       CAST(count(*) AS BIGINT) AS n_visitas, CAST(sum(a.costo) AS BIGINT) AS costo_total
FROM atencion a LEFT JOIN units un ON un.med_run = a.med_run
GROUP BY un.uni_id, 2"""

VISITS_BY_DOCTOR_MONTH_SQL = """
SELECT med_run, CAST(date_trunc('month', fecha_atencion) AS DATE) AS mes,
       CAST(count(*) AS BIGINT) AS n_visitas, CAST(count(DISTINCT pac_run) AS BIGINT) AS n_pacientes,
       CAST(sum(costo) AS BIGINT) AS costo_total
FROM atencion GROUP BY med_run, 2"""

PATIENT_VISIT_HISTORY_SQL = """
SELECT pac_run, CAST(count(*) AS BIGINT) AS n_visitas, min(fecha_atencion) AS primera,
       max(fecha_atencion) AS ultima, CAST(count(DISTINCT esp_id) AS BIGINT) AS n_especialidades,
       CAST(count(DISTINCT med_run) AS BIGINT) AS n_medicos, CAST(sum(costo) AS BIGINT) AS costo_total
FROM atencion GROUP BY pac_run"""

SPECIALITY_MONTHLY_VISITS_SQL = """
WITH m AS (
  SELECT esp_id, CAST(date_trunc('month', fecha_atencion) AS DATE) AS mes,
         CAST(count(*) AS BIGINT) AS n_visitas, CAST(count(DISTINCT pac_run) AS BIGINT) AS n_pacientes
  FROM atencion GROUP BY esp_id, 2
)
SELECT m.esp_id, m.mes, e.nombre, m.n_visitas, m.n_pacientes
FROM m LEFT JOIN especialidad e ON e.esp_id = m.esp_id"""

PAYMENT_DEDUP_SQL = "SELECT DISTINCT * FROM pago_atencion"

PAYMENT_ORPHANS_SQL = """
SELECT DISTINCT * FROM pago_atencion p
WHERE NOT EXISTS (SELECT 1 FROM atencion a WHERE a.ate_id = p.ate_id)"""

VISIT_QUARANTINE_SQL = """
SELECT a.ate_id, a.pac_run, a.med_run, a.esp_id, a.fecha_atencion,
       CASE WHEN NOT EXISTS (SELECT 1 FROM paciente p WHERE p.pac_run = a.pac_run) THEN 'paciente_desconocido'
            WHEN NOT EXISTS (SELECT 1 FROM especialidad e WHERE e.esp_id = a.esp_id) THEN 'especialidad_desconocida'
            WHEN a.med_run IS NULL THEN 'sin_medico'
            WHEN NOT EXISTS (SELECT 1 FROM medico m WHERE m.med_run = a.med_run) THEN 'medico_desconocido'
       END AS motivo
FROM atencion a
WHERE NOT EXISTS (SELECT 1 FROM paciente p WHERE p.pac_run = a.pac_run)
   OR NOT EXISTS (SELECT 1 FROM especialidad e WHERE e.esp_id = a.esp_id)
   OR NOT EXISTS (SELECT 1 FROM medico m WHERE m.med_run = a.med_run)"""

UNPAID_VISITS_SQL = """
WITH p AS (SELECT DISTINCT * FROM pago_atencion)
SELECT a.ate_id, a.pac_run, a.fecha_atencion, a.costo,
       EXISTS (SELECT 1 FROM p WHERE p.ate_id = a.ate_id) AS facturada,
       EXISTS (SELECT 1 FROM p WHERE p.ate_id = a.ate_id AND p.fecha_venc_pago < TIMESTAMP '2025-07-01 00:00:00')
         AS vencida
FROM atencion a
WHERE a.fecha_atencion < TIMESTAMP '2025-07-01 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.ate_id = a.ate_id AND p.fecha_pago IS NOT NULL
                  AND p.fecha_pago <= TIMESTAMP '2025-07-01 00:00:00')"""

BILLING_BY_SPECIALITY_YEAR_SQL = """
WITH p AS (SELECT DISTINCT * FROM pago_atencion),
paid AS (
  SELECT ate_id, count(*) AS n, sum(monto_a_cancelar) AS monto FROM p
  WHERE fecha_pago IS NOT NULL GROUP BY ate_id
),
totals AS (
  SELECT a.esp_id, CAST(year(a.fecha_atencion) AS INTEGER) AS anno, CAST(count(*) AS BIGINT) AS n_visitas,
         CAST(sum(a.costo) AS BIGINT) AS costo_total, CAST(count(paid.ate_id) AS BIGINT) AS n_pagadas,
         CAST(coalesce(sum(paid.monto), 0) AS BIGINT) AS monto_pagado
  FROM atencion a LEFT JOIN paid ON paid.ate_id = a.ate_id
  GROUP BY a.esp_id, 2
)
SELECT *, costo_total - monto_pagado AS monto_pendiente FROM totals"""

_AUDITED = {
    "tipo_cliente": "cod_tipo_cliente", "credito": "cod_credito", "cliente": "nro_cliente",
    "credito_cliente": "nro_solic_credito", "cuota_credito_cliente": "nro_solic_credito",
    "empleado": "id_emp", "especialidad": "esp_id", "unidad": "uni_id", "paciente": "pac_run",
    "medico": "med_run", "atencion": "ate_id", "pago_atencion": "ate_id",
}
_REFERENCES = (
    ("credito_cliente", "nro_cliente", "cliente", "nro_cliente"),
    ("cliente", "cod_tipo_cliente", "tipo_cliente", "cod_tipo_cliente"),
    ("credito_cliente", "cod_credito", "credito", "cod_credito"),
    ("cuota_credito_cliente", "nro_solic_credito", "credito_cliente", "nro_solic_credito"),
    ("medico", "uni_id", "unidad", "uni_id"),
    ("atencion", "pac_run", "paciente", "pac_run"),
    ("atencion", "med_run", "medico", "med_run"),
    ("atencion", "esp_id", "especialidad", "esp_id"),
    ("pago_atencion", "ate_id", "atencion", "ate_id"),
)


def _table_rules(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS tabla, 'filas' AS regla, CAST(count(*) AS BIGINT) AS valor FROM {table}
UNION ALL SELECT '{table}', 'filas_repetidas', CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT)
UNION ALL SELECT '{table}', 'clave_repetida', CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table})) AS BIGINT)
UNION ALL SELECT '{table}', 'clave_nula', CAST(count(*) FILTER (WHERE {key} IS NULL) AS BIGINT) FROM {table}"""


def _reference_rules(table: str, col: str, target: str, target_col: str) -> str:
    return f"""
SELECT '{table}', 'ref_{col}', CAST(count(*) AS BIGINT) FROM {table} x
WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {target} y WHERE y.{target_col} = x.{col})
UNION ALL SELECT '{table}', 'nulo_{col}', CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) FROM {table}"""


INPUT_CONSTRAINT_AUDIT_SQL = "\nUNION ALL".join(
    [_table_rules(t, k) for t, k in _AUDITED.items()] + [_reference_rules(*r) for r in _REFERENCES]
)

CLINIC_YEARLY_CLOSE_SQL = f"""WITH {fines_cte(2024)}, {service_cte(2024)}
SELECT CAST(2024 AS INTEGER) AS anno,
       (SELECT CAST(count(*) AS BIGINT) FROM fines) AS n_morosos,
       (SELECT CAST(coalesce(sum(monto_multa), 0) AS BIGINT) FROM fines) AS multa_total,
       (SELECT CAST(count(*) AS BIGINT) FROM service) AS n_servicio,
       (SELECT CAST(coalesce(max(n), 0) AS BIGINT) FROM counts) AS max_aten"""

LATE_PAYMENT_FINES_STREAM_SQL = LATE_PAYMENT_FINES_SQL

DOCTOR_VISIT_COUNTS_STREAM_SQL = """
SELECT med_run, CAST(year(fecha_atencion) AS INTEGER) AS anno, CAST(count(*) AS BIGINT) AS n_visitas
FROM atencion GROUP BY med_run, 2"""

DAILY_VISIT_COUNTS_STREAM_SQL = """
SELECT CAST(fecha_atencion AS DATE) AS dia, CAST(count(*) AS BIGINT) AS n_visitas,
       CAST(count(DISTINCT med_run) AS BIGINT) AS n_medicos, CAST(sum(costo) AS BIGINT) AS costo_total
FROM atencion GROUP BY 1"""
