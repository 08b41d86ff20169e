"""SQL fragments shared by the reference statements.

They spell out the calendar and money rules in portable SQL so that the
statements do not depend on one engine's date functions.
"""

from __future__ import annotations

DAY_US = 86_400_000_000
MONTH_US = 31 * DAY_US


def whole_days(start: str, end: str) -> str:
    """Whole 24-hour periods from ``start`` to ``end``, toward zero."""
    return f"((epoch_us(CAST({end} AS TIMESTAMP)) - epoch_us(CAST({start} AS TIMESTAMP))) // {DAY_US})"


def _time_of_day(col: str) -> str:
    return f"(epoch_us(CAST({col} AS TIMESTAMP)) - epoch_us(CAST(CAST({col} AS DATE) AS TIMESTAMP)))"


def completed_years(later: str, earlier: str) -> str:
    """Completed calendar years; same day of month or both month-ends make
    whole months, otherwise the rest counts in 31-day months."""
    return f"""(CAST((
  ((year({later}) - year({earlier})) * 12 + month({later}) - month({earlier})) * {MONTH_US}
  + CASE WHEN day({later}) = day({earlier})
           OR (CAST({later} AS DATE) = last_day(CAST({later} AS DATE))
               AND CAST({earlier} AS DATE) = last_day(CAST({earlier} AS DATE)))
         THEN 0
         ELSE (day({later}) - day({earlier})) * {DAY_US} + {_time_of_day(later)} - {_time_of_day(earlier)} END
  ) // {12 * MONTH_US} AS BIGINT))"""


def full_name(a: str, b: str, c: str, d: str) -> str:
    return f"(coalesce({a}, '') || ' ' || coalesce({b}, '') || ' ' || coalesce({c}, '') || ' ' || coalesce({d}, ''))"


def daily_fine(name: str) -> str:
    return f"""(CASE
  WHEN upper({name}) IN ('CIRUGÍA GENERAL', 'DERMATOLOGÍA') THEN 1200
  WHEN upper({name}) IN ('ORTOPEDIA Y TRAUMATOLOGÍA') THEN 1300
  WHEN upper({name}) IN ('INMUNOLOGÍA', 'OTORRINOLARINGOLOGÍA') THEN 1700
  WHEN upper({name}) IN ('FISIATRÍA', 'MEDICINA INTERNA') THEN 1900
  WHEN upper({name}) IN ('MEDICINA GENERAL') THEN 1100
  WHEN upper({name}) IN ('PSIQUIATRÍA ADULTOS') THEN 2000
  WHEN upper({name}) IN ('CIRUGÍA DIGESTIVA', 'REUMATOLOGÍA') THEN 2300
  ELSE 0 END)"""


def discount(age: str) -> str:
    return f"""CAST(CASE
  WHEN {age} BETWEEN 65 AND 70 THEN 2
  WHEN {age} BETWEEN 71 AND 75 THEN 5
  WHEN {age} BETWEEN 76 AND 80 THEN 8
  WHEN {age} BETWEEN 81 AND 120 THEN 10
  ELSE 0 END AS DECIMAL(5,2))"""


def year_range(col: str, first: int, last: int | None = None) -> str:
    last = first if last is None else last
    return f"({col} >= TIMESTAMP '{first}-01-01 00:00:00' AND {col} < TIMESTAMP '{last + 1}-01-01 00:00:00')"


def fines_cte(first: int, last: int | None = None) -> str:
    """``fines`` CTE: one late-payer row per distinct late payment."""
    return f"""
late AS (
  SELECT DISTINCT * FROM pago_atencion
  WHERE fecha_pago > fecha_venc_pago AND {year_range('fecha_pago', first, last)}
),
aged AS (
  SELECT l.*, a.pac_run, a.esp_id, p.dv_run, p.pnombre, p.snombre, p.apaterno, p.amaterno,
         e.nombre AS especialidad,
         {completed_years('l.fecha_pago', 'p.fecha_nacimiento')} AS edad,
         {whole_days('l.fecha_venc_pago', 'l.fecha_pago')} AS dias
  FROM late l
  JOIN atencion a ON a.ate_id = l.ate_id
  JOIN paciente p ON p.pac_run = a.pac_run
  JOIN especialidad e ON e.esp_id = a.esp_id
),
fines AS (
  SELECT pac_run, dv_run AS pac_dv_run, {full_name('pnombre', 'snombre', 'apaterno', 'amaterno')} AS pac_nombre,
         ate_id, fecha_venc_pago, fecha_pago, CAST(dias AS BIGINT) AS dias_morosidad,
         especialidad AS especialidad_atencion,
         CAST(round(CAST(dias * {daily_fine('especialidad')} AS DECIMAL(20,0))
                    * (1 - {discount('edad')} * 0.01), 0) AS BIGINT) AS monto_multa,
         edad, {discount('edad')} AS porcentaje_descto
  FROM aged
)"""


SAPU = "'Servicio de Atención Primaria de Urgencia (SAPU)'"
HOSPITALS = "'Hospitales del área de la Salud Pública'"
CESFAM = "'Centros de Salud Familiar (CESFAM)'"


def placement(unit: str, visits: str) -> str:
    return f"""(CASE
  WHEN upper({unit}) IN ('ATENCIÓN ADULTO', 'ATENCIÓN AMBULATORIA') THEN {SAPU}
  WHEN upper({unit}) IN ('ATENCIÓN URGENCIA', 'CIRUGÍA', 'CIRUGÍA PLÁSTICA', 'TRAUMATOLOGÍA ADULTO')
    THEN CASE WHEN {visits} <= 3 THEN {SAPU} ELSE {HOSPITALS} END
  WHEN upper({unit}) IN ('PSIQUIATRÍA Y SALUD MENTAL') THEN {CESFAM}
  ELSE {HOSPITALS} END)"""


def email(unit: str, surname: str, phone: str) -> str:
    phone_text = f"coalesce(CAST({phone} AS VARCHAR), '0000000')"
    return f"""(upper(substr({unit}, 1, 2))
  || lower(CASE WHEN length({surname}) >= 3 THEN substr({surname}, length({surname}) - 2, 2)
                ELSE coalesce({surname}, '') END)
  || CASE WHEN length({phone_text}) >= 7 THEN right({phone_text}, 7) ELSE '' END
  || '@medicocktk.cl')"""


def visit_counts_cte(year: int) -> str:
    return f"""
counts AS (
  SELECT med_run, count(*) AS n FROM atencion
  WHERE {year_range('fecha_atencion', year)} GROUP BY med_run
),
doctors AS (
  SELECT m.*, u.nombre AS unidad, CAST(coalesce(c.n, 0) AS BIGINT) AS total
  FROM medico m JOIN unidad u ON u.uni_id = m.uni_id
  LEFT JOIN counts c ON c.med_run = m.med_run
)"""


def service_cte(year: int) -> str:
    return f"""{visit_counts_cte(year)},
service AS (
  SELECT CAST(row_number() OVER (ORDER BY unidad NULLS LAST, apaterno NULLS LAST, med_run NULLS LAST) AS BIGINT)
           AS id_med_scomun,
         unidad,
         CAST(med_run AS VARCHAR) || '-' || coalesce(dv_run, '') AS run_medico,
         {full_name('pnombre', 'snombre', 'apaterno', 'amaterno')} AS nombre_medico,
         {email('unidad', 'apaterno', 'telefono')} AS correo_institucional,
         total AS total_aten_medicas,
         {placement('unidad', 'total')} AS destinacion
  FROM doctors
  WHERE total < (SELECT coalesce(max(n), 0) FROM counts)
)"""
