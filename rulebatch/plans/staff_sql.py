"""Reference statements for the staff reports (``as_of`` 2025-07-01)."""

from rulebatch.plans.sql_snippets import completed_years

_AS_OF = "TIMESTAMP '2025-07-01 00:00:00'"
_SERVICE = completed_years(_AS_OF, "fecha_contrato")


def _from_end(col: str, back: int, length: int) -> str:
    """Characters counted from the end; NULL when the text is too short."""
    return f"(CASE WHEN length({col}) >= {back} THEN substr({col}, length({col}) - {back - 1}, {length}) END)"


LETTERS = f"""coalesce(lower(CASE
  WHEN estado_civil IN ('CASADO', 'ACUERDO') THEN substr(appaterno, 1, 2)
  WHEN estado_civil IN ('SOLTERO', 'DIVORCIADO') THEN substr(appaterno, 1, 1) || coalesce({_from_end('appaterno', 1, 1)}, '')
  WHEN estado_civil IN ('VIUDO') THEN {_from_end('appaterno', 3, 2)}
  ELSE {_from_end('appaterno', 2, 2)} END), '')"""

USERNAME = f"""(coalesce(lower(substr(estado_civil, 1, 1)), '') || lower(substr(nombre_empleado, 1, 3))
  || CAST(length(nombre_empleado) AS VARCHAR) || '*' || CAST(sueldo_base % 10 AS VARCHAR)
  || coalesce(dvrun_emp, '') || CAST({_SERVICE} AS VARCHAR) || CASE WHEN {_SERVICE} < 10 THEN 'X' ELSE '' END)"""

PASSWORD = f"""(substr(CAST(numrun_emp AS VARCHAR), 3, 1) || CAST(year(fecha_nacimiento) + 2 AS VARCHAR)
  || lpad(CAST((sueldo_base - 1) % 1000 AS VARCHAR), 3, '0') || {LETTERS}
  || CAST(id_emp AS VARCHAR) || '072025')"""

SURNAME_LETTERS_SQL = f"SELECT id_emp, estado_civil, appaterno, {LETTERS} AS letras FROM empleado"

EMPLOYEE_USERNAMES_SQL = f"SELECT id_emp, {_SERVICE} AS anos_servicio, {USERNAME} AS nombre_usuario FROM empleado"

EMPLOYEE_INITIAL_PASSWORDS_SQL = f"SELECT id_emp, {PASSWORD} AS clave_usuario FROM empleado"

EMPLOYEE_TENURE_YEARS_SQL = f"""
SELECT id_emp, {_SERVICE} AS anos_servicio, {completed_years(_AS_OF, 'fecha_nacimiento')} AS edad FROM empleado"""

CREDENTIAL_RECONCILIATION_SQL = """
SELECT CAST(count(*) AS BIGINT) AS filas_total,
       CAST(count(*) FILTER (WHERE id_emp BETWEEN 100 AND 320) AS BIGINT) AS filas_en_rango,
       count(*) FILTER (WHERE id_emp BETWEEN 100 AND 320) = count(*) AS publicado
FROM empleado"""

EMPLOYEE_CREDENTIALS_SQL = f"""
SELECT id_emp, numrun_emp, dvrun_emp, nombre_empleado, {USERNAME} AS nombre_usuario, {PASSWORD} AS clave_usuario
FROM empleado
WHERE id_emp BETWEEN 100 AND 320
  AND (SELECT count(*) FILTER (WHERE id_emp BETWEEN 100 AND 320) = count(*) FROM empleado)"""
