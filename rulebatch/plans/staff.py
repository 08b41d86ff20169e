"""Employee usernames and initial passwords.

The credentials run covers employees with ids in a range (100-320) and
publishes only when that range covers the whole employee table; otherwise
the result is empty, as after a rolled-back load into an emptied table. The
derived values come from personal data and reproduce an existing
convention; they must never be logged.

Plan shape: one projection over the employee table. The publication gate
compares two counts as scalar subqueries, so no row leaves the executors
to decide it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.functions.credentials import (
    CredentialRules,
    initial_password,
    surname_letters,
    username,
)
from rulebatch.functions.dates import completed_years, ntz, period_stamp
from rulebatch.sources.tables import Tables

DEFAULT_AS_OF = "2025-07-01"


def _years(col: str, as_of) -> F.Column:
    return completed_years(ntz(as_of), F.col(col))


def tenure(empleado: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return empleado.select(
        "id_emp",
        _years("fecha_contrato", as_of).alias("anos_servicio"),
        _years("fecha_nacimiento", as_of).alias("edad"),
    )


def letters(empleado: DataFrame, rules: CredentialRules = CredentialRules()) -> DataFrame:
    return empleado.select(
        "id_emp",
        "estado_civil",
        "appaterno",
        surname_letters(F.col("estado_civil"), F.col("appaterno"), rules).alias("letras"),
    )


def _username(as_of, rules: CredentialRules) -> F.Column:
    return username(
        F.col("estado_civil"),
        F.col("nombre_empleado"),
        F.col("sueldo_base"),
        F.col("dvrun_emp"),
        _years("fecha_contrato", as_of),
        rules,
    )


def _password(as_of, rules: CredentialRules) -> F.Column:
    return initial_password(
        F.col("numrun_emp"),
        F.col("fecha_nacimiento"),
        F.col("sueldo_base"),
        surname_letters(F.col("estado_civil"), F.col("appaterno"), rules),
        F.col("id_emp"),
        period_stamp(as_of),
    )


def usernames(empleado: DataFrame, as_of=DEFAULT_AS_OF, rules: CredentialRules = CredentialRules()) -> DataFrame:
    return empleado.select(
        "id_emp",
        _years("fecha_contrato", as_of).alias("anos_servicio"),
        _username(as_of, rules).alias("nombre_usuario"),
    )


def passwords(empleado: DataFrame, as_of=DEFAULT_AS_OF, rules: CredentialRules = CredentialRules()) -> DataFrame:
    return empleado.select("id_emp", _password(as_of, rules).alias("clave_usuario"))


def reconciliation(empleado: DataFrame, rules: CredentialRules = CredentialRules()) -> DataFrame:
    """One row: all employees, those in the id range, and whether they agree."""
    in_range = F.col("id_emp").between(rules.first_id, rules.last_id)
    return empleado.agg(
        F.count(F.lit(1)).alias("filas_total"), F.count_if(in_range).alias("filas_en_rango")
    ).withColumn("publicado", F.col("filas_en_rango") == F.col("filas_total"))


def credentials(empleado: DataFrame, as_of=DEFAULT_AS_OF, rules: CredentialRules = CredentialRules()) -> DataFrame:
    """Credentials for the id range, or no rows when the range misses anyone."""
    in_range = F.col("id_emp").between(rules.first_id, rules.last_id)
    total = empleado.agg(F.count(F.lit(1)))
    covered = empleado.agg(F.count_if(in_range))
    return empleado.where(in_range & (covered.scalar() == total.scalar())).select(
        "id_emp",
        "numrun_emp",
        "dvrun_emp",
        "nombre_empleado",
        _username(as_of, rules).alias("nombre_usuario"),
        _password(as_of, rules).alias("clave_usuario"),
    )


# -- entry points over stored tables ---------------------------------------


def run_employee_credentials(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return credentials(Tables(spark, root).empleado, as_of)


def run_employee_usernames(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return usernames(Tables(spark, root).empleado, as_of)


def run_employee_initial_passwords(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return passwords(Tables(spark, root).empleado, as_of)


def run_surname_letters(spark: SparkSession, root: str) -> DataFrame:
    return letters(Tables(spark, root).empleado)


def run_employee_tenure_years(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return tenure(Tables(spark, root).empleado, as_of)


def run_credential_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation(Tables(spark, root).empleado)
