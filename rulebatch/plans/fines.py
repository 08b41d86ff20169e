"""Late-payment fines for clinic visits.

A visit payment made after its due date, in the reporting year (by payment
date), is fined: whole 24-hour periods late times the speciality's daily
rate, less a senior discount for the patient's age on the payment date,
rounded to whole pesos (ties away from zero). Payments loaded twice count
once. Two hours late is a row with 0 days.

Plan shape: the payment year and lateness filters run at the scan, then the
(deduplicated) late payments join the visit on its unique id, the patient on
``pac_run`` (adaptive execution splits a skewed patient key) and the
speciality code table after the daily rate has been attached to its few
rows. Everything after the joins is a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.functions.dates import (
    completed_years,
    in_calendar_year,
    in_years,
    month_start,
    ntz,
    whole_days,
)
from rulebatch.functions.numbers import rate, round_to_pesos
from rulebatch.functions.rules import FineRules, daily_fine, discount_percent
from rulebatch.functions.text import full_name, national_id
from rulebatch.operators.positions import dense_positions
from rulebatch.schemas import PAYMENT_COLUMNS
from rulebatch.sources.tables import Tables

DEFAULT_YEAR = 2024
FINE_COLUMNS = [
    "pac_run",
    "pac_dv_run",
    "pac_nombre",
    "ate_id",
    "fecha_venc_pago",
    "fecha_pago",
    "dias_morosidad",
    "especialidad_atencion",
    "monto_multa",
]


def speciality_rates(especialidad: DataFrame, rules: FineRules = FineRules()) -> DataFrame:
    """Every speciality with its daily fine (0 for names without a rate)."""
    return especialidad.select("esp_id", "nombre", daily_fine(F.col("nombre"), rules).alias("multa_diaria"))


def late_payments(pago_atencion: DataFrame, first_year: int, last_year: int | None = None) -> DataFrame:
    """Distinct payments made after their due date, paid in the given years."""
    last_year = first_year if last_year is None else last_year
    paid = F.col("fecha_pago")
    window = in_calendar_year(paid, first_year) if first_year == last_year else in_years(paid, first_year, last_year)
    return (
        pago_atencion.select(*PAYMENT_COLUMNS)
        .where(window & (paid > F.col("fecha_venc_pago")))
        .dropDuplicates()
    )


def with_patient_age(payments: DataFrame, atencion: DataFrame, paciente: DataFrame) -> DataFrame:
    """Late payments joined to their visit and patient, with the age at payment."""
    visits = atencion.select("ate_id", "pac_run", "esp_id")
    patients = paciente.select(
        "pac_run", "dv_run", "pnombre", "snombre", "apaterno", "amaterno", "fecha_nacimiento"
    )
    joined = payments.join(visits, "ate_id", "inner").join(patients, "pac_run", "inner")
    return joined.withColumn("edad", completed_years(F.col("fecha_pago"), F.col("fecha_nacimiento")))


def discount_by_age(bands: DataFrame) -> DataFrame:
    """One row per age of a band table (``anno_ini``, ``anno_ter``, ``porcentaje_descto``).

    Both ends belong to a band. Bands that are empty or share an age are refused,
    since an age would have no single discount.
    """
    if not bands.where("anno_ini IS NULL OR anno_ter IS NULL OR anno_ini > anno_ter").isEmpty():
        raise ValueError("a discount band has no ages")
    ages = bands.select(
        F.explode(F.sequence("anno_ini", "anno_ter")).alias("edad"),
        F.col("porcentaje_descto").cast("decimal(5,2)").alias("_pct"),
        F.lit(True).alias("_band"),
    )
    if not ages.groupBy("edad").count().where("count > 1").isEmpty():
        raise ValueError("discount bands share an age")
    return ages


def fine_rows(
    payments: DataFrame,
    atencion: DataFrame,
    paciente: DataFrame,
    especialidad: DataFrame,
    rules: FineRules = FineRules(),
    bands: DataFrame | None = None,
) -> DataFrame:
    """Late-payer rows for the given late payments (all columns of the table
    plus ``edad`` and ``porcentaje_descto`` for reports). A band table, if given,
    replaces the discounts of ``rules``; a band without a percentage gives NULL."""
    aged = with_patient_age(payments, atencion, paciente)
    rated = aged.join(speciality_rates(especialidad, rules), "esp_id", "inner")
    days = whole_days(F.col("fecha_venc_pago"), F.col("fecha_pago"))
    if bands is None:
        pct = discount_percent(F.col("edad"), rules)
    else:
        rated = rated.join(discount_by_age(bands), "edad", "left")
        pct = F.when(F.col("_band"), F.col("_pct")).otherwise(rate("0", 5, 2))
    factor = F.lit(1) - pct * rate("0.01", 3, 2)
    amount = (days * F.col("multa_diaria")).cast("decimal(20,0)") * factor
    return rated.select(
        "pac_run",
        F.col("dv_run").alias("pac_dv_run"),
        full_name(F.col("pnombre"), F.col("snombre"), F.col("apaterno"), F.col("amaterno")).alias("pac_nombre"),
        "ate_id",
        "fecha_venc_pago",
        "fecha_pago",
        days.cast("long").alias("dias_morosidad"),
        F.col("nombre").alias("especialidad_atencion"),
        round_to_pesos(amount).alias("monto_multa"),
        "edad",
        pct.alias("porcentaje_descto"),
    )


def late_payment_fines(
    pago_atencion: DataFrame,
    atencion: DataFrame,
    paciente: DataFrame,
    especialidad: DataFrame,
    year: int = DEFAULT_YEAR,
    rules: FineRules = FineRules(),
) -> DataFrame:
    """The late-payer table for one payment year."""
    rows = fine_rows(late_payments(pago_atencion, year), atencion, paciente, especialidad, rules)
    return rows.select(*FINE_COLUMNS)


def late_payment_fines_from_bands(
    pago_atencion: DataFrame,
    atencion: DataFrame,
    paciente: DataFrame,
    especialidad: DataFrame,
    bands: DataFrame,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Fines of one payment year with the senior discount of a band table."""
    rows = fine_rows(late_payments(pago_atencion, year), atencion, paciente, especialidad, bands=bands)
    return rows.select("ate_id", "pac_run", "dias_morosidad", "porcentaje_descto", "monto_multa")


def fines_backfill(
    pago_atencion: DataFrame,
    atencion: DataFrame,
    paciente: DataFrame,
    especialidad: DataFrame,
    first_year: int = 2020,
    last_year: int = 2025,
    rules: FineRules = FineRules(),
) -> DataFrame:
    """Fines of every payment year in one pass; each payment has one year."""
    rows = fine_rows(
        late_payments(pago_atencion, first_year, last_year), atencion, paciente, especialidad, rules
    )
    return rows.select(
        F.year("fecha_pago").cast("int").alias("anno"),
        "ate_id",
        "pac_run",
        "dias_morosidad",
        "especialidad_atencion",
        "monto_multa",
    )


def fines_by_speciality(fines: DataFrame) -> DataFrame:
    return fines.groupBy("especialidad_atencion").agg(
        F.count(F.lit(1)).alias("n_pagos"),
        F.sum("dias_morosidad").cast("long").alias("dias_total"),
        F.sum("monto_multa").cast("long").alias("multa_total"),
    )


def top_fined_patients(fines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` patients with the highest total fine (ties by ``pac_run``).

    Totals are aggregated per patient, then a bounded top-k (per-partition
    top ``k``, merged) picks the winners; only those ``k`` rows are numbered.
    """
    totals = fines.groupBy("pac_run").agg(
        F.first("pac_nombre").alias("pac_nombre"),
        F.count(F.lit(1)).alias("n_multas"),
        F.sum("monto_multa").cast("long").alias("multa_total"),
    )
    order = [F.col("multa_total").desc_nulls_last(), F.col("pac_run").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("posicion"),
        "pac_run",
        "pac_nombre",
        "n_multas",
        "multa_total",
    )


def ordered_report(fines: DataFrame) -> DataFrame:
    """The late-payer table numbered by due date, patient name (code point
    order) and visit id, NULLs last."""
    order = [
        F.col("fecha_venc_pago").asc_nulls_last(),
        F.col("pac_nombre").asc_nulls_last(),
        F.col("ate_id").asc_nulls_last(),
    ]
    return dense_positions(fines.select(*FINE_COLUMNS), order, "posicion")


def senior_discounts(
    pago_atencion: DataFrame,
    atencion: DataFrame,
    paciente: DataFrame,
    year: int = DEFAULT_YEAR,
    rules: FineRules = FineRules(),
) -> DataFrame:
    """Age at payment and discount percentage of each late payment."""
    aged = with_patient_age(late_payments(pago_atencion, year), atencion, paciente)
    return aged.select(
        "ate_id", "pac_run", "edad", discount_percent(F.col("edad"), rules).alias("porcentaje_descto")
    )


def late_share_by_month(pago_atencion: DataFrame) -> DataFrame:
    """Payments due per month: rows, unpaid, paid late and the late share of
    the paid ones."""
    rows = pago_atencion.select(*PAYMENT_COLUMNS).dropDuplicates()
    monthly = rows.groupBy(month_start(F.col("fecha_venc_pago")).alias("mes")).agg(
        F.count(F.lit(1)).alias("n_filas"),
        F.count_if(F.col("fecha_pago").isNull()).alias("n_impagos"),
        F.count_if(F.col("fecha_pago") > F.col("fecha_venc_pago")).alias("n_atrasados"),
    )
    paid = F.col("n_filas") - F.col("n_impagos")
    return monthly.withColumn(
        "tasa_atraso", F.when(paid > 0, F.col("n_atrasados").cast("double") / paid.cast("double"))
    )


def payment_load_lag(pago_atencion: DataFrame, late_after_days: int = 30) -> DataFrame:
    """How long after payment the rows are loaded, per payment month."""
    rows = pago_atencion.select(*PAYMENT_COLUMNS).where(F.col("fecha_pago").isNotNull()).dropDuplicates()
    late = F.timestamp_diff("MICROSECOND", F.col("fecha_pago"), F.col("fecha_carga")) > F.lit(
        late_after_days * 86_400_000_000
    )
    return rows.groupBy(month_start(F.col("fecha_pago")).alias("mes")).agg(
        F.count(F.lit(1)).alias("n_pagos"),
        F.count_if(late).alias("n_tardios"),
        F.max(whole_days(F.col("fecha_pago"), F.col("fecha_carga"))).cast("long").alias("max_retraso_dias"),
    )


def fine_quantiles(fines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the fines per speciality
    (rank error about 1/accuracy), with the exact count."""
    q = F.percentile_approx("monto_multa", [0.5, 0.9], accuracy)
    return fines.groupBy("especialidad_atencion").agg(
        F.count(F.lit(1)).alias("n_pagos"), q.alias("_q")
    ).select(
        "especialidad_atencion",
        "n_pagos",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
    )


def patient_roster(paciente: DataFrame, as_of) -> DataFrame:
    """Patients with composed id, untrimmed full name and age at ``as_of``."""
    return paciente.select(
        "pac_run",
        national_id(F.col("pac_run"), F.col("dv_run")).alias("run_paciente"),
        full_name(F.col("pnombre"), F.col("snombre"), F.col("apaterno"), F.col("amaterno")).alias(
            "nombre_paciente"
        ),
        completed_years(ntz(as_of), F.col("fecha_nacimiento")).alias("edad"),
    )


# -- entry points over stored tables ---------------------------------------


def _fines(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, root)
    return late_payment_fines(t.pago_atencion, t.atencion, t.paciente, t.especialidad, year)


def run_late_payment_fines(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return _fines(spark, root, year)


def run_daily_fine_rate(spark: SparkSession, root: str) -> DataFrame:
    return speciality_rates(Tables(spark, root).especialidad)


def run_late_payment_fines_backfill(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fines_backfill(t.pago_atencion, t.atencion, t.paciente, t.especialidad)


def run_fines_by_speciality(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return fines_by_speciality(_fines(spark, root, year))


def run_top_fined_patients(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return top_fined_patients(_fines(spark, root, year))


def run_late_fines_ordered_report(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return ordered_report(_fines(spark, root, year))


def run_senior_discount_by_payment(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, root)
    return senior_discounts(t.pago_atencion, t.atencion, t.paciente, year)


def run_late_payment_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    return late_share_by_month(Tables(spark, root).pago_atencion)


def run_payment_load_lag(spark: SparkSession, root: str) -> DataFrame:
    return payment_load_lag(Tables(spark, root).pago_atencion)


def run_approx_fine_quantiles(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return fine_quantiles(_fines(spark, root, year))


def run_patient_roster(spark: SparkSession, root: str, as_of="2025-07-01") -> DataFrame:
    return patient_roster(Tables(spark, root).paciente, as_of)
