"""Community-service placement of doctors, and the visit reports around it.

Every doctor with fewer visits in the reporting year than the busiest one
is assigned a placement chosen by the hospital unit (and, for some units, by
the number of visits) plus an institutional e-mail address. The top count
also counts visits whose doctor is unknown or missing, so all doctors tied
at the top are left out, and a year without visits assigns nobody.

Plan shape: visits of the year are counted per doctor first (map-side
partial counts absorb the one very busy doctor); the top count is a scalar
subquery over those counts, not a join; the counts are left-joined to the
doctors, which are inner-joined to the small unit table. Ids 1..N come from
a range-partitioned numbering, not a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.functions.dates import in_calendar_year, month_start
from rulebatch.functions.rules import PlacementRules, institutional_email, placement
from rulebatch.functions.text import full_name, national_id
from rulebatch.operators.aggregates import max_group_count
from rulebatch.operators.positions import dense_positions
from rulebatch.schemas import COMMUNITY_SERVICE_MAX_VISITS, COMMUNITY_SERVICE_WIDTHS
from rulebatch.sources.tables import Tables

DEFAULT_YEAR = 2024
SERVICE_COLUMNS = [
    "id_med_scomun",
    "unidad",
    "run_medico",
    "nombre_medico",
    "correo_institucional",
    "total_aten_medicas",
    "destinacion",
]


def visit_counts(atencion: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Visits per ``med_run`` value in the year; NULL doctors form one group."""
    return (
        atencion.where(in_calendar_year(F.col("fecha_atencion"), year))
        .groupBy("med_run")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_visit_count(counts: DataFrame) -> DataFrame:
    """One row ``max_aten``: the highest count of any group, 0 without visits."""
    return max_group_count(counts, "n", "max_aten")


def doctors_with_counts(medico: DataFrame, counts: DataFrame, unidad: DataFrame | None) -> DataFrame:
    doctors = medico
    if unidad is not None:
        doctors = doctors.join(unidad.withColumnRenamed("nombre", "unidad"), "uni_id", "inner")
    known = counts.where(F.col("med_run").isNotNull())
    return doctors.join(known, "med_run", "left").withColumn(
        "total", F.coalesce(F.col("n"), F.lit(0)).cast("long")
    )


def doctor_visit_counts(medico: DataFrame, atencion: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every doctor with its visits in the year (0 if none)."""
    return doctors_with_counts(medico, visit_counts(atencion, year), None).select(
        "med_run", F.col("total").alias("total_aten")
    )


def doctor_placement(
    medico: DataFrame,
    unidad: DataFrame,
    atencion: DataFrame,
    year: int = DEFAULT_YEAR,
    rules: PlacementRules = PlacementRules(),
) -> DataFrame:
    """The placement every doctor with a known unit would get, no threshold."""
    rows = doctors_with_counts(medico, visit_counts(atencion, year), unidad)
    return rows.select(
        "med_run",
        "unidad",
        F.col("total").alias("total_aten"),
        placement(F.col("unidad"), F.col("total"), rules).alias("destinacion"),
    )


def doctor_directory(
    medico: DataFrame, unidad: DataFrame, rules: PlacementRules = PlacementRules()
) -> DataFrame:
    """Doctors with a known unit: composed id, untrimmed name and e-mail."""
    doctors = medico.join(unidad.withColumnRenamed("nombre", "unidad"), "uni_id", "inner")
    return doctors.select("med_run", *_identity_columns(rules))


def _identity_columns(rules: PlacementRules):
    return [
        "unidad",
        national_id(F.col("med_run"), F.col("dv_run")).alias("run_medico"),
        full_name(F.col("pnombre"), F.col("snombre"), F.col("apaterno"), F.col("amaterno")).alias(
            "nombre_medico"
        ),
        institutional_email(F.col("unidad"), F.col("apaterno"), F.col("telefono"), rules).alias(
            "correo_institucional"
        ),
    ]


def community_service(
    medico: DataFrame,
    unidad: DataFrame,
    atencion: DataFrame,
    year: int = DEFAULT_YEAR,
    rules: PlacementRules = PlacementRules(),
) -> DataFrame:
    """The community-service table: doctors below the top visit count."""
    counts = visit_counts(atencion, year)
    top = top_visit_count(counts)
    rows = doctors_with_counts(medico, counts, unidad).where(F.col("total") < top.scalar())
    assigned = rows.select(
        "med_run",
        "apaterno",
        *_identity_columns(rules),
        F.col("total").alias("total_aten_medicas"),
        placement(F.col("unidad"), F.col("total"), rules).alias("destinacion"),
    )
    order = [F.col("unidad").asc_nulls_last(), F.col("apaterno").asc_nulls_last(), F.col("med_run").asc_nulls_last()]
    return dense_positions(assigned, order, "id_med_scomun").select(*SERVICE_COLUMNS)


def service_audit(service: DataFrame) -> DataFrame:
    """Rows breaking each rule of the declared target table (widths in
    characters, five-digit visit count, no NULLs, unique id); every rule is
    listed, with 0 when nothing breaks it."""
    checks = {f"{col}_{width}": F.length(F.col(col)) > width for col, width in COMMUNITY_SERVICE_WIDTHS.items()}
    checks["run_15"] = checks.pop("run_medico_15")
    checks["nombre_50"] = checks.pop("nombre_medico_50")
    checks["correo_25"] = checks.pop("correo_institucional_25")
    checks["total_5_digitos"] = F.col("total_aten_medicas") > COMMUNITY_SERVICE_MAX_VISITS
    any_null = None
    for col in SERVICE_COLUMNS:
        cond = F.col(col).isNull()
        any_null = cond if any_null is None else any_null | cond
    checks["no_nulos"] = any_null
    counts = service.agg(
        *[F.count_if(cond).alias(name) for name, cond in checks.items()],
        (F.count(F.lit(1)) - F.count_distinct("id_med_scomun")).alias("id_unico"),
    )
    names = list(checks) + ["id_unico"]
    return counts.select(*[F.col(n).cast("long").alias(n) for n in names]).unpivot(
        [], names, "regla", "violaciones"
    )


def service_by_unit(service: DataFrame) -> DataFrame:
    return service.groupBy("unidad", "destinacion").agg(
        F.count(F.lit(1)).alias("n_medicos"),
        F.sum("total_aten_medicas").cast("long").alias("total_aten"),
    )


def run_summary(atencion: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row: the year, its visits and the top visit count of any doctor."""
    counts = visit_counts(atencion, year)
    return counts.agg(
        F.lit(year).cast("int").alias("anno"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_visitas"),
        F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("max_aten"),
    )


# -- visit reports -------------------------------------------------------------


def visits_by_unit_month(atencion: DataFrame, medico: DataFrame, unidad: DataFrame) -> DataFrame:
    """Visits and cost per unit of the attending doctor and month.

    Visits are first reduced to one row per doctor and month, so the join to
    the doctors carries no skew; unknown doctors and units fall in the NULL
    unit group.
    """
    per_doctor = atencion.groupBy("med_run", month_start(F.col("fecha_atencion")).alias("mes")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("costo").alias("costo")
    )
    units = medico.select("med_run", "uni_id").join(
        unidad.select("uni_id", F.col("nombre").alias("unidad")), "uni_id", "inner"
    )
    return (
        per_doctor.join(units, "med_run", "left")
        .groupBy("uni_id", "mes")
        .agg(
            F.first("unidad").alias("unidad"),
            F.sum("n").cast("long").alias("n_visitas"),
            F.sum("costo").cast("long").alias("costo_total"),
        )
    )


def visits_by_doctor_month(atencion: DataFrame) -> DataFrame:
    return atencion.groupBy("med_run", month_start(F.col("fecha_atencion")).alias("mes")).agg(
        F.count(F.lit(1)).alias("n_visitas"),
        F.count_distinct("pac_run").alias("n_pacientes"),
        F.sum("costo").cast("long").alias("costo_total"),
    )


def patient_visit_history(atencion: DataFrame) -> DataFrame:
    """One row per patient.

    A patient's specialities and doctors are few enough for a set; counting them as
    distinct values would put three rows for each visit into a task's memory.
    """
    return atencion.groupBy("pac_run").agg(
        F.count(F.lit(1)).alias("n_visitas"),
        F.min("fecha_atencion").alias("primera"),
        F.max("fecha_atencion").alias("ultima"),
        F.size(F.collect_set("esp_id")).cast("long").alias("n_especialidades"),
        F.size(F.collect_set("med_run")).cast("long").alias("n_medicos"),
        F.sum("costo").cast("long").alias("costo_total"),
    )


def speciality_monthly_visits(atencion: DataFrame, especialidad: DataFrame) -> DataFrame:
    monthly = atencion.groupBy("esp_id", month_start(F.col("fecha_atencion")).alias("mes")).agg(
        F.count(F.lit(1)).alias("n_visitas"), F.count_distinct("pac_run").alias("n_pacientes")
    )
    return monthly.join(especialidad, "esp_id", "left").select(
        "esp_id", "mes", "nombre", "n_visitas", "n_pacientes"
    )


def approx_distinct_patients(atencion: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct patients per speciality from a HyperLogLog++ sketch (relative
    standard deviation ``rsd``), with the exact visit count."""
    return atencion.groupBy("esp_id").agg(
        F.approx_count_distinct("pac_run", rsd).cast("double").alias("n_pacientes_aprox"),
        F.count(F.lit(1)).alias("n_visitas"),
    )


def visit_count_quantiles(
    medico: DataFrame, unidad: DataFrame, atencion: DataFrame, year: int = DEFAULT_YEAR, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of per-doctor visit counts in
    each unit (doctors without visits count 0)."""
    rows = doctors_with_counts(medico, visit_counts(atencion, year), unidad)
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return rows.groupBy("uni_id").agg(
        F.first("unidad").alias("unidad"), F.count(F.lit(1)).alias("n_medicos"), q.alias("_q")
    ).select(
        "uni_id",
        "unidad",
        "n_medicos",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
    )


# -- entry points over stored tables ---------------------------------------


def run_community_service_assignment(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, root)
    return community_service(t.medico, t.unidad, t.atencion, year)


def run_doctor_visit_counts(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, root)
    return doctor_visit_counts(t.medico, t.atencion, year)


def run_clinic_run_summary(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return run_summary(Tables(spark, root).atencion, year)


def run_doctor_placement(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, root)
    return doctor_placement(t.medico, t.unidad, t.atencion, year)


def run_community_service_audit(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return service_audit(run_community_service_assignment(spark, root, year))


def run_community_service_by_unit(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return service_by_unit(run_community_service_assignment(spark, root, year))


def run_doctor_directory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return doctor_directory(t.medico, t.unidad)


def run_visits_by_unit_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return visits_by_unit_month(t.atencion, t.medico, t.unidad)


def run_visits_by_doctor_month(spark: SparkSession, root: str) -> DataFrame:
    return visits_by_doctor_month(Tables(spark, root).atencion)


def run_patient_visit_history(spark: SparkSession, root: str) -> DataFrame:
    return patient_visit_history(Tables(spark, root).atencion)


def run_speciality_monthly_visits(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return speciality_monthly_visits(t.atencion, t.especialidad)


def run_approx_distinct_patients_by_speciality(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_patients(Tables(spark, root).atencion)


def run_approx_doctor_visit_quantiles(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, root)
    return visit_count_quantiles(t.medico, t.unidad, t.atencion, year)
