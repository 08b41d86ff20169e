"""Input quality: repeated rows, dangling references and quarantines.

Counts of dangling references group the referring column before joining. Where
the rows themselves are wanted, visits meet the keys of specialities and doctors
directly, which are few enough for the planner to broadcast. For patients, which
are many, the unknown keys are found first, and the visits meet only those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.functions.dates import ntz
from rulebatch.operators.relational import flag_missing, with_match_flag
from rulebatch.schemas import INPUT_SCHEMAS, PAYMENT_COLUMNS
from rulebatch.sources.tables import Tables

DEFAULT_CUTOFF = "2025-07-01 00:00:00"

# Foreign keys checked by the input audit: (referring table, column,
# referenced table, referenced column).
REFERENCES = (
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


def table_audit(name: str, df: DataFrame) -> DataFrame:
    """Rows, repeated rows, repeated and NULL first-column keys of one table.

    Keys and row hashes are counted apart, so no task holds both. Whole rows are
    compared only for hashes that occur more than once, so collisions are harmless.
    """
    row_hash = F.xxhash64(*df.columns).alias("_hash")
    rows = F.coalesce(F.sum("n"), F.lit(0))
    counts = (
        df.groupBy(F.col(df.columns[0]).alias("_key"))
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            rows.alias("filas"),
            (rows - F.count(F.lit(1))).alias("clave_repetida"),
            F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("n"))), F.lit(0)).alias("clave_nula"),
        )
        .unpivot([], ["filas", "clave_repetida", "clave_nula"], "regla", "valor")
    )
    suspects = df.groupBy(row_hash).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash")
    repeated = (
        df.select("*", row_hash)
        .join(suspects, "_hash", "left_semi")
        .groupBy("_hash", *df.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("valor"))
        .select(F.lit("filas_repetidas").alias("regla"), "valor")
    )
    return counts.unionByName(repeated).select(F.lit(name).alias("tabla"), "regla", F.col("valor").cast("long"))


def reference_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Dangling and NULL references per foreign key.

    Both columns are put together and counted per value, so a value that a third of
    the rows share is one row after the shuffle, and a task holds each value once.
    """
    frames = []
    for table, col, target, target_col in REFERENCES:
        used = tables[table].select(F.col(col), F.lit(1).alias("n"))
        known = tables[target].select(F.col(target_col).alias(col), F.lit(0).alias("n")).where(F.col(col).isNotNull())
        marked = used.unionByName(known).groupBy(col).agg(F.sum("n").alias("n"), F.min("n").alias("least"))
        dangling = F.col(col).isNotNull() & (F.col("least") == 1)
        frames.append(
            marked.agg(
                F.coalesce(F.sum(F.when(dangling, F.col("n"))), F.lit(0)).alias(f"ref_{col}"),
                F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("n"))), F.lit(0)).alias(f"nulo_{col}"),
            )
            .unpivot([], [f"ref_{col}", f"nulo_{col}"], "regla", "valor")
            .select(F.lit(table).alias("tabla"), "regla", F.col("valor").cast("long"))
        )
    return reduce(DataFrame.unionByName, frames)


def input_audit(tables: dict[str, DataFrame]) -> DataFrame:
    per_table = [table_audit(name, tables[name]) for name in INPUT_SCHEMAS]
    return reduce(DataFrame.unionByName, per_table).unionByName(reference_audit(tables))


def visit_quarantine(
    atencion: DataFrame, paciente: DataFrame, especialidad: DataFrame, medico: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split visits into the clean table and the quarantined rows with the
    first failing check as ``motivo``."""
    marked = flag_missing(atencion, "pac_run", paciente, "pac_run", "_pac")
    marked = with_match_flag(marked, "esp_id", especialidad, "esp_id", "_esp")
    marked = with_match_flag(marked, "med_run", medico, "med_run", "_med")
    reason = (
        F.when(F.col("_pac") | F.col("pac_run").isNull(), F.lit("paciente_desconocido"))
        .when(~F.col("_esp"), F.lit("especialidad_desconocida"))
        .when(F.col("med_run").isNull(), F.lit("sin_medico"))
        .when(~F.col("_med"), F.lit("medico_desconocido"))
    )
    marked = marked.withColumn("motivo", reason)
    clean = marked.where(F.col("motivo").isNull()).select(*atencion.columns)
    quarantine = marked.where(F.col("motivo").isNotNull()).select(
        "ate_id", "pac_run", "med_run", "esp_id", "fecha_atencion", "motivo"
    )
    return clean, quarantine


def payment_orphans(pago_atencion: DataFrame, atencion: DataFrame) -> DataFrame:
    """Distinct payment rows whose visit does not exist."""
    payments = pago_atencion.select(*PAYMENT_COLUMNS).where(F.col("ate_id").isNotNull())
    return payments.join(atencion.select("ate_id"), "ate_id", "left_anti").dropDuplicates()


def payments_per_visit(pago_atencion: DataFrame, cutoff=None) -> DataFrame:
    """One row per visit with a payment row: paid amount and payment flags."""
    rows = pago_atencion.select(*PAYMENT_COLUMNS).dropDuplicates()
    paid = F.col("fecha_pago").isNotNull()
    aggs = [
        F.count_if(paid).alias("n_pagos"),
        F.sum(F.when(paid, F.col("monto_a_cancelar"))).alias("monto_pagado"),
    ]
    if cutoff is not None:
        aggs += [
            F.count_if(paid & (F.col("fecha_pago") <= ntz(cutoff))).alias("n_pagados_al_corte"),
            F.count_if(F.col("fecha_venc_pago") < ntz(cutoff)).alias("n_vencidos"),
        ]
    return rows.groupBy("ate_id").agg(*aggs)


def unpaid_visits(atencion: DataFrame, pago_atencion: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Visits before the cut-off without a payment made by then."""
    visits = atencion.select("ate_id", "pac_run", "fecha_atencion", "costo").where(
        F.col("fecha_atencion") < ntz(cutoff)
    )
    per_visit = payments_per_visit(pago_atencion, cutoff).withColumn("_billed", F.lit(True))
    joined = visits.join(per_visit, "ate_id", "left")
    return joined.where(F.coalesce(F.col("n_pagados_al_corte"), F.lit(0)) == 0).select(
        "ate_id",
        "pac_run",
        "fecha_atencion",
        "costo",
        F.coalesce(F.col("_billed"), F.lit(False)).alias("facturada"),
        F.coalesce(F.col("n_vencidos") > 0, F.lit(False)).alias("vencida"),
    )


def billing_by_speciality_year(atencion: DataFrame, pago_atencion: DataFrame) -> DataFrame:
    """Billed cost against paid amounts per speciality and visit year."""
    per_visit = payments_per_visit(pago_atencion)
    joined = atencion.select("ate_id", "esp_id", "fecha_atencion", "costo").join(per_visit, "ate_id", "left")
    totals = joined.groupBy("esp_id", F.year("fecha_atencion").alias("anno")).agg(
        F.count(F.lit(1)).alias("n_visitas"),
        F.sum("costo").cast("long").alias("costo_total"),
        F.count_if(F.col("n_pagos") > 0).alias("n_pagadas"),
        F.coalesce(F.sum("monto_pagado"), F.lit(0)).cast("long").alias("monto_pagado"),
    )
    return totals.select(
        "esp_id",
        F.col("anno").cast("int"),
        "n_visitas",
        "costo_total",
        "n_pagadas",
        "monto_pagado",
        (F.col("costo_total") - F.col("monto_pagado")).alias("monto_pendiente"),
    )


def run_input_constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return input_audit({name: t[name] for name in INPUT_SCHEMAS})


def run_visit_quarantine(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return visit_quarantine(t.atencion, t.paciente, t.especialidad, t.medico)[1]


def run_payment_dedup(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).pago_atencion.dropDuplicates()


def run_payment_orphans(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payment_orphans(t.pago_atencion, t.atencion)


def run_unpaid_visits(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    t = Tables(spark, root)
    return unpaid_visits(t.atencion, t.pago_atencion, cutoff)


def run_billing_by_speciality_year(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return billing_by_speciality_year(t.atencion, t.pago_atencion)
