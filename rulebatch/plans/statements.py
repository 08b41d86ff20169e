"""What each patient was billed, has paid and still owes at a cut-off date.

Bills are summed by visit before they meet the visits, and visits by patient before
they meet the patients, so neither a patient with many visits nor a wide patient row
is shuffled more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.functions.dates import ntz
from rulebatch.plans.fines import fines_backfill
from rulebatch.schemas import PAYMENT_COLUMNS
from rulebatch.sources.tables import Tables

DEFAULT_CUTOFF = "2025-07-01 00:00:00"
_SUMS = ("n_visitas", "facturado", "pagado", "vencido", "por_vencer", "sin_facturar", "multas")


def patient_statements(
    paciente: DataFrame, atencion: DataFrame, pago_atencion: DataFrame, especialidad: DataFrame, as_of=DEFAULT_CUTOFF
) -> DataFrame:
    """One row per patient, all sums 0 where there is nothing to sum.

    ``facturado`` = ``pagado`` + ``vencido`` (due and unpaid) + ``por_vencer``;
    ``sin_facturar`` is the cost of visits without a bill, ``multas`` the fines on
    bills paid late.
    """
    cutoff = ntz(as_of)
    visits = atencion.where(F.col("fecha_atencion") < cutoff)
    paid = F.coalesce(F.col("fecha_pago") <= cutoff, F.lit(False))
    due = F.col("fecha_venc_pago") < cutoff

    def billed(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("monto_a_cancelar")))

    bills = (
        pago_atencion.select(*PAYMENT_COLUMNS)
        .repartition("ate_id")
        .dropDuplicates()
        .groupBy("ate_id")
        .agg(
            F.sum("monto_a_cancelar").alias("facturado"),
            billed(paid).alias("pagado"),
            billed(~paid & due).alias("vencido"),
            billed(~paid & ~due).alias("por_vencer"),
            F.lit(True).alias("_billed"),
        )
    )
    totals = (
        visits.select("ate_id", "pac_run", "costo")
        .join(bills, "ate_id", "left")
        .groupBy("pac_run")
        .agg(
            F.count(F.lit(1)).alias("n_visitas"),
            *[F.sum(c).alias(c) for c in ("facturado", "pagado", "vencido", "por_vencer")],
            F.sum(F.when(F.col("_billed").isNull(), F.col("costo"))).alias("sin_facturar"),
        )
    )
    fined = fines_backfill(pago_atencion.where(F.col("fecha_pago") <= cutoff), visits, paciente, especialidad)
    fines = fined.groupBy("pac_run").agg(F.sum("monto_multa").alias("multas"))
    joined = paciente.select("pac_run").join(totals, "pac_run", "left").join(fines, "pac_run", "left")
    return joined.select("pac_run", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in _SUMS])


def run_patient_account_statement(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return patient_statements(t.paciente, t.atencion, t.pago_atencion, t.especialidad)
