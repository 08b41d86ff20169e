"""Credit portfolio reports over customers, credits and installments.

All of them aggregate a fact table by its own key before any join, so a
customer holding many credits is reduced map-side and joins to the code
tables are broadcast by the planner (their scans are tiny).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.functions.dates import ntz, whole_days
from rulebatch.plans.deferral import clean_installments
from rulebatch.schemas import INSTALLMENT_COLUMNS
from rulebatch.sources.tables import Tables

DEFAULT_CUTOFF = "2025-07-01 00:00:00"
LOAN = "nro_solic_credito"


def customer_credit_history(credito_cliente: DataFrame) -> DataFrame:
    return credito_cliente.groupBy("nro_cliente").agg(
        F.count(F.lit(1)).alias("n_creditos"),
        F.sum("monto_solicitado").cast("long").alias("monto_total"),
        F.min("fecha_otorga_cred").alias("primera"),
        F.max("fecha_otorga_cred").alias("ultima"),
        F.count_distinct("cod_credito").alias("n_productos"),
    )


def portfolio_by_product_year(credito_cliente: DataFrame, credito: DataFrame) -> DataFrame:
    totals = credito_cliente.groupBy("cod_credito", F.year("fecha_otorga_cred").alias("anno")).agg(
        F.count(F.lit(1)).alias("n_creditos"),
        F.sum("monto_solicitado").cast("long").alias("monto_total"),
        F.count_if(F.col("monto_solicitado").isNull()).alias("n_sin_monto"),
    )
    return totals.join(credito, "cod_credito", "left").select(
        "cod_credito", F.col("anno").cast("int"), "nombre_credito", "n_creditos", "monto_total", "n_sin_monto"
    )


def installment_status(cuotas: DataFrame) -> DataFrame:
    """Per loan: distinct installments, paid ones, open balance, highest
    number and latest due date.

    Partitioning once by loan serves both the removal of copies and the
    per-loan aggregate, so the table is shuffled a single time.
    """
    distinct = cuotas.select(*INSTALLMENT_COLUMNS).repartition(LOAN).dropDuplicates()
    return distinct.groupBy(LOAN).agg(
        F.count(F.lit(1)).alias("n_cuotas"),
        F.count_if(F.col("fecha_pago_cuota").isNotNull()).alias("n_pagadas"),
        F.coalesce(F.sum("saldo_por_pagar"), F.lit(0)).cast("long").alias("saldo_total"),
        F.max("nro_cuota").alias("max_cuota"),
        F.max("fecha_venc_cuota").alias("ultimo_venc"),
    )


def overdue_installments(cuotas: DataFrame, credito_cliente: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Unpaid installments due before ``cutoff`` with whole days overdue and
    the borrower (NULL for an unknown loan)."""
    due = (
        cuotas.select(*INSTALLMENT_COLUMNS)
        .where(F.col("fecha_pago_cuota").isNull() & (F.col("fecha_venc_cuota") < ntz(cutoff)))
        .dropDuplicates()
    )
    return due.join(credito_cliente.select(LOAN, "nro_cliente"), LOAN, "left").select(
        LOAN,
        "nro_cuota",
        "nro_cliente",
        "fecha_venc_cuota",
        whole_days(F.col("fecha_venc_cuota"), ntz(cutoff)).cast("long").alias("dias_mora"),
        "valor_cuota",
        "saldo_por_pagar",
    )


def credit_orphans(credito_cliente: DataFrame, cliente: DataFrame, credito: DataFrame) -> DataFrame:
    """Credits of an unknown customer, or with a missing or unknown product."""
    with_customer = credito_cliente.join(
        cliente.select("nro_cliente", F.lit(True).alias("_cliente")), "nro_cliente", "left"
    )
    flagged = with_customer.join(
        credito.select("cod_credito", F.lit(True).alias("_producto")), "cod_credito", "left"
    )
    known_customer = F.coalesce(F.col("_cliente"), F.lit(False))
    known_product = F.coalesce(F.col("_producto"), F.lit(False))
    return flagged.where(~known_customer | ~known_product).select(
        LOAN,
        "nro_cliente",
        "cod_credito",
        F.when(~known_customer, F.lit("unknown_customer")).otherwise(F.lit("unknown_product")).alias("motivo"),
    )


def schedule_faults(credito_cliente: DataFrame, installments: DataFrame) -> DataFrame:
    """Loans whose installments would mislead a deferral, one row per fault.

    A deferral continues from the highest-numbered installment. 'sin_cuotas': there
    is none; 'numeracion': numbers missing from 1 to the highest, or below 1;
    'fecha_final': installments due after the highest-numbered one; 'saldo':
    balances that differ from value minus payment.
    """
    rows = clean_installments(installments)
    last = rows.groupBy(LOAN).agg(F.max_by("fecha_venc_cuota", "nro_cuota").alias("_last_due"))
    balance = F.col("valor_cuota") - F.coalesce("monto_pagado", F.lit(0))
    low = F.count_if(F.col("nro_cuota") < 1)
    counts = (
        rows.join(last, LOAN)
        .groupBy(LOAN)
        .agg(
            (F.greatest(F.max("nro_cuota"), F.lit(0)) - F.count(F.lit(1)) + 2 * low).alias("numeracion"),
            F.count_if(F.col("fecha_venc_cuota") > F.col("_last_due")).alias("fecha_final"),
            F.count_if(F.col("saldo_por_pagar") != balance).alias("saldo"),
        )
    )
    faults = counts.unpivot(LOAN, ["numeracion", "fecha_final", "saldo"], "falla", "n_casos").where("n_casos > 0")
    without = credito_cliente.select(LOAN).join(rows.select(LOAN), LOAN, "left_anti").dropDuplicates()
    return without.select(LOAN, F.lit("sin_cuotas").alias("falla"), F.lit(0).cast("long").alias("n_casos")).unionByName(faults)


def run_installment_schedule_faults(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return schedule_faults(t.credito_cliente, t.cuota_credito_cliente)


def run_customer_credit_history(spark: SparkSession, root: str) -> DataFrame:
    return customer_credit_history(Tables(spark, root).credito_cliente)


def run_credit_portfolio_by_product_year(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return portfolio_by_product_year(t.credito_cliente, t.credito)


def run_installment_status_by_credit(spark: SparkSession, root: str) -> DataFrame:
    return installment_status(Tables(spark, root).cuota_credito_cliente)


def run_overdue_installments(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    t = Tables(spark, root)
    return overdue_installments(t.cuota_credito_cliente, t.credito_cliente, cutoff)


def run_credit_orphans(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return credit_orphans(t.credito_cliente, t.cliente, t.credito)


def run_installment_dedup(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).cuota_credito_cliente.select(*INSTALLMENT_COLUMNS).dropDuplicates()
