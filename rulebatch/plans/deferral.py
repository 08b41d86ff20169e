"""Loan installment deferral.

A request ``(nro_cliente, nro_solic_credito, cant_postergar)`` asks to append
``n`` monthly installments to a loan. The loan must belong to that customer,
have a known product and at least one installment. The new installments
continue the numbering of the highest-numbered one ("last"), fall due ``i``
months after it (a month-end stays a month-end, the time of day is kept) and
are worth ``last value * (1 + rate)`` rounded to whole pesos; the rate comes
from a word in the product name. If the customer took more than one credit in
the previous year, the last installment is also marked as paid (waived).

The job is a pure function from one installment snapshot to the next: it
never rewrites its own input, and requests that cannot be applied come out as
rejects with a reason instead of failing the batch.

Plan shape: every per-request lookup is a set-based join against the
requested keys only; the installment table is deduplicated and joined to the
accepted decisions once (both keyed by loan, so one shuffle of the big table),
and the new rows are generated from the decisions with ``explode(sequence)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.functions.dates import add_months_keep_end
from rulebatch.functions.numbers import round_to_pesos
from rulebatch.functions.rules import DeferralRates, deferral_rate
from rulebatch.operators.aggregates import last_row_per_key
from rulebatch.operators.positions import dense_positions
from rulebatch.operators.relational import one_row
from rulebatch.plans.loyalty import DEFAULT_AS_OF, previous_year_totals
from rulebatch.schemas import INSTALLMENT_COLUMNS
from rulebatch.session import checkpoint_dir
from rulebatch.sources.tables import Tables

LOAN = "nro_solic_credito"
REQUEST_COLUMNS = ["nro_cliente", LOAN, "cant_postergar"]


@dataclass(frozen=True)
class DeferralResult:
    """All outputs of one deferral batch."""

    table: DataFrame  # the whole new installment table
    new_rows: DataFrame  # installments the batch appends
    waived: DataFrame  # last installments marked as paid
    rejects: DataFrame  # requests not applied, with the reason
    decisions: DataFrame  # accepted requests with rate and waiver flag


def clean_installments(installments: DataFrame) -> DataFrame:
    """Installments with copies removed, clustered and sorted by loan.

    Hash-partitioning on the loan satisfies both the deduplication and the
    later joins on the loan, so the large table is shuffled once. Copies are
    neighbours once the rows are sorted, and the joins need that order anyway;
    a hash table of all rows would take a task's memory in addition.
    """
    rows = installments.select(*INSTALLMENT_COLUMNS).repartition(LOAN)
    others = [c for c in INSTALLMENT_COLUMNS if c != LOAN]
    copies = Window.partitionBy(LOAN, *others).orderBy(LOAN)
    return rows.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def check_requests(
    requests: DataFrame,
    credito_cliente: DataFrame,
    credito: DataFrame,
    installments: DataFrame,
    as_of=DEFAULT_AS_OF,
    rates: DeferralRates = DeferralRates(),
    labels: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split requests into accepted decisions and rejects.

    Decisions carry the loan's last installment, the rate and the waiver flag.
    Reasons: 'not_found' (no such loan for that customer, or its product is
    missing or unknown), 'no_installments', 'duplicate_request' (another request
    for the loan passes these checks too; none is preferred) and 'invalid_count'
    (missing or negative ``n``). Rejects keep the request columns in ``labels``.
    """
    requests = requests.select(*REQUEST_COLUMNS, *labels)
    owned = credito_cliente.select(LOAN, "nro_cliente", "cod_credito").join(
        credito.select("cod_credito", "nombre_credito"), "cod_credito", "inner"
    )
    wanted = requests.select(LOAN).dropDuplicates()
    last = last_row_per_key(
        installments.join(wanted, LOAN, "left_semi"), [LOAN], "nro_cuota"
    )
    repeat = (
        previous_year_totals(
            credito_cliente.join(requests.select("nro_cliente").dropDuplicates(), "nro_cliente", "left_semi"),
            as_of,
        )
        .select("nro_cliente", (F.col("n_creditos") > 1).alias("repetido"))
    )
    checked = (
        requests.join(owned.select(LOAN, "nro_cliente", "nombre_credito"), [LOAN, "nro_cliente"], "left")
        .join(last, LOAN, "left")
        .join(repeat, "nro_cliente", "left")
    )
    passes = F.col("nombre_credito").isNotNull() & F.col("nro_cuota").isNotNull()
    checked = checked.withColumn("_requests", F.count_if(passes).over(Window.partitionBy(LOAN)))
    reason = (
        F.when(F.col("nombre_credito").isNull(), F.lit("not_found"))
        .when(F.col("nro_cuota").isNull(), F.lit("no_installments"))
        .when(F.col("_requests") > 1, F.lit("duplicate_request"))
        .when(F.col("cant_postergar").isNull() | (F.col("cant_postergar") < 0), F.lit("invalid_count"))
    )
    checked = checked.withColumn("motivo", reason)
    rejects = checked.where(F.col("motivo").isNotNull()).select(*REQUEST_COLUMNS, *labels, "motivo")
    decisions = checked.where(F.col("motivo").isNull()).select(
        *REQUEST_COLUMNS,
        "nombre_credito",
        deferral_rate(F.col("nombre_credito"), F.col("cant_postergar"), rates).alias("tasa"),
        F.coalesce(F.col("repetido"), F.lit(False)).alias("repetido"),
        *[F.col(c).alias(f"last_{c}") for c in INSTALLMENT_COLUMNS if c != LOAN],
    )
    return decisions, rejects


def waived_rows(decisions: DataFrame) -> DataFrame:
    """The last installment of each repeat borrower's loan, marked as paid."""
    last = decisions.where(F.col("repetido"))
    return last.select(
        LOAN,
        F.col("last_nro_cuota").alias("nro_cuota"),
        F.col("last_fecha_venc_cuota").alias("fecha_venc_cuota"),
        F.col("last_valor_cuota").alias("valor_cuota"),
        F.col("last_fecha_venc_cuota").alias("fecha_pago_cuota"),
        F.col("last_valor_cuota").alias("monto_pagado"),
        F.lit(0).cast("long").alias("saldo_por_pagar"),
        F.col("last_cod_forma_pago").alias("cod_forma_pago"),
    )


def new_installments(decisions: DataFrame) -> DataFrame:
    """``n`` rows per decision; ``n = 0`` adds nothing. The value is the same
    for every new row: it is not compounded."""
    growing = decisions.where(F.col("cant_postergar") >= 1)
    expanded = growing.select("*", F.explode(F.sequence(F.lit(1), F.col("cant_postergar"))).alias("_i"))
    value = F.col("last_valor_cuota").cast("decimal(20,0)") * (F.lit(1) + F.col("tasa"))
    return expanded.select(
        LOAN,
        (F.col("last_nro_cuota") + F.col("_i")).cast("int").alias("nro_cuota"),
        add_months_keep_end(F.col("last_fecha_venc_cuota"), F.col("_i")).alias("fecha_venc_cuota"),
        round_to_pesos(value).alias("valor_cuota"),
        F.lit(None).cast("timestamp_ntz").alias("fecha_pago_cuota"),
        F.lit(None).cast("long").alias("monto_pagado"),
        F.lit(None).cast("long").alias("saldo_por_pagar"),
        F.lit(None).cast("int").alias("cod_forma_pago"),
    )


def apply_decisions(installments: DataFrame, decisions: DataFrame) -> DataFrame:
    """Installments with the waivers applied and the new rows added.

    Waivers and new rows are united before anything is written, so they land
    together or not at all.
    """
    # A loan has one decision at most, so the rows stay clustered by loan alone.
    marks = decisions.where(F.col("repetido")).select(LOAN, F.col("last_nro_cuota").alias("_waived"))
    marked = installments.join(marks, LOAN, "left")
    waive = F.coalesce(F.col("nro_cuota") == F.col("_waived"), F.lit(False))
    updated = marked.select(
        LOAN,
        "nro_cuota",
        "fecha_venc_cuota",
        "valor_cuota",
        F.when(waive, F.col("fecha_venc_cuota")).otherwise(F.col("fecha_pago_cuota")).alias("fecha_pago_cuota"),
        F.when(waive, F.col("valor_cuota")).otherwise(F.col("monto_pagado")).alias("monto_pagado"),
        F.when(waive, F.lit(0).cast("long")).otherwise(F.col("saldo_por_pagar")).alias("saldo_por_pagar"),
        "cod_forma_pago",
    )
    return updated.unionByName(new_installments(decisions))


def defer_installments(
    requests: DataFrame,
    credito_cliente: DataFrame,
    credito: DataFrame,
    installments: DataFrame,
    as_of=DEFAULT_AS_OF,
    rates: DeferralRates = DeferralRates(),
) -> DeferralResult:
    clean = clean_installments(installments)
    decisions, rejects = check_requests(requests, credito_cliente, credito, clean, as_of, rates)
    return DeferralResult(
        table=apply_decisions(clean, decisions),
        new_rows=new_installments(decisions),
        waived=waived_rows(decisions),
        rejects=rejects,
        decisions=decisions,
    )


def defer_repeatedly(
    requests: DataFrame,
    credito_cliente: DataFrame,
    credito: DataFrame,
    installments: DataFrame,
    rounds: int,
    as_of=DEFAULT_AS_OF,
    rates: DeferralRates = DeferralRates(),
) -> DataFrame:
    """Apply the same batch ``rounds`` times, each to the previous output.

    Deferral is not idempotent: each round starts from the new last
    installment, so numbers continue, values compound once per round and the
    waiver moves to the new last row. Only the accepted loans' installments
    go through the rounds; the rest of the table passes through once. Each
    round is checkpointed to the shared checkpoint folder to keep the plan
    short.
    """
    checkpoint_dir(requests.sparkSession)
    clean = clean_installments(installments)
    decisions, _ = check_requests(requests, credito_cliente, credito, clean, as_of, rates)
    accepted = decisions.select(*REQUEST_COLUMNS, "tasa", "repetido").checkpoint(eager=True)
    touched = clean.join(accepted.select(LOAN), LOAN, "left_semi")
    untouched = clean.join(accepted.select(LOAN), LOAN, "left_anti")
    current = touched
    for _ in range(rounds):
        last = last_row_per_key(current, [LOAN], "nro_cuota").select(
            LOAN, *[F.col(c).alias(f"last_{c}") for c in INSTALLMENT_COLUMNS if c != LOAN]
        )
        round_decisions = accepted.join(last, LOAN, "inner")
        current = apply_decisions(current, round_decisions).checkpoint(eager=True)
    return untouched.unionByName(current)


def deferred_loan_report(result: DeferralResult) -> DataFrame:
    """All installments of the accepted loans after the batch, numbered 1..N in
    loan and installment order."""
    rows = result.table.join(result.decisions.select(LOAN), LOAN, "left_semi")
    return dense_positions(rows, [F.col(LOAN), F.col("nro_cuota")], "posicion").select(
        "posicion", *INSTALLMENT_COLUMNS
    )


def batch_summary(requests: DataFrame, result: DeferralResult) -> DataFrame:
    """One row: requests, accepted requests, installments added, waivers."""
    return one_row(
        requests.agg(F.count(F.lit(1)).alias("n_solicitudes")),
        result.decisions.agg(
            F.count(F.lit(1)).alias("n_aceptadas"),
            F.coalesce(F.sum("cant_postergar"), F.lit(0)).cast("long").alias("n_cuotas_nuevas"),
            F.count_if(F.col("repetido")).alias("n_condonadas"),
        ),
    )


def rate_table(credito: DataFrame, counts=(1, 2, 3), rates: DeferralRates = DeferralRates()) -> DataFrame:
    """Deferral rate of every product for each number of deferred installments."""
    expanded = credito.select(
        "cod_credito", "nombre_credito", F.explode(F.array(*[F.lit(n) for n in counts])).alias("cant_postergar")
    )
    return expanded.select(
        "cod_credito",
        "nombre_credito",
        F.col("cant_postergar").cast("int"),
        deferral_rate(F.col("nombre_credito"), F.col("cant_postergar"), rates).alias("tasa"),
    )


def last_installments(installments: DataFrame) -> DataFrame:
    """The whole highest-numbered installment row of every loan."""
    return last_row_per_key(installments.select(*INSTALLMENT_COLUMNS), [LOAN], "nro_cuota")


# -- entry points over stored tables ---------------------------------------


def run_deferral(spark: SparkSession, root: str, requests: DataFrame, as_of=DEFAULT_AS_OF) -> DeferralResult:
    t = Tables(spark, root)
    return defer_installments(requests, t.credito_cliente, t.credito, t.cuota_credito_cliente, as_of)


def run_deferral_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    return rate_table(Tables(spark, root).credito)


def run_last_installment_per_loan(spark: SparkSession, root: str) -> DataFrame:
    return last_installments(Tables(spark, root).cuota_credito_cliente)
