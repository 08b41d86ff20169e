"""How loans move between states of arrears from month to month, and what that costs.

An installment is open on the first of every month up to the month of its payment.
So one row per loan and payment month, with the earliest due date and the value of
the installments paid then, tells a loan's state on any date. A loan has at most one
such row for each month of the report, however many installments it has.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.functions.dates import ntz, to_date_value, whole_days
from rulebatch.plans.deferral import LOAN, clean_installments
from rulebatch.plans.loyalty import DEFAULT_AS_OF
from rulebatch.sources.tables import Tables

FIRST_MONTH, LAST_MONTH = date(2020, 1, 1), date(2025, 6, 1)
#: Most whole days overdue of each state; more are 'sobre_90'.
STATES = (("hasta_30", 30), ("hasta_60", 60), ("hasta_90", 90))


def arrears_state(due: Column, at: Column) -> Column:
    """State at ``at`` of a loan with open installments, the earliest due at ``due``."""
    days = whole_days(due, at)
    state = F.when(due >= at, "al_dia")
    for name, most in STATES:
        state = state.when(days <= most, name)
    return state.otherwise("sobre_90")


def delinquency_migration(
    credito_cliente: DataFrame, installments: DataFrame, first: date = FIRST_MONTH, last: date = LAST_MONTH
) -> DataFrame:
    """Loans and their open value by month, state on its first day and state a month later.

    Loans granted before the month with something open on its first day count.
    """

    def number(day: Column) -> Column:
        return ((F.year(day) - first.year) * 12 + F.month(day) - first.month).cast("int")

    end = (last.year - first.year) * 12 + last.month - first.month + 1
    paid = F.least(F.coalesce(number(F.col("fecha_pago_cuota")), F.lit(end)), F.lit(end))
    by_month = (
        clean_installments(installments)
        .withColumn("until", paid)
        .where("until >= 0")
        .groupBy(LOAN, "until")
        .agg(F.min("fecha_venc_cuota").alias("due"), F.sum("valor_cuota").alias("value"))
    )
    loans = by_month.groupBy(LOAN).agg(F.collect_list(F.struct("until", "due", "value")).alias("parts"))
    granted = credito_cliente.select(LOAN, F.greatest(number(F.col("fecha_otorga_cred")) + 1, F.lit(0)).alias("from"))
    to = F.least(F.array_max("parts.until"), F.lit(end - 1))
    months = (
        loans.join(granted, LOAN)
        .withColumn("to", to)
        .where(F.col("from") <= F.col("to"))
        .select("parts", F.explode(F.sequence("from", "to")).alias("month"))
    )
    now = F.filter("parts", lambda p: p["until"] >= F.col("month"))
    later = F.filter("parts", lambda p: p["until"] > F.col("month"))
    start = F.add_months(F.lit(first), F.col("month"))
    moved = months.select(
        start.alias("mes"),
        F.add_months(start, 1).cast("timestamp_ntz").alias("next"),
        F.array_min(F.transform(now, lambda p: p["due"])).alias("due"),
        F.array_min(F.transform(later, lambda p: p["due"])).alias("next_due"),
        F.aggregate(now, F.lit(0).cast("long"), lambda total, p: total + p["value"]).alias("value"),
    )
    final = F.when(F.col("next_due").isNull(), "pagado").otherwise(arrears_state(F.col("next_due"), F.col("next")))
    return moved.groupBy(
        "mes",
        arrears_state(F.col("due"), F.col("mes").cast("timestamp_ntz")).alias("estado_inicial"),
        final.alias("estado_final"),
    ).agg(F.count(F.lit(1)).alias("n_creditos"), F.sum("value").alias("valor_abierto"))


def loss_chances(moves: DataFrame, months: int = 12) -> dict[str, float]:
    """Chance of a loan in each state to be over 90 days behind after so many months.

    ``moves`` are rows of :func:`delinquency_migration`. Their sums, at most one for each
    pair of states, are all that reaches the driver. Paid loans and those over 90 days
    behind stay as they are, and so do loans in a state that nobody was seen leaving.
    """
    counts = moves.groupBy("estado_inicial", "estado_final").agg(F.sum("n_creditos").alias("n")).collect()
    chances = {name: 0.0 for name in ("al_dia", *(name for name, _ in STATES))} | {"pagado": 0.0, "sobre_90": 1.0}
    seen = {name: sum(r.n for r in counts if r.estado_inicial == name) for name in chances}
    for _ in range(months):
        chances = {
            name: sum(r.n * chances[r.estado_final] for r in counts if r.estado_inicial == name) / seen[name]
            if seen[name] and name not in ("pagado", "sobre_90")
            else chance
            for name, chance in chances.items()
        }
    return chances


def loss_provision(credito_cliente: DataFrame, installments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What to set aside for each loan that still has open installments on ``as_of``.

    ``as_of`` is the first of a month; the chances are those of the twelve months before.
    """
    day = to_date_value(as_of)
    before = day.year * 12 + day.month - 2
    last = date(before // 12, before % 12 + 1, 1)
    chances = loss_chances(delinquency_migration(credito_cliente, installments, date(day.year - 1, day.month, 1), last))
    still_open = (
        clean_installments(installments)
        .where(F.col("fecha_pago_cuota").isNull() | (F.col("fecha_pago_cuota") >= ntz(as_of)))
        .groupBy(LOAN)
        .agg(F.min("fecha_venc_cuota").alias("due"), F.sum("valor_cuota").alias("valor_abierto"))
    )
    granted = credito_cliente.where(F.col("fecha_otorga_cred") < ntz(as_of)).select(LOAN)
    known = F.create_map(*[F.lit(part) for pair in chances.items() for part in pair])
    rows = granted.join(still_open, LOAN).withColumn("estado", arrears_state(F.col("due"), ntz(as_of)))
    rows = rows.select(LOAN, "estado", "valor_abierto", known[F.col("estado")].alias("probabilidad"))
    return rows.withColumn("provision", F.col("valor_abierto") * F.col("probabilidad"))


def run_loan_loss_provision(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return loss_provision(t.credito_cliente, t.cuota_credito_cliente)


def run_loan_delinquency_migration(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return delinquency_migration(t.credito_cliente, t.cuota_credito_cliente)
