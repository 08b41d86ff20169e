"""Posting a batch of loan payments to the installments still owed."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulebatch.functions.dates import ntz
from rulebatch.plans.deferral import LOAN, clean_installments
from rulebatch.schemas import INSTALLMENT_COLUMNS


class PostingResult(NamedTuple):
    table: DataFrame
    unused: DataFrame


def post_payments(payments: DataFrame, installments: DataFrame, as_of) -> PostingResult:
    """Fill each loan's installments, oldest due first, with the loan's money.

    ``payments`` holds ``nro_solic_credito`` and ``monto``; missing and negative amounts
    pay nothing, several payments to one loan are added up. ``table`` is the whole
    new installment table, ``unused`` the money of each loan beyond what it owes, also
    of loans without installments. The installments are shuffled once, by loan.
    """
    rows = clean_installments(installments).withColumn(
        "owed", F.greatest(F.col("valor_cuota") - F.coalesce("monto_pagado", F.lit(0)), F.lit(0))
    )
    money = payments.where("monto > 0").groupBy(LOAN).agg(F.sum("monto").alias("money"))
    earlier = Window.partitionBy(LOAN).orderBy("fecha_venc_cuota", "nro_cuota").rowsBetween(Window.unboundedPreceding, -1)
    left = F.coalesce("money", F.lit(0)) - F.coalesce(F.sum("owed").over(earlier), F.lit(0))
    posted = rows.join(money, LOAN, "left").withColumn("got", F.greatest(F.least("owed", left), F.lit(0)))
    paid = F.coalesce("monto_pagado", F.lit(0)) + F.col("got")
    changed = {"fecha_pago_cuota": ntz(as_of), "monto_pagado": paid, "saldo_por_pagar": F.col("valor_cuota") - paid}
    table = posted.select(
        *[F.when(F.col("got") > 0, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else c for c in INSTALLMENT_COLUMNS]
    )
    owed = rows.groupBy(LOAN).agg(F.sum("owed").alias("owed"))
    rest = F.col("money") - F.coalesce("owed", F.lit(0))
    unused = money.join(owed, LOAN, "left").select(LOAN, rest.alias("monto_sin_usar")).where("monto_sin_usar > 0")
    return PostingResult(table, unused)
