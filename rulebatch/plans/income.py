"""What customers still have to pay in each month, kept current from changes alone.

The calendar is never counted again from the whole installment table. The difference of
two snapshots lists every installment added, removed or changed; the old values leave
the calendar and the new ones enter it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebatch.plans.deferral import LOAN, clean_installments
from rulebatch.schemas import INSTALLMENT_COLUMNS

_COUNTS = ["n_cuotas", "n_deudas", "monto"]


class CalendarUpdate(NamedTuple):
    calendar: DataFrame
    changes: DataFrame


def installment_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Installments that differ between two snapshots, with all old and new values.

    ``antes`` is NULL for an added installment, ``despues`` for a removed one.
    """
    keys = [LOAN, "nro_cuota"]
    values = F.struct(*[c for c in INSTALLMENT_COLUMNS if c not in keys])
    before = clean_installments(old).select(*keys, values.alias("antes"))
    after = clean_installments(new).select(*keys, values.alias("despues"))
    return before.join(after, keys, "full").where(~F.col("antes").eqNullSafe(F.col("despues")))


def _signed(sign: int, row: Column) -> Column:
    owed = F.greatest(row["valor_cuota"] - F.coalesce(row["monto_pagado"], F.lit(0)), F.lit(0))
    return F.struct(
        F.trunc(row["fecha_venc_cuota"].cast("date"), "month").alias("mes"),
        F.lit(sign).cast("long").alias("n_cuotas"),
        F.when(owed > 0, sign).otherwise(0).cast("long").alias("n_deudas"),
        (sign * owed).alias("monto"),
    )


def _summed(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy("mes").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    return totals.where("n_cuotas > 0")


def income_calendar(installments: DataFrame) -> DataFrame:
    """Per due month: installments, those that still owe money, and how much."""
    row = F.struct(*INSTALLMENT_COLUMNS)
    return _summed(clean_installments(installments).select(_signed(1, row).alias("s")).select("s.*"))


def apply_changes(calendar: DataFrame, changes: DataFrame) -> DataFrame:
    """The calendar after these changes."""
    parts = F.array(
        F.when(F.col("antes").isNotNull(), _signed(-1, F.col("antes"))),
        F.when(F.col("despues").isNotNull(), _signed(1, F.col("despues"))),
    )
    moved = changes.select(F.explode(F.array_compact(parts)).alias("s")).select("s.*")
    return _summed(calendar.unionByName(moved))


def update_calendar(calendar: DataFrame, old: DataFrame, new: DataFrame) -> CalendarUpdate:
    """Bring a calendar of the snapshot ``old`` up to date with ``new``."""
    changes = installment_changes(old, new)
    return CalendarUpdate(apply_changes(calendar, changes), changes)


def compare_calendars(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per month in which an installment of either calendar falls due."""
    zero = F.lit(0).cast("long")
    before = old.select("mes", F.col("n_deudas").alias("n_antes"), F.col("monto").alias("monto_antes"),
                        zero.alias("n_despues"), zero.alias("monto_despues"))
    after = new.select("mes", zero.alias("n_antes"), zero.alias("monto_antes"),
                       F.col("n_deudas").alias("n_despues"), F.col("monto").alias("monto_despues"))
    names = before.columns[1:]
    return before.unionByName(after).groupBy("mes").agg(*[F.sum(c).alias(c) for c in names])
