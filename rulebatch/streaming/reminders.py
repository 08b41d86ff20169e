"""Reminders for visits that nobody has paid for, from visits and payments as streams.

Visits and payments arrive in any order, payments sometimes months late. The state holds
one row per visit with what is known so far: the visit itself and the moment from which it
was known to be paid. All of it are maxima and minima, so the order of arrival, repeated
rows and a batch that is run again change nothing. Reminders follow from that row. A
payment that arrives late therefore takes back those that it would have prevented.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rulebatch.functions.dates import ntz
from rulebatch.plans.loyalty import DEFAULT_AS_OF
from rulebatch.sources.tables import table_path
from rulebatch.streaming.epoch_log import EpochLog
from rulebatch.streaming.jobs import read_stream, replay_folders, start_logged

DAYS = (30, 60, 90)

VISIT_SCHEMA = T.StructType(
    [
        T.StructField("ate_id", T.LongType()), T.StructField("fecha_atencion", T.TimestampNTZType()),
        T.StructField("pac_run", T.LongType()), T.StructField("costo", T.LongType()),
        T.StructField("pagado_desde", T.TimestampNTZType()),
    ]
)


def visits_log(out: str) -> EpochLog:
    return EpochLog(out, VISIT_SCHEMA, ["ate_id"])


def start_payment_reminders(spark: SparkSession, visits: str, payments: str, out: str, checkpoint: str,
                            files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the payment state of every visit; a restart goes on from the checkpoint."""
    log = visits_log(out)
    log.initialise(spark)
    seen = read_stream(spark, visits, "atencion", files_per_batch).select("ate_id", "fecha_atencion", "pac_run", "costo")
    paid = read_stream(spark, payments, "pago_atencion", files_per_batch).where("fecha_pago IS NOT NULL")
    events = seen.unionByName(paid.select("ate_id", F.col("fecha_carga").alias("pagado_desde")), allowMissingColumns=True)
    known = events.groupBy("ate_id").agg(
        *[F.max(c).alias(c) for c in ("fecha_atencion", "pac_run", "costo")], F.min("pagado_desde").alias("pagado_desde")
    )
    return start_logged(known, log, checkpoint, available_now=available_now)


def settled_reminders(spark: SparkSession, out: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per visit and number of days after which it wasn't known to be paid."""
    visits = visits_log(out).current(spark).where("fecha_atencion IS NOT NULL")
    due = visits.withColumn("dias", F.explode(F.array(*map(F.lit, DAYS))))
    due = due.withColumn("fecha_aviso", F.col("fecha_atencion") + F.make_dt_interval("dias"))
    unpaid = F.col("pagado_desde").isNull() | (F.col("pagado_desde") > F.col("fecha_aviso"))
    return due.where(unpaid & (F.col("fecha_aviso") <= ntz(as_of))).select("ate_id", "dias", "fecha_aviso", "pac_run", "costo")


def run_payment_reminders_stream(spark: SparkSession, root: str) -> DataFrame:
    out, checkpoint = replay_folders(spark, "payment_reminders")
    start_payment_reminders(spark, table_path(root, "atencion"), table_path(root, "pago_atencion"), out, checkpoint).awaitTermination()
    return settled_reminders(spark, out)
