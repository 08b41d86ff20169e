"""Streaming jobs: visit counts, daily visits, loyalty points and fines.

Each ``start_*`` function starts a query over a folder of Parquet files and
returns the running ``StreamingQuery``; each ``settled_*`` function reads
the result table. The ``run_*`` functions replay a stored table as a stream
to completion (``availableNow``) under the session's shared checkpoint
folder and return the settled result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rulebatch.functions.dates import in_previous_year
from rulebatch.functions.rules import FineRules, LoyaltyRules
from rulebatch.operators.relational import upsert_by_key
from rulebatch.plans import fines as fine_plans
from rulebatch.plans import loyalty
from rulebatch.schemas import INPUT_SCHEMAS
from rulebatch.session import checkpoint_dir
from rulebatch.sources.tables import Tables, table_path
from rulebatch.streaming.epoch_log import EpochLog

L, I, D = T.LongType(), T.IntegerType(), T.DateType()


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = path.rstrip("/")
    # As a pattern, a path is accepted whether it names one file or a folder of them.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def start_logged(frame: DataFrame, log: EpochLog, checkpoint: str, handler=None, mode: str = "update",
           available_now: bool = True) -> StreamingQuery:
    """Start a query whose batches land in ``log``."""
    handler = handler or (lambda batch, epoch_id: log.write(batch, epoch_id))
    writer = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# -- visits per doctor and year -------------------------------------------------

DOCTOR_COUNTS_SCHEMA = T.StructType(
    [T.StructField("med_run", L), T.StructField("anno", I), T.StructField("n_visitas", L)]
)


def doctor_counts_log(out: str) -> EpochLog:
    return EpochLog(out, DOCTOR_COUNTS_SCHEMA, ["med_run", "anno"])


def start_doctor_visit_counts(spark, source: str, out: str, checkpoint: str, files_per_batch=None,
                              available_now=True) -> StreamingQuery:
    """Running visit counts per doctor and year. Partial counts are combined
    before the state store, so the busiest doctor's key is one state row
    updated once per batch; no watermark, because a visit dated years back
    still counts in its own year."""
    log = doctor_counts_log(out)
    log.initialise(spark)
    visits = read_stream(spark, source, "atencion", files_per_batch)
    counts = visits.groupBy("med_run", F.year("fecha_atencion").cast("int").alias("anno")).agg(
        F.count(F.lit(1)).alias("n_visitas")
    )
    return start_logged(counts, log, checkpoint, available_now=available_now)


def settled_doctor_visit_counts(spark: SparkSession, out: str) -> DataFrame:
    return doctor_counts_log(out).current(spark)


# -- visits per day -------------------------------------------------------------------

DAY_DOCTOR_SCHEMA = T.StructType(
    [T.StructField("dia", D), T.StructField("med_run", L), T.StructField("n", L), T.StructField("costo", L)]
)


def day_doctor_log(out: str) -> EpochLog:
    return EpochLog(out, DAY_DOCTOR_SCHEMA, ["dia", "med_run"])


def start_daily_visit_counts(spark, source: str, out: str, checkpoint: str, files_per_batch=None,
                             available_now=True) -> StreamingQuery:
    """State per (day, doctor): visits and cost. Distinct doctors per day are
    counted from these rows when the day is read, so no per-day set of
    doctors is ever held in one place."""
    log = day_doctor_log(out)
    log.initialise(spark)
    visits = read_stream(spark, source, "atencion", files_per_batch)
    per_pair = visits.groupBy(F.to_date("fecha_atencion").alias("dia"), "med_run").agg(
        F.count(F.lit(1)).alias("n"), F.sum("costo").alias("costo")
    )
    return start_logged(per_pair, log, checkpoint, available_now=available_now)


def settled_daily_visit_counts(spark: SparkSession, out: str) -> DataFrame:
    pairs = day_doctor_log(out).current(spark)
    return pairs.groupBy("dia").agg(
        F.sum("n").cast("long").alias("n_visitas"),
        F.count("med_run").alias("n_medicos"),
        F.sum("costo").cast("long").alias("costo_total"),
    )


# -- loyalty points ---------------------------------------------------------------------

POINTS_SCHEMA = T.StructType(
    [T.StructField("nro_cliente", L), T.StructField("monto_solic_creditos", L),
     T.StructField("monto_pesos_todosuma", L)]
)


def points_log(out: str) -> EpochLog:
    return EpochLog(out, POINTS_SCHEMA, ["nro_cliente"])


def start_loyalty_points(spark, source: str, cliente: DataFrame, tipo_cliente: DataFrame, out: str,
                         checkpoint: str, as_of=loyalty.DEFAULT_AS_OF, rules: LoyaltyRules = LoyaltyRules(),
                         files_per_batch=None, available_now=True) -> StreamingQuery:
    """Yearly credit totals per customer kept in streaming state; each batch
    re-scores only the customers whose total changed and upserts them."""
    log = points_log(out)
    log.initialise(spark)
    credits = read_stream(spark, source, "credito_cliente", files_per_batch).where(
        in_previous_year(F.col("fecha_otorga_cred"), as_of)
    )
    totals = credits.groupBy("nro_cliente").agg(F.sum("monto_solicitado").alias("monto"))
    customers = loyalty.customers_with_type(cliente, tipo_cliente)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        changed = customers.join(batch.select("nro_cliente"), "nro_cliente", "left_semi")
        log.write(loyalty.score(changed, batch, rules), epoch_id)

    return start_logged(totals, log, checkpoint, handler=upsert, available_now=available_now)


def settled_loyalty_points(spark, out: str, cliente: DataFrame, tipo_cliente: DataFrame,
                           rules: LoyaltyRules = LoyaltyRules()) -> DataFrame:
    """Customers never touched by the stream score 0."""
    empty = spark.createDataFrame([], "nro_cliente long, monto long")
    base = loyalty.score(loyalty.customers_with_type(cliente, tipo_cliente), empty, rules).select(
        *POINTS_SCHEMA.fieldNames()
    )
    return upsert_by_key(base, points_log(out).current(spark), ["nro_cliente"])


# -- late-payment fines ----------------------------------------------------------------


FINES_SCHEMA = T.StructType(
    [
        T.StructField("pac_run", L), T.StructField("pac_dv_run", T.StringType()),
        T.StructField("pac_nombre", T.StringType()), T.StructField("ate_id", L),
        T.StructField("fecha_venc_pago", T.TimestampNTZType()), T.StructField("fecha_pago", T.TimestampNTZType()),
        T.StructField("dias_morosidad", L), T.StructField("especialidad_atencion", T.StringType()),
        T.StructField("monto_multa", L),
    ]
)


def fines_log(out: str) -> EpochLog:
    return EpochLog(out, FINES_SCHEMA, ["ate_id"])


def start_late_payment_fines(spark, source: str, atencion: DataFrame, paciente: DataFrame,
                             especialidad: DataFrame, out: str, checkpoint: str, year: int = fine_plans.DEFAULT_YEAR,
                             rules: FineRules = FineRules(), files_per_batch=None,
                             available_now=True) -> StreamingQuery:
    """Each batch of payment rows is fined with the batch rules and upserted
    by visit id: a payment loaded again later rewrites the same row, and one
    loaded months after it was paid still lands in its payment year."""
    log = fines_log(out)
    log.initialise(spark)
    payments = read_stream(spark, source, "pago_atencion", files_per_batch)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        late = fine_plans.late_payments(batch, year)
        rows = fine_plans.fine_rows(late, atencion, paciente, especialidad, rules)
        log.write(rows.select(*FINES_SCHEMA.fieldNames()), epoch_id)

    return start_logged(payments, log, checkpoint, handler=upsert, mode="append", available_now=available_now)


def settled_late_payment_fines(spark: SparkSession, out: str) -> DataFrame:
    return fines_log(out).current(spark).select(*FINES_SCHEMA.fieldNames())


# -- replay of stored tables --------------------------------------------------------------


def replay_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    """New folders for the result and the progress of one replay."""
    base = f"{checkpoint_dir(spark)}/streams/{name}-{uuid.uuid4().hex}"
    return f"{base}/result", f"{base}/checkpoint"


def run_doctor_visit_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = replay_folders(spark, "doctor_visit_counts")
    start_doctor_visit_counts(spark, table_path(root, "atencion"), out, ckpt).awaitTermination()
    return settled_doctor_visit_counts(spark, out)


def run_daily_visit_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = replay_folders(spark, "daily_visit_counts")
    start_daily_visit_counts(spark, table_path(root, "atencion"), out, ckpt).awaitTermination()
    return settled_daily_visit_counts(spark, out)


def run_loyalty_points_stream(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out, ckpt = replay_folders(spark, "loyalty_points")
    start_loyalty_points(
        spark, table_path(root, "credito_cliente"), t.cliente, t.tipo_cliente, out, ckpt
    ).awaitTermination()
    return settled_loyalty_points(spark, out, t.cliente, t.tipo_cliente)


def run_late_payment_fines_stream(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out, ckpt = replay_folders(spark, "late_payment_fines")
    start_late_payment_fines(
        spark, table_path(root, "pago_atencion"), t.atencion, t.paciente, t.especialidad, out, ckpt
    ).awaitTermination()
    return settled_late_payment_fines(spark, out)
