"""Streaming jobs settle to the batch results whatever the batch split, and
a stop and restart neither double-counts nor loses rows."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulebatch.plans import fines, loyalty
from rulebatch.sources.tables import read_table
from rulebatch.streaming import jobs, reminders
from rulebatch.streaming.epoch_log import EpochLog
from tests.conftest import data_root, rows_of

ROOT = data_root("sf0.001")


def _write_parts(df, folder, parts, seed=11):
    for part in df.randomSplit([1.0] * parts, seed=seed):
        part.coalesce(1).write.mode("append").parquet(folder)


def test_doctor_counts_restart_and_split(spark, scratch_dir):
    visits = read_table(spark, ROOT, "atencion")
    first, second = visits.randomSplit([0.5, 0.5], seed=3)
    source = os.path.join(scratch_dir, "source")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _write_parts(first, source, 3)
    jobs.start_doctor_visit_counts(spark, source, out, ckpt, files_per_batch=1).awaitTermination()
    _write_parts(second, source, 2, seed=5)
    jobs.start_doctor_visit_counts(spark, source, out, ckpt, files_per_batch=1).awaitTermination()
    # a restart with nothing new changes nothing
    jobs.start_doctor_visit_counts(spark, source, out, ckpt, files_per_batch=1).awaitTermination()
    expected = visits.groupBy("med_run", F.year("fecha_atencion").cast("int").alias("anno")).agg(
        F.count(F.lit(1)).alias("n_visitas")
    )
    assert rows_of(jobs.settled_doctor_visit_counts(spark, out)) == rows_of(expected)


def test_daily_counts_match_brute_force(spark, scratch_dir):
    visits = read_table(spark, ROOT, "atencion")
    source = os.path.join(scratch_dir, "source")
    _write_parts(visits, source, 4)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    jobs.start_daily_visit_counts(spark, source, out, ckpt, files_per_batch=1).awaitTermination()
    expected = visits.groupBy(F.to_date("fecha_atencion").alias("dia")).agg(
        F.count(F.lit(1)).alias("n_visitas"),
        F.count_distinct("med_run").alias("n_medicos"),
        F.sum("costo").cast("long").alias("costo_total"),
    )
    assert rows_of(jobs.settled_daily_visit_counts(spark, out)) == rows_of(expected)


def test_fines_stream_with_repeated_rows(spark, scratch_dir):
    payments = read_table(spark, ROOT, "pago_atencion")
    source = os.path.join(scratch_dir, "source")
    _write_parts(payments, source, 3)
    # the same rows loaded again in a later batch count once
    payments.limit(200).coalesce(1).write.mode("append").parquet(source)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    t = {n: read_table(spark, ROOT, n) for n in ("atencion", "paciente", "especialidad")}
    jobs.start_late_payment_fines(
        spark, source, t["atencion"], t["paciente"], t["especialidad"], out, ckpt, files_per_batch=1
    ).awaitTermination()
    expected = fines.run_late_payment_fines(spark, ROOT)
    assert rows_of(jobs.settled_late_payment_fines(spark, out)) == rows_of(expected)


def test_points_stream_settles_to_batch(spark, scratch_dir):
    credits = read_table(spark, ROOT, "credito_cliente")
    source = os.path.join(scratch_dir, "source")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    first, second = credits.randomSplit([0.3, 0.7], seed=2)
    cliente, tipo = read_table(spark, ROOT, "cliente"), read_table(spark, ROOT, "tipo_cliente")
    _write_parts(first, source, 2)
    jobs.start_loyalty_points(spark, source, cliente, tipo, out, ckpt, files_per_batch=1).awaitTermination()
    _write_parts(second, source, 2, seed=9)
    jobs.start_loyalty_points(spark, source, cliente, tipo, out, ckpt, files_per_batch=1).awaitTermination()
    expected = loyalty.run_loyalty_points(spark, ROOT).select(
        "nro_cliente", "monto_solic_creditos", "monto_pesos_todosuma"
    )
    assert rows_of(jobs.settled_loyalty_points(spark, out, cliente, tipo)) == rows_of(expected)


def test_compaction_leaves_the_settled_table_unchanged(spark, scratch_dir):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])
    log = EpochLog(f"{scratch_dir}/log", schema, ["k"])
    log.initialise(spark)
    log.compact(spark)
    for epoch, rows in enumerate([[(1, 1), (2, 1)], [(1, 2), (None, 5)], [(3, 1)]]):
        log.write(spark.createDataFrame(rows, schema), epoch)
    before = rows_of(log.current(spark))
    assert len(before) == 4
    log.compact(spark)
    assert rows_of(log.current(spark)) == before
    log.write(spark.createDataFrame([(3, 7)], schema), 2)  # a restart replays the latest batch
    log.write(spark.createDataFrame([(2, 9)], schema), 3)
    log.compact(spark)
    assert sorted((r.k or 0, r.n) for r in log.current(spark).collect()) == [(0, 5), (1, 2), (2, 9), (3, 7)]


def test_a_stream_compacts_its_log(spark, scratch_dir, monkeypatch):
    make = jobs.doctor_counts_log
    monkeypatch.setattr(jobs, "doctor_counts_log", lambda out: EpochLog(out, make(out).schema, make(out).keys, compact_every=2))
    visits = read_table(spark, ROOT, "atencion")
    source, out, ckpt = (os.path.join(scratch_dir, name) for name in ("source", "out", "ckpt"))
    _write_parts(visits, source, 5)
    jobs.start_doctor_visit_counts(spark, source, out, ckpt, files_per_batch=1).awaitTermination()
    settled = spark.read.parquet(f"{out}_settled/rows")
    assert settled.agg(F.max("epoch")).first()[0] == 3
    counts = jobs.settled_doctor_visit_counts(spark, out)
    assert counts.agg(F.sum("n_visitas")).first()[0] == visits.count()


def test_reminders_do_not_depend_on_arrival(spark, scratch_dir):
    """Payments come before their visits or long after them, and the query stops in between."""
    visits, payments = read_table(spark, ROOT, "atencion"), read_table(spark, ROOT, "pago_atencion")
    places = [os.path.join(scratch_dir, name) for name in ("visits", "payments", "out", "ckpt")]
    early, late = payments.randomSplit([0.5, 0.5], seed=1)
    first, second = visits.randomSplit([0.5, 0.5], seed=2)
    run = lambda: reminders.start_payment_reminders(spark, *places, files_per_batch=1).awaitTermination()
    _write_parts(first, places[0], 2)
    _write_parts(early, places[1], 2)
    run()
    half = reminders.settled_reminders(spark, places[2]).count()
    _write_parts(second, places[0], 1)
    _write_parts(late.unionByName(early.limit(50)), places[1], 2)
    run()
    run()
    got = rows_of(reminders.settled_reminders(spark, places[2]))
    assert 0 < half and got == rows_of(reminders.run_payment_reminders_stream(spark, ROOT))
    assert len({row[:2] for row in got}) == len(got)
