"""Publication: reruns, snapshots, gates, resumable and partitioned writes."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from rulebatch.plans import deferral, fines, income, loyalty, patients, service
from rulebatch.schemas import COMMUNITY_SERVICE_SCHEMA
from rulebatch.sinks import jobs
from rulebatch.sinks.snapshots import SnapshotStore
from rulebatch.sources.tables import Tables, read_table
from tests.conftest import data_root, rows_of

ROOT = data_root("sf0.001")


def test_points_rerun_leaves_the_same_table(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    jobs.loyalty_points_job(spark, ROOT, store, as_of=date(2024, 7, 1))
    jobs.loyalty_points_job(spark, ROOT, store)
    once = rows_of(store.current("cliente_todosuma"))
    jobs.loyalty_points_job(spark, ROOT, store)
    assert rows_of(store.current("cliente_todosuma")) == once
    assert once == rows_of(loyalty.run_loyalty_points(spark, ROOT))


def test_bank_batch_publishes_both_tables_and_rejects(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    requests = Tables(spark, ROOT).credito_cliente.limit(20).select(
        "nro_cliente", "nro_solic_credito", F.lit(1).alias("cant_postergar")
    )
    jobs.bank_batch_job(spark, ROOT, store, requests)
    result = deferral.run_deferral(spark, ROOT, requests)
    assert rows_of(store.current("cliente_todosuma")) == rows_of(loyalty.run_loyalty_points(spark, ROOT))
    assert rows_of(store.current("cuota_credito_cliente")) == rows_of(result.table)
    assert rows_of(store.current("rechazos_postergacion")) == rows_of(result.rejects)
    assert store.current("rechazos_puntos").count() == loyalty.run_loyalty_point_rejects(spark, ROOT).count()


def test_community_service_has_its_declared_schema(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    jobs.community_service_job(spark, ROOT, store)
    written = store.current("medico_servicio_comunidad")
    assert written.schema == COMMUNITY_SERVICE_SCHEMA
    assert written.count() == service.run_community_service_assignment(spark, ROOT).count()


def test_deferral_writes_a_new_snapshot(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    t = Tables(spark, ROOT)
    requests = t.credito_cliente.where(F.col("nro_solic_credito") % 5 == 0).select(
        "nro_cliente", "nro_solic_credito", F.lit(2).alias("cant_postergar")
    )
    jobs.deferral_job(spark, ROOT, store, requests)
    first = store.current("cuota_credito_cliente")
    added = deferral.run_deferral(spark, ROOT, requests).new_rows.count()
    assert first.count() == t.cuota_credito_cliente.dropDuplicates().count() + added
    # the second batch starts from the published snapshot, not the input table
    jobs.deferral_job(spark, ROOT, store, requests)
    assert store.current("cuota_credito_cliente").count() == first.count() + added
    assert store.latest_version("cuota_credito_cliente") == 1


def test_credentials_gate_leaves_the_table_empty(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    report = jobs.credentials_job(spark, data_root("sf0.01"), store)
    assert report["publicado"] is False
    assert store.current("usuario_clave").count() == 0
    report = jobs.credentials_job(spark, ROOT, store)
    assert report["publicado"] is True
    assert store.current("usuario_clave").count() == report["filas_total"]


def test_yearly_close_commits_all_tables_together(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    jobs.clinic_yearly_close_job(spark, ROOT, store)
    control = store.current("control").first()
    assert store.current("pago_moroso").count() == control.n_morosos
    assert store.current("medico_servicio_comunidad").count() == control.n_servicio


def test_points_history_resumes_without_duplicates(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    assert jobs.points_history_job(spark, ROOT, path, years=[2020, 2021]) == [2020, 2021]
    assert jobs.points_history_job(spark, ROOT, path) == [2022, 2023, 2024]
    assert jobs.points_history_job(spark, ROOT, path) == [2020, 2021, 2022, 2023, 2024]
    written = spark.read.parquet(path).select("nro_cliente", "anno", "monto_solic_creditos", "monto_pesos_todosuma")
    assert rows_of(written) == rows_of(loyalty.run_loyalty_points_history(spark, ROOT))


def test_backfill_rerun_replaces_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "backfill")
    jobs.fines_backfill_job(spark, ROOT, path)
    jobs.fines_backfill_job(spark, ROOT, path)
    from rulebatch.plans import fines

    expected = fines.run_late_payment_fines_backfill(spark, ROOT)
    written = spark.read.parquet(path).select(*expected.columns)
    assert rows_of(written) == rows_of(expected)


def test_dedup_reports_dropped_rows(spark, scratch_dir):
    cuotas = read_table(spark, data_root("odd"), "cuota_credito_cliente")
    dropped = jobs.dedup_job(cuotas, os.path.join(scratch_dir, "dedup"))
    assert dropped == cuotas.count() - cuotas.dropDuplicates().count()


def test_payments_fill_the_oldest_debt_and_the_rest_is_set_aside(spark, scratch_dir):
    stored = SnapshotStore(spark, scratch_dir)
    rows = [(1, 1, "2025-01-01", 100, None, None), (1, 2, "2025-02-01", 100, 30, 70), (1, 3, "2025-03-01", 100, None, 100),
            (2, 1, "2025-01-01", 50, 50, 0)]
    table = spark.createDataFrame(rows, "loan long, n int, due string, value long, paid long, rest long").selectExpr(
        "loan AS nro_solic_credito", "n AS nro_cuota", "CAST(due AS timestamp_ntz) AS fecha_venc_cuota",
        "value AS valor_cuota", "CAST(NULL AS timestamp_ntz) AS fecha_pago_cuota", "paid AS monto_pagado",
        "rest AS saldo_por_pagar", "CAST(NULL AS int) AS cod_forma_pago",
    )
    stored.commit({"cuota_credito_cliente": table.unionByName(table.limit(1))})
    batch = spark.createDataFrame([(1, 100), (1, 20), (1, -5), (2, 7), (3, 9), (4, None)], "nro_solic_credito long, monto long")
    jobs.payment_posting_job(spark, ROOT, stored, batch)
    new = stored.current("cuota_credito_cliente").orderBy("nro_solic_credito", "nro_cuota")
    got = [(r.nro_solic_credito, r.nro_cuota, r.monto_pagado, r.saldo_por_pagar, r.fecha_pago_cuota is None) for r in new.collect()]
    assert got == [(1, 1, 100, 0, False), (1, 2, 50, 50, False), (1, 3, None, 100, True), (2, 1, 50, 0, True)]
    unused = stored.current("pagos_sin_usar").orderBy("nro_solic_credito").collect()
    assert [tuple(r) for r in unused] == [(2, 7), (3, 9)]


def test_fines_with_the_clinics_own_bands(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    schema = "anno_ini int, anno_ter int, porcentaje_descto double"
    jobs.late_payment_fines_job(spark, ROOT, store, bands=spark.createDataFrame([(0, 150, 100.0)], schema))
    free = store.current("pago_moroso")
    assert free.count() == fines.run_late_payment_fines(spark, ROOT).count()
    born = Tables(spark, ROOT).paciente.where("fecha_nacimiento IS NOT NULL").select("pac_run")
    assert free.join(born, "pac_run").agg(F.max("monto_multa")).first()[0] == 0
    shared = spark.createDataFrame([(60, 70, 1.0), (70, 80, 2.0)], schema)
    with pytest.raises(ValueError, match="share an age"):
        jobs.late_payment_fines_job(spark, ROOT, store, bands=shared)
    assert store.latest_version() == 0 and len(os.listdir(f"{scratch_dir}/pago_moroso")) == 1
    jobs.late_payment_fines_job(spark, ROOT, store)
    assert rows_of(store.current("pago_moroso")) == rows_of(fines.run_late_payment_fines(spark, ROOT))


def test_income_calendar_follows_the_changes(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    t = Tables(spark, ROOT)
    jobs.income_calendar_job(spark, ROOT, store)
    requests = t.credito_cliente.select("nro_cliente", "nro_solic_credito", F.lit(2).alias("cant_postergar"))
    jobs.deferral_job(spark, ROOT, store, requests)
    jobs.income_calendar_job(spark, ROOT, store)
    result = deferral.run_deferral(spark, ROOT, requests)
    assert rows_of(store.current("calendario_ingresos")) == rows_of(income.income_calendar(result.table))
    changes = store.current("cambios_cuotas")
    assert changes.where("antes IS NULL").count() == result.new_rows.count()
    assert 0 < changes.where("antes IS NOT NULL").count() <= result.waived.count()
    jobs.income_calendar_job(spark, ROOT, store)
    assert store.current("cambios_cuotas").count() == 0
    assert rows_of(store.current("calendario_ingresos")) == rows_of(income.income_calendar(result.table))


def test_admissions_without_one_file_are_set_aside(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    files = patients.file_texts(Tables(spark, ROOT).paciente)
    # Made-up admissions: existing patients as they are on file, and one whom nobody knows.
    asked = files.withColumnRenamed("pac_run", "ingreso").unionByName(
        spark.createDataFrame([(-1, "1", "nobody", None)], "ingreso long, numero string, nombre string, nacido string")
    )
    jobs.admissions_job(spark, ROOT, store, asked)
    review = store.current("ingresos_por_revisar").collect()
    assert [tuple(r) for r in review] == [(-1, None, 0)]
    assert store.current("ingresos_fichas").where("ingreso = pac_run AND distancia = 0").count() == files.count()
