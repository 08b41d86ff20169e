"""Approximate reports stay within their stated error against exact counts."""

from pyspark.sql import functions as F

from rulebatch.plans import close, fines, service
from rulebatch.sources.tables import Tables
from tests.conftest import data_root

ROOT = data_root("sf0.01")


def _rank_ok(values, v, q, eps=0.01):
    n = len(values)
    return sum(x <= v for x in values) >= (q - eps) * n and sum(x < v for x in values) <= (q + eps) * n


def test_distinct_patients_within_five_percent(spark):
    t = Tables(spark, ROOT)
    approx = {r.esp_id: r for r in service.approx_distinct_patients(t.atencion).collect()}
    exact = t.atencion.groupBy("esp_id").agg(F.count_distinct("pac_run").alias("n"), F.count(F.lit(1)).alias("v"))
    for row in exact.collect():
        assert abs(approx[row.esp_id].n_pacientes_aprox - row.n) <= 0.05 * row.n
        assert approx[row.esp_id].n_visitas == row.v


def test_visit_quantiles_rank_error(spark):
    t = Tables(spark, ROOT)
    counts = service.doctors_with_counts(t.medico, service.visit_counts(t.atencion), t.unidad)
    per_unit = {}
    for r in counts.select("uni_id", "total").collect():
        per_unit.setdefault(r.uni_id, []).append(r.total)
    for r in service.run_approx_doctor_visit_quantiles(spark, ROOT).collect():
        values = per_unit[r.uni_id]
        assert r.n_medicos == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p90, 0.9)


def test_fine_quantiles_rank_error(spark):
    rows = fines.run_late_payment_fines(spark, ROOT).select("especialidad_atencion", "monto_multa").collect()
    per = {}
    for r in rows:
        per.setdefault(r.especialidad_atencion, []).append(r.monto_multa)
    for r in fines.run_approx_fine_quantiles(spark, ROOT).collect():
        assert r.n_pagos == len(per[r.especialidad_atencion])
        assert _rank_ok(per[r.especialidad_atencion], r.p50, 0.5)
        assert _rank_ok(per[r.especialidad_atencion], r.p90, 0.9)


def test_heavy_hitters_contain_every_frequent_doctor(spark):
    t = Tables(spark, ROOT)
    total = t.atencion.count()
    exact = {r.med_run: r.n for r in t.atencion.where(F.col("med_run").isNotNull())
             .groupBy("med_run").agg(F.count(F.lit(1)).alias("n")).collect()}
    found = {r.med_run: r.n_visitas_aprox for r in close.run_approx_heavy_hitter_doctors(spark, ROOT).collect()}
    for med_run, n in exact.items():
        if n >= 0.01 * total:
            assert med_run in found
    for med_run, approx in found.items():
        assert exact[med_run] >= 0.009 * total
        assert abs(approx - exact[med_run]) <= 0.001 * total
