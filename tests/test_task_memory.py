"""Plans whose tasks hold few rows at once, and their results on a few made-up rows."""

from datetime import datetime

import pytest

from rulebatch.plans.debt import peak_debt
from rulebatch.plans.deferral import LOAN, clean_installments
from rulebatch.plans.quality import input_audit, reference_audit
from rulebatch.plans.service import patient_visit_history
from rulebatch.schemas import INPUT_SCHEMAS


@pytest.fixture
def plan_of(capsys):
    def plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return plan


def table(spark, name, *rows):
    """Rows of an input table; columns that a row doesn't name are null."""
    schema = INPUT_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def day(n):
    return datetime(2024, 1, n)


def installments(spark):
    first = {LOAN: 1, "nro_cuota": 1, "fecha_venc_cuota": day(5), "valor_cuota": 10, "fecha_pago_cuota": day(9)}
    return table(
        spark, "cuota_credito_cliente", first, first, first | {"nro_cuota": 2}, first | {"nro_cuota": 3, "fecha_pago_cuota": day(4)},
        first | {LOAN: 2, "fecha_pago_cuota": None}, first | {LOAN: 2, "fecha_pago_cuota": None},
    )


def test_copies_of_installments_go_without_a_hash_table(spark, plan_of):
    clean = clean_installments(installments(spark))
    assert sorted((r[LOAN], r.nro_cuota) for r in clean.collect()) == [(1, 1), (1, 2), (1, 3), (2, 1)]
    assert "HashAggregate" not in plan_of(clean)


def test_peak_debt_gathers_no_lists(spark, plan_of):
    loans = table(
        spark, "credito_cliente", {LOAN: 1, "nro_cliente": 7, "fecha_otorga_cred": day(1)}, {LOAN: 2, "nro_cliente": 7, "fecha_otorga_cred": day(2)}
    )
    peak = peak_debt(loans, installments(spark))
    assert [tuple(r) for r in peak.collect()] == [(7, 40, day(2), day(4), 2)]
    assert "collect_list" not in plan_of(peak)


def test_visit_history_does_not_multiply_visits(spark, plan_of):
    visit = {"ate_id": 1, "fecha_atencion": day(1), "pac_run": 5, "med_run": 8, "esp_id": 3, "costo": 10}
    visits = table(spark, "atencion", visit, visit | {"ate_id": 2, "med_run": None, "fecha_atencion": day(2)}, visit | {"ate_id": 3, "esp_id": 4})
    history = patient_visit_history(visits)
    assert [tuple(r) for r in history.collect()] == [(5, 3, day(1), day(2), 2, 1, 30)]
    assert "Expand" not in plan_of(history)


def test_references_are_counted_without_joins(spark, plan_of):
    tables = {name: table(spark, name) for name in INPUT_SCHEMAS}
    visit = {"ate_id": 1, "fecha_atencion": day(1), "pac_run": 5, "esp_id": 3, "costo": 10}
    bill = {"ate_id": 1, "fecha_venc_pago": day(3), "monto_a_cancelar": 10, "fecha_carga": day(3)}
    tables["atencion"] = table(spark, "atencion", visit, visit, visit | {"costo": 11})
    tables["pago_atencion"] = table(spark, "pago_atencion", bill, bill | {"ate_id": 2}, bill | {"ate_id": 2})
    found = {(r.tabla, r.regla): r.valor for r in input_audit(tables).collect()}
    assert {key: n for key, n in found.items() if n} == {
        ("atencion", "filas"): 3,
        ("atencion", "filas_repetidas"): 1,
        ("atencion", "clave_repetida"): 2,
        ("atencion", "ref_pac_run"): 3,
        ("atencion", "ref_esp_id"): 3,
        ("atencion", "nulo_med_run"): 3,
        ("pago_atencion", "filas"): 3,
        ("pago_atencion", "filas_repetidas"): 1,
        ("pago_atencion", "clave_repetida"): 1,
        ("pago_atencion", "ref_ate_id"): 2,
    }
    assert "Join" not in plan_of(reference_audit(tables))
