"""Hand-derived cases for the rules, on small rows built here (names, ids and
amounts are made up for the tests)."""

from datetime import date, datetime

from pyspark.sql import functions as F

from rulebatch.functions.credentials import CredentialRules, initial_password, surname_letters, username
from rulebatch.functions.dates import add_months_keep_end, completed_years, in_previous_year, whole_days
from rulebatch.functions.rules import (
    FineRules,
    LoyaltyRules,
    PlacementRules,
    bonus_per_block,
    check_bands,
    discount_percent,
    institutional_email,
    loyalty_points,
    placement,
)
from rulebatch.functions.text import full_name
from rulebatch.operators.positions import dense_positions
from rulebatch.plans import deferral, service
from rulebatch.plans.fines import discount_by_age, late_payment_fines_from_bands
from rulebatch.plans.quality import table_audit
from rulebatch.schemas import INPUT_SCHEMAS

import pytest


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first().v


def test_points_tiers(spark):
    rules = LoyaltyRules()
    cases = [
        ("Trabajadores independientes", 0, 0), ("TRABAJADORES INDEPENDIENTES", 250_000, 2_600),
        ("trabajadores independientes", 999_999, 11_700), ("Trabajadores independientes", 1_000_000, 15_000),
        ("Trabajadores independientes", 3_000_000, 45_000), ("Trabajadores independientes", 3_000_001, 52_500),
        ("Pensionados", 3_000_001, 36_000), ("Trabajadores  independientes ", 250_000, 2_400),
    ]
    df = spark.createDataFrame(cases, "tipo string, monto long, esperado long")
    bonus = bonus_per_block(F.col("tipo"), F.col("monto"), rules)
    got = df.select(loyalty_points(F.col("monto"), bonus, rules).alias("p"), "esperado").collect()
    assert [r.p for r in got] == [r.esperado for r in got]


def test_names_keep_double_blanks(spark):
    row = ("Ana", None, "Rojas", None)
    schema = "a string, b string, c string, d string"
    parts = [F.col(c) for c in "abcd"]
    assert one(spark, full_name(*parts, trim_end=True), schema, row) == "Ana  Rojas"
    assert one(spark, full_name(*parts), schema, row) == "Ana  Rojas "


def test_previous_year_ends_at_midnight_of_31_december(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 12, 31, 0, 0),), (datetime(2024, 12, 31, 10, 0),), (datetime(2024, 1, 1),)],
        "t timestamp_ntz",
    )
    kept = df.where(in_previous_year(F.col("t"), date(2025, 7, 1))).count()
    assert kept == 2


def test_month_end_stays_month_end(spark):
    df = spark.createDataFrame(
        [(datetime(2023, 2, 28, 10, 30), 1, datetime(2023, 3, 31, 10, 30)),
         (datetime(2023, 2, 28), 2, datetime(2023, 4, 30)),
         (datetime(2023, 1, 30), 1, datetime(2023, 2, 28)),
         (datetime(2023, 1, 30), 2, datetime(2023, 3, 30)),
         (datetime(2024, 1, 31), 1, datetime(2024, 2, 29))],
        "d timestamp_ntz, n int, esperado timestamp_ntz",
    )
    got = df.select(add_months_keep_end(F.col("d"), F.col("n")).alias("r"), "esperado").collect()
    assert [r.r for r in got] == [r.esperado for r in got]


def test_completed_years_and_whole_days(spark):
    df = spark.createDataFrame(
        [(date(2020, 2, 29), datetime(2021, 2, 28), 1), (date(2020, 2, 29), datetime(2024, 2, 28), 3),
         (date(1950, 3, 15), datetime(2024, 3, 15, 10), 74), (date(1950, 3, 15), datetime(2024, 3, 14, 23), 73),
         (date(2026, 1, 1), datetime(2025, 7, 1), 0)],
        "a date, b timestamp_ntz, esperado long",
    )
    got = df.select(completed_years(F.col("b"), F.col("a")).alias("y"), "esperado").collect()
    assert [r.y for r in got] == [r.esperado for r in got]
    late = spark.createDataFrame([(datetime(2024, 1, 1, 23), datetime(2024, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert late.select(whole_days(F.col("a"), F.col("b"))).first()[0] == 0


def test_credentials_example(spark):
    rules = CredentialRules()
    row = (100, 12345678, "K", "Camila", "Rojas", "VIUDO", 650000, date(1980, 5, 1), date(2015, 6, 16))
    schema = ("id long, run long, dv string, nombre string, ap string, estado string, sueldo long, "
              "nac date, contrato date")
    df = spark.createDataFrame([row, row[:-1] + (date(2015, 6, 15),)], schema)
    as_of = F.lit("2025-06-15 00:00:00").cast("timestamp_ntz")
    years = completed_years(as_of, F.col("contrato"))
    out = df.select(
        username(F.col("estado"), F.col("nombre"), F.col("sueldo"), F.col("dv"), years, rules).alias("u"),
        initial_password(F.col("run"), F.col("nac"), F.col("sueldo"),
                         surname_letters(F.col("estado"), F.col("ap"), rules), F.col("id"), F.lit("062025")).alias("p"),
    ).collect()
    assert (out[0].u, out[0].p) == ("vcam6*0K9X", "31982999ja100062025")
    assert out[1].u == "vcam6*0K10"


def test_surname_letters(spark):
    rules = CredentialRules()
    cases = [("Rojas", "CASADO", "ro"), ("Rojas", "SOLTERO", "rs"), ("Rojas", "VIUDO", "ja"),
             ("Rojas", "casado", "as"), ("Li", "VIUDO", ""), ("O", "SOLTERO", "oo"), ("O", None, "")]
    df = spark.createDataFrame(cases, "s string, e string, esperado string")
    got = df.select(surname_letters(F.col("e"), F.col("s"), rules).alias("l"), "esperado").collect()
    assert [r.l for r in got] == [r.esperado for r in got]


def test_email_and_placement(spark):
    rules = PlacementRules()
    cases = [("Cardiología", "Rojas", 912345678, "CAja2345678@medicocktk.cl"),
             ("Cardiología", "Rojas", None, "CAja0000000@medicocktk.cl"),
             ("Cardiología", "Rojas", 12345, "CAja@medicocktk.cl"),
             ("Cardiología", "Li", None, "CAli0000000@medicocktk.cl"),
             ("Cardiología", "O", None, "CAo0000000@medicocktk.cl")]
    df = spark.createDataFrame(cases, "u string, s string, t long, esperado string")
    got = df.select(institutional_email(F.col("u"), F.col("s"), F.col("t"), rules).alias("e"), "esperado").collect()
    assert [r.e for r in got] == [r.esperado for r in got]
    visits = spark.createDataFrame([("Atención Urgencia", 3), ("ATENCIÓN URGENCIA", 4), ("atencion urgencia", 0)],
                                   "u string, n long")
    labels = [r[0] for r in visits.select(placement(F.col("u"), F.col("n"), rules)).collect()]
    assert labels == [rules.primary_care, rules.hospitals, rules.hospitals]


def test_fine_discount_bands(spark):
    rules = FineRules()
    ages = spark.createDataFrame([(64,), (65,), (70,), (71,), (81,), (121,), (None,)], "edad long")
    got = [r[0] for r in ages.select(discount_percent(F.col("edad"), rules).cast("double")).collect()]
    assert got == [0.0, 2.0, 2.0, 5.0, 10.0, 0.0, 0.0]
    with pytest.raises(ValueError):
        check_bands(((65, 70, "2"), (70, 75, "5")))


def test_discount_from_a_band_table(spark):
    table = "anno_ini int, anno_ter int, porcentaje_descto double"
    bands = spark.createDataFrame([(71, 72, None), (60, 61, 1.5), (65, 65, 2.0)], table)
    got = {r.edad: r._pct and float(r._pct) for r in discount_by_age(bands).collect()}
    assert got == {60: 1.5, 61: 1.5, 65: 2.0, 71: None, 72: None}
    for wrong in ([(60, 65, 1.0), (65, 70, 2.0)], [(70, 65, 1.0)]):
        with pytest.raises(ValueError):
            discount_by_age(spark.createDataFrame(wrong, table))
    # Made-up visits of patients aged 60, 63, 71 and of unknown age, each paid ten days late.
    day = lambda year, month=1, of=1: datetime(year, month, of)
    payments = [(i, day(2024, 5, 1), day(2024, 5, 11), 1000, day(2024, 6)) for i in range(4)]
    visits = [(i, day(2024, 4), i, None, 1, 1000, None) for i in range(4)]
    people = [(i, "1", "Ana", None, "Rojas", None, b and date(b, 1, 1)) for i, b in enumerate((1964, 1961, 1953, None))]
    frames = {
        name: spark.createDataFrame(rows, INPUT_SCHEMAS[name])
        for name, rows in {"pago_atencion": payments, "atencion": visits, "paciente": people,
                           "especialidad": [(1, "Dermatología")]}.items()
    }
    fines = late_payment_fines_from_bands(*frames.values(), bands)
    assert sorted((r.ate_id, r.dias_morosidad, r.monto_multa) for r in fines.collect()) == [
        (0, 10, 11820), (1, 10, 12000), (2, 10, None), (3, 10, 12000)]


def test_deferral_hand_cases(spark):
    # Made-up loans: a mortgage due at a short month's end and a consumer loan.
    credito_cliente = spark.createDataFrame(
        [(1, 7, 1, 500000, datetime(2024, 3, 1)), (2, 8, 2, 100000, datetime(2024, 5, 1)),
         (3, 8, 2, 100000, datetime(2024, 6, 1)), (4, 9, 1, 1, datetime(2024, 1, 1))],
        "nro_solic_credito long, nro_cliente long, cod_credito int, monto_solicitado long, fecha_otorga_cred timestamp_ntz",
    )
    credito = spark.createDataFrame([(1, "Crédito Hipotecario"), (2, "Crédito de Consumo")], "cod_credito int, nombre_credito string")
    cuotas = spark.createDataFrame(
        [(1, 12, datetime(2023, 2, 28), 100100, None, None, 100100, 1),
         (1, 12, datetime(2023, 2, 28), 100100, None, None, 100100, 1),
         (2, 3, datetime(2023, 1, 30), 50000, datetime(2023, 1, 2), 50000, 0, 2),
         (3, 1, datetime(2023, 1, 30), 1000, None, None, 1000, None)],
        "nro_solic_credito long, nro_cuota int, fecha_venc_cuota timestamp_ntz, valor_cuota long, "
        "fecha_pago_cuota timestamp_ntz, monto_pagado long, saldo_por_pagar long, cod_forma_pago int",
    )
    requests = spark.createDataFrame(
        [(7, 1, 2), (8, 2, 2), (8, 3, 0), (7, 4, 1), (9, 4, 1)],
        "nro_cliente long, nro_solic_credito long, cant_postergar int",
    )
    result = deferral.defer_installments(requests, credito_cliente, credito, cuotas)
    new = sorted((r.nro_solic_credito, r.nro_cuota, r.fecha_venc_cuota, r.valor_cuota) for r in result.new_rows.collect())
    assert new == [
        (1, 13, datetime(2023, 3, 31), 100601), (1, 14, datetime(2023, 4, 30), 100601),
        (2, 4, datetime(2023, 2, 28), 50500), (2, 5, datetime(2023, 3, 30), 50500),
    ]
    rejects = sorted((r.nro_cliente, r.nro_solic_credito, r.motivo) for r in result.rejects.collect())
    assert rejects == [(7, 4, "not_found"), (9, 4, "no_installments")]
    waived = sorted((r.nro_solic_credito, r.nro_cuota, r.monto_pagado, r.saldo_por_pagar) for r in result.waived.collect())
    assert waived == [(2, 3, 50000, 0), (3, 1, 1000, 0)]
    assert result.table.count() == 3 + 4
    again = deferral.defer_repeatedly(requests.where("nro_solic_credito = 1"), credito_cliente, credito, cuotas, rounds=2)
    last = sorted((r.nro_cuota, r.valor_cuota) for r in again.where("nro_solic_credito = 1").collect())
    assert last[-2:] == [(15, 101104), (16, 101104)]


def test_dense_positions_and_repeated_rows(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("k"), F.col("id"))
    numbered = dense_positions(df, [F.col("k"), F.col("id")], "pos", partitions=7)
    rows = numbered.orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, 5001))
    assert [(r.k, r.id) for r in rows] == sorted((r.k, r.id) for r in rows)
    dup = spark.createDataFrame([(1, None), (1, None), (2, "a"), (2, "a"), (2, "a"), (3, "b")], "a int, b string")
    audit = {r.regla: r.valor for r in table_audit("t", dup).collect()}
    assert audit["filas_repetidas"] == 3


def test_top_visit_count_excludes_ties(spark):
    counts = spark.createDataFrame([(1, 5), (2, 5), (3, 2), (None, 1)], "med_run long, n long")
    assert service.top_visit_count(counts).first()[0] == 5


def test_declared_schema_mismatch_stops_the_read(spark, scratch_dir):
    from rulebatch.sources.tables import SchemaMismatch, read_table

    # a made-up table whose id column is stored as text
    spark.createDataFrame([("1", "x")], "esp_id string, nombre string").write.parquet(
        f"{scratch_dir}/especialidad.parquet"
    )
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch_dir, "especialidad")
