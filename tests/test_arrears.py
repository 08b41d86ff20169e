"""Arrears states of a few made-up loans, worked out by hand."""

from datetime import date

from rulebatch.plans.arrears import delinquency_migration


def test_states_by_month(spark):
    loans = spark.createDataFrame(
        [(1, "2024-01-01 00:00:00"), (2, "2023-12-31 10:00:00"), (3, "2023-01-01 00:00:00")], "nro_solic_credito long, t string"
    ).selectExpr("nro_solic_credito", "CAST(t AS timestamp_ntz) AS fecha_otorga_cred")
    rows = [
        (1, 1, "2024-01-31", 10, None),  # granted on 1 January, so it counts from February on
        (2, 1, "2024-01-01", 20, "2024-02-01"),  # open on 1 February, the moment of payment
        (2, 2, "2024-03-15", 30, "2024-02-20"),
        (2, 2, "2024-03-15", 30, "2024-02-20"),
        (4, 1, "2024-01-01", 99, None),  # no such loan
    ]
    cuotas = spark.createDataFrame(rows, "loan long, n int, due string, value long, paid string").selectExpr(
        "loan AS nro_solic_credito", "n AS nro_cuota", "CAST(due AS timestamp_ntz) AS fecha_venc_cuota",
        "value AS valor_cuota", "CAST(paid AS timestamp_ntz) AS fecha_pago_cuota", "0L AS monto_pagado",
        "value AS saldo_por_pagar", "1 AS cod_forma_pago",
    )
    moves = delinquency_migration(loans, cuotas, date(2024, 1, 1), date(2024, 3, 1))
    assert sorted(tuple(r) for r in moves.collect()) == [
        (date(2024, 1, 1), "al_dia", "hasta_60", 1, 50),
        (date(2024, 2, 1), "hasta_30", "hasta_30", 1, 10),
        (date(2024, 2, 1), "hasta_60", "pagado", 1, 50),
        (date(2024, 3, 1), "hasta_30", "hasta_90", 1, 10),
    ]
