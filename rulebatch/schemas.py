"""Declared schemas of the input tables.

Every job reads its inputs against these StructTypes, so a column that arrives
with another type stops the run before any work is done instead of producing
silently different numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S = T.LongType(), T.IntegerType(), T.StringType()
TS, D = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    # bank
    "tipo_cliente": _schema(("cod_tipo_cliente", I), ("nombre_tipo_cliente", S)),
    "credito": _schema(("cod_credito", I), ("nombre_credito", S)),
    "cliente": _schema(
        ("nro_cliente", L), ("numrun", L), ("dvrun", S), ("pnombre", S),
        ("snombre", S), ("appaterno", S), ("apmaterno", S), ("cod_tipo_cliente", I),
    ),
    "credito_cliente": _schema(
        ("nro_solic_credito", L), ("nro_cliente", L), ("cod_credito", I),
        ("monto_solicitado", L), ("fecha_otorga_cred", TS),
    ),
    "cuota_credito_cliente": _schema(
        ("nro_solic_credito", L), ("nro_cuota", I), ("fecha_venc_cuota", TS),
        ("valor_cuota", L), ("fecha_pago_cuota", TS), ("monto_pagado", L),
        ("saldo_por_pagar", L), ("cod_forma_pago", I),
    ),
    # staff
    "empleado": _schema(
        ("id_emp", L), ("numrun_emp", L), ("dvrun_emp", S), ("nombre_empleado", S),
        ("appaterno", S), ("estado_civil", S), ("sueldo_base", L),
        ("fecha_nacimiento", D), ("fecha_contrato", D),
    ),
    # clinic
    "especialidad": _schema(("esp_id", I), ("nombre", S)),
    "unidad": _schema(("uni_id", I), ("nombre", S)),
    "paciente": _schema(
        ("pac_run", L), ("dv_run", S), ("pnombre", S), ("snombre", S),
        ("apaterno", S), ("amaterno", S), ("fecha_nacimiento", D),
    ),
    "medico": _schema(
        ("med_run", L), ("dv_run", S), ("pnombre", S), ("snombre", S),
        ("apaterno", S), ("amaterno", S), ("telefono", L), ("uni_id", I),
    ),
    "atencion": _schema(
        ("ate_id", L), ("fecha_atencion", TS), ("pac_run", L), ("med_run", L),
        ("esp_id", I), ("costo", L), ("observacion", S),
    ),
    "pago_atencion": _schema(
        ("ate_id", L), ("fecha_venc_pago", TS), ("fecha_pago", TS),
        ("monto_a_cancelar", L), ("fecha_carga", TS),
    ),
}

# Column order of the installment table, which the deferral job rewrites.
INSTALLMENT_COLUMNS = [f.name for f in INPUT_SCHEMAS["cuota_credito_cliente"].fields]
PAYMENT_COLUMNS = [f.name for f in INPUT_SCHEMAS["pago_atencion"].fields]

# Result table of the community-service job: widths in characters and the
# largest visit count, as declared for the target table.
COMMUNITY_SERVICE_WIDTHS = {
    "unidad": 50,
    "run_medico": 15,
    "nombre_medico": 50,
    "correo_institucional": 25,
    "destinacion": 50,
}
COMMUNITY_SERVICE_MAX_VISITS = 99999
COMMUNITY_SERVICE_SCHEMA = _schema(
    ("id_med_scomun", L), ("unidad", S), ("run_medico", S), ("nombre_medico", S),
    ("correo_institucional", S), ("total_aten_medicas", L), ("destinacion", S),
)
