"""Shared fixtures: one local Spark session and an independent SQL engine
over the same Parquet tables."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from rulebatch.session import RECOMMENDED_CONF

TABLES = [
    "tipo_cliente", "credito", "cliente", "credito_cliente", "cuota_credito_cliente",
    "empleado", "especialidad", "unidad", "paciente", "medico", "atencion", "pago_atencion",
]


def data_root(name: str) -> str:
    """Folder of one test data set (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rulebatch-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("rulebatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="rulebatch-run-")


def duck_for(root: str):
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return Decimal(value).normalize()
    if isinstance(value, bool):
        return value
    if isinstance(value, (datetime, date, str, int)):
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def rows_of(df):
    return sorted([tuple(_norm(v) for v in row) for row in df.collect()], key=_sort_key)


def sql_rows(root: str, sql: str):
    con = duck_for(root)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = sorted([tuple(_norm(v) for v in row) for row in cur.fetchall()], key=_sort_key)
    return names, rows


def assert_same_rows(df, root: str, sql: str):
    names, expected = sql_rows(root, sql)
    assert df.columns == names
    actual = rows_of(df)
    assert len(actual) == len(expected)
    for got, want in zip(actual, expected):
        assert got == want, (got, want)
