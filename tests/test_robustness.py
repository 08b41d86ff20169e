"""Tables in several files, failed and repeated publications, session zones, and passwords."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rulebatch import __main__ as command
from rulebatch.functions.dates import whole_days
from rulebatch.functions.numbers import int_div
from rulebatch.plans import deferral
from rulebatch.schemas import INPUT_SCHEMAS
from rulebatch.sinks.jobs import write_by_year
from rulebatch.sinks.snapshots import SnapshotStore
from rulebatch.sources.tables import Tables
from rulebatch.streaming import jobs as streams
from tests.conftest import data_root, rows_of

ROOT = data_root("sf0.001")


@pytest.fixture(scope="module")
def folder_root(spark, tmp_path_factory):
    """The same tables, each stored as a folder of three files."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in INPUT_SCHEMAS:
        spark.read.parquet(f"{ROOT}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize(
    "run",
    [
        streams.run_doctor_visit_counts_stream,
        streams.run_daily_visit_counts_stream,
        streams.run_loyalty_points_stream,
        streams.run_late_payment_fines_stream,
    ],
)
def test_streams_read_tables_of_several_files(spark, folder_root, run):
    rows = rows_of(run(spark, folder_root))
    assert rows and rows == rows_of(run(spark, ROOT))


def test_publication_goes_on_after_a_failed_run(spark, scratch_dir):
    store = SnapshotStore(spark, f"{scratch_dir}/store")
    assert store.current("a") is None
    store.commit({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception):
        broken = spark.range(3).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
        store.commit({"a": spark.range(2), "b": broken})
    assert store.current("a").count() == 1
    store.commit({"a": spark.range(3), "b": spark.range(3)})
    assert store.current("a").count() == store.current("b").count() == 3


def test_rerun_clears_a_year_without_rows(spark, scratch_dir):
    path = f"{scratch_dir}/years"
    rows = spark.createDataFrame([(1, 2020), (2, 2021)], "id long, anno int")
    write_by_year(rows, path, years=[2020, 2021])
    write_by_year(rows.where("anno = 2021"), path, years=[2020, 2021])
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(2, 2021)]


def test_days_do_not_depend_on_the_session_zone(spark):
    times = [(datetime(2024, 9, 8), datetime(2024, 9, 10)), (datetime(2024, 9, 10), datetime(2024, 9, 8, 1))]
    frame = spark.createDataFrame(times, "due timestamp_ntz, paid timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/Santiago"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [r[0] for r in frame.select(whole_days(F.col("due"), F.col("paid"))).collect()] == [2, -1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_integer_division_is_exact(spark):
    values = [2**60 + i for i in range(50)] + [-(2**60) - 7, -7, 7]
    frame = spark.createDataFrame([(v,) for v in values], "v long")
    assert [r[0] for r in frame.select(int_div(F.col("v"), 11)).collect()] == [abs(v) // 11 * (1 if v > 0 else -1) for v in values]


@pytest.mark.parametrize("report", command.WRITTEN_ONLY)
def test_passwords_are_never_printed(report, capsys):
    with pytest.raises(SystemExit):
        command.main([report, ROOT])
    assert capsys.readouterr().out == ""


def test_deferral_shuffles_the_installments_once(spark):
    """Without broadcasts, every row of the new table is clustered by loan and never moved again."""
    t = Tables(spark, data_root("sf0.001"))
    requests = t.credito_cliente.select("nro_cliente", "nro_solic_credito", F.lit(1).alias("cant_postergar"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = deferral.defer_installments(requests, t.credito_cliente, t.credito, t.cuota_credito_cliente).table
        plan = table._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not [line for line in exchanges if "nro_cuota" in line.split("hashpartitioning")[1].split(")")[0]]
