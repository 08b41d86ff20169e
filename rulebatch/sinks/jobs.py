"""Jobs that publish their results.

Each job reads the input tables under ``root``, builds its plan and
publishes through a :class:`SnapshotStore` (or partitioned folders), and
returns a small run report. Nothing personal (such as passwords) is logged
or returned in the report.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rulebatch.operators.relational import upsert_by_key
from rulebatch.plans import close, deferral, fines, income, loyalty, patients, payments, quality, service, staff
from rulebatch.plans.loyalty import POINTS_COLUMNS
from rulebatch.schemas import COMMUNITY_SERVICE_SCHEMA, INPUT_SCHEMAS
from rulebatch.sinks.snapshots import SnapshotStore
from rulebatch.sources.tables import Tables


def loyalty_points_job(spark: SparkSession, root: str, store: SnapshotStore, as_of=loyalty.DEFAULT_AS_OF,
                       requests: DataFrame | None = None) -> dict:
    """Upsert this run's points into the points table (by customer) and
    publish the rejects. With ``requests`` (national id texts) only those
    customers are scored and unmatched requests are rejects too."""
    t = Tables(spark, root)
    rejects = loyalty.point_rejects(t.cliente, t.tipo_cliente).select(
        "run_cliente", F.col("motivo")
    )
    if requests is None:
        points = loyalty.loyalty_points_table(t.cliente, t.tipo_cliente, t.credito_cliente, as_of)
    else:
        status = loyalty.points_for_requests(requests, t.cliente, t.tipo_cliente, t.credito_cliente, as_of)
        accepted = status.where(F.col("estado") == "ok").select("nro_cliente")
        points = loyalty.loyalty_points_table(
            t.cliente.join(accepted, "nro_cliente", "left_semi"), t.tipo_cliente, t.credito_cliente, as_of
        )
        rejects = status.where(F.col("estado") != "ok").select("run_cliente", F.col("estado").alias("motivo"))
    old = store.current("cliente_todosuma")
    merged = points if old is None else upsert_by_key(old.select(*POINTS_COLUMNS), points, ["nro_cliente"])
    version = store.commit({"cliente_todosuma": merged, "rechazos_puntos": rejects})
    return {"version": version}


def deferral_job(spark: SparkSession, root: str, store: SnapshotStore, requests: DataFrame,
                 as_of=loyalty.DEFAULT_AS_OF) -> dict:
    """Apply a deferral batch to the current installment snapshot (or the
    stored input table the first time) and publish the new snapshot with the
    batch's rejects in one commit."""
    t = Tables(spark, root)
    installments = store.current("cuota_credito_cliente")
    if installments is None:
        installments = t.cuota_credito_cliente
    result = deferral.defer_installments(requests, t.credito_cliente, t.credito, installments, as_of)
    version = store.commit({"cuota_credito_cliente": result.table, "rechazos_postergacion": result.rejects})
    return {"version": version}


def payment_posting_job(spark: SparkSession, root: str, store: SnapshotStore, batch: DataFrame,
                        as_of=loyalty.DEFAULT_AS_OF) -> dict:
    """Post a batch of loan payments to the current installment snapshot (or the
    stored input table the first time); the new snapshot and the unused money land
    in one commit. Each call posts its batch, so a batch is handed over once."""
    installments = store.current("cuota_credito_cliente")
    if installments is None:
        installments = Tables(spark, root).cuota_credito_cliente
    result = payments.post_payments(batch, installments, as_of)
    version = store.commit({"cuota_credito_cliente": result.table, "pagos_sin_usar": result.unused})
    return {"version": version}


def income_calendar_job(spark: SparkSession, root: str, store: SnapshotStore) -> dict:
    """Bring the stored income calendar up to date with the current installment snapshot.

    Only the first call counts all installments. Later ones publish what changed since the
    snapshot that the calendar last stood for, and add these changes to it.
    """
    table = "cuota_credito_cliente"
    given = Tables(spark, root)[table]
    now = store.current(table)
    now = given if now is None else now
    last = store.latest_version("calendario_ingresos")
    if last is None:
        return {"version": store.commit({"calendario_ingresos": income.income_calendar(now)})}
    before = store.current(table, until=last)
    update = income.update_calendar(store.current("calendario_ingresos"), given if before is None else before, now)
    return {"version": store.commit({"calendario_ingresos": update.calendar, "cambios_cuotas": update.changes})}


def admissions_job(spark: SparkSession, root: str, store: SnapshotStore, admissions: DataFrame) -> dict:
    """Match admissions to patient files; those without exactly one file are set aside for review."""
    result = patients.match_files(admissions, patients.file_texts(Tables(spark, root).paciente))
    return {"version": store.commit({"ingresos_fichas": result.matches, "ingresos_por_revisar": result.review})}


def bank_batch_job(spark: SparkSession, root: str, store: SnapshotStore, requests: DataFrame,
                   as_of=loyalty.DEFAULT_AS_OF) -> dict:
    """The bank's whole batch: loyalty points for all customers, then the deferral
    requests; each publishes its table together with its rejects."""
    points = loyalty_points_job(spark, root, store, as_of)
    installments = deferral_job(spark, root, store, requests, as_of)
    return {"version_puntos": points["version"], "version_cuotas": installments["version"]}


def credentials_job(spark: SparkSession, root: str, store: SnapshotStore, as_of=staff.DEFAULT_AS_OF) -> dict:
    """Empty the credentials table, then publish the run only when the id
    range covers every employee. The report carries counts only."""
    empleado = Tables(spark, root).empleado
    rows = staff.credentials(empleado, as_of)
    store.commit({"usuario_clave": rows.limit(0)})
    check = staff.reconciliation(empleado).first()
    if check.publicado:
        store.commit({"usuario_clave": rows})
    return {"filas_total": check.filas_total, "filas_en_rango": check.filas_en_rango,
            "publicado": bool(check.publicado)}


def late_payment_fines_job(spark: SparkSession, root: str, store: SnapshotStore,
                           year: int = fines.DEFAULT_YEAR, bands: DataFrame | None = None) -> dict:
    """Replace the late-payer table with this year's rows.

    ``bands`` is the clinic's table of age discounts; without it the usual ones hold.
    Bands that share an age stop the job before it writes anything.
    """
    t = Tables(spark, root)
    late = fines.late_payments(t.pago_atencion, year)
    rows = fines.fine_rows(late, t.atencion, t.paciente, t.especialidad, bands=bands)
    version = store.commit({"pago_moroso": rows.select(*fines.FINE_COLUMNS)})
    return {"anno": year, "version": version}


def community_service_job(spark: SparkSession, root: str, store: SnapshotStore,
                          year: int = service.DEFAULT_YEAR) -> dict:
    """Recreate the community-service table with its constraint audit; the
    audit reports violations and never truncates values."""
    t = Tables(spark, root)
    rows = service.community_service(t.medico, t.unidad, t.atencion, year)
    audit = service.service_audit(rows)
    version = store.commit({"medico_servicio_comunidad": rows.to(COMMUNITY_SERVICE_SCHEMA), "auditoria_servicio": audit})
    top = service.top_visit_count(service.visit_counts(t.atencion, year)).first()[0]
    return {"anno": year, "max_aten": top, "version": version}


def clinic_yearly_close_job(spark: SparkSession, root: str, store: SnapshotStore,
                            year: int = close.DEFAULT_YEAR) -> dict:
    """Late-payer table, community-service table and control row in one commit."""
    version = store.commit(close.yearly_close(Tables(spark, root), year))
    return {"anno": year, "version": version}


def write_by_year(df: DataFrame, path: str, column: str = "anno", years: Iterable[int] = ()) -> None:
    """One folder per year; a rerun replaces the years it writes, never appends.

    Of ``years``, those without rows are replaced by an empty folder.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    if years:
        filled = {row[0] for row in df.where(F.col(column).isin(list(years))).select(column).distinct().collect()}
        for year in set(years) - filled:
            df.limit(0).drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={year}")


def fines_backfill_job(spark: SparkSession, root: str, path: str, years=range(2020, 2026)) -> None:
    write_by_year(fines.run_late_payment_fines_backfill(spark, root), path, years=years)


def points_history_job(spark: SparkSession, root: str, path: str, years=range(2020, 2025)) -> list[int]:
    """Write one year at a time and record it as done; after a stop the job
    resumes at the first year not recorded, rewriting a half-written year
    instead of adding to it. A call after a finished run starts over, so that
    corrected credits count. Returns the years written by this call."""
    progress = f"{path.rstrip('/')}/_progress"
    recorded = "anno int, pasada int"
    try:
        rows = [(r.anno, r.pasada or 0) for r in spark.read.schema(recorded).parquet(progress).collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    run = max((r[1] for r in rows), default=0)
    done = {year for year, of in rows if of == run}
    if done.issuperset(years):
        run, done = run + 1, set()
    t = Tables(spark, root)
    written = []
    for year in years:
        if year in done:
            continue
        rows = loyalty.points_history(t.cliente, t.tipo_cliente, t.credito_cliente, year, year)
        rows.drop("anno").write.mode("overwrite").parquet(f"{path.rstrip('/')}/anno={year}")
        spark.createDataFrame([(year, run)], recorded).coalesce(1).write.mode("append").parquet(progress)
        written.append(year)
    return written


def dedup_job(df: DataFrame, path: str) -> int:
    """Write the distinct rows and return how many repeated rows were dropped."""
    df.dropDuplicates().write.mode("overwrite").parquet(path)
    written = df.sparkSession.read.parquet(path).count()
    return df.count() - written


def visit_quarantine_job(spark: SparkSession, root: str, store: SnapshotStore) -> dict:
    t = Tables(spark, root)
    clean, held = quality.visit_quarantine(t.atencion, t.paciente, t.especialidad, t.medico)
    version = store.commit({"atencion_limpia": clean, "atencion_cuarentena": held})
    return {"version": version}


def input_audit_job(spark: SparkSession, root: str, store: SnapshotStore) -> dict:
    """Read every table with its declared schema (a type mismatch stops the
    run) and publish the audit."""
    t = Tables(spark, root)
    audit = quality.input_audit({name: t[name] for name in INPUT_SCHEMAS})
    return {"version": store.commit({"auditoria_entrada": audit})}
