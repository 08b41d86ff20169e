"""The clinic's yearly close: fines and community service for one year.

Both results are built from the same visit counts and late payments and are
published together (see :func:`rulebatch.sinks.jobs.clinic_yearly_close_job`);
the control row summarises what was published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.operators.relational import one_row
from rulebatch.operators.sketches import heavy_hitters
from rulebatch.plans import fines, service
from rulebatch.sources.tables import Tables

DEFAULT_YEAR = 2024


def yearly_close(tables: Tables, year: int = DEFAULT_YEAR) -> dict[str, DataFrame]:
    """The late-payer table, the community-service table and the control row."""
    late = fines.late_payment_fines(
        tables.pago_atencion, tables.atencion, tables.paciente, tables.especialidad, year
    )
    assigned = service.community_service(tables.medico, tables.unidad, tables.atencion, year)
    counts = service.visit_counts(tables.atencion, year)
    control = one_row(
        late.agg(
            F.count(F.lit(1)).alias("n_morosos"),
            F.coalesce(F.sum("monto_multa"), F.lit(0)).cast("long").alias("multa_total"),
        ),
        assigned.agg(F.count(F.lit(1)).alias("n_servicio")),
        service.top_visit_count(counts),
    ).select(F.lit(year).cast("int").alias("anno"), "n_morosos", "multa_total", "n_servicio", "max_aten")
    return {"pago_moroso": late, "medico_servicio_comunidad": assigned, "control": control}


def run_clinic_yearly_close(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return yearly_close(Tables(spark, root), year)["control"]


def run_approx_heavy_hitter_doctors(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitters(Tables(spark, root).atencion, "med_run", share=0.01)
