"""The usual orders in which patients pass through specialities.

A treatment is a run of visits without a long pause. A path is an order of specialities,
with other visits allowed in between. Paths are found by growing them: one is kept only
if enough treatments contain it, since no longer one can be more frequent.
"""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.session import checkpoint_dir
from rulebatch.sources.tables import Tables

PAUSE_DAYS = 90
#: Smallest share of treatments that makes a path a usual one.
LEAST_SHARE = 0.005


def treatments(atencion: DataFrame, pause_days: int = PAUSE_DAYS) -> DataFrame:
    """Runs of two or more visits of a patient, each soon after the one before.

    ``steps`` lists the specialities in order of visit time, then visit id.
    """
    in_order = Window.partitionBy("pac_run").orderBy("fecha_atencion", "ate_id")
    pause = F.make_dt_interval(F.lit(pause_days))
    starts = F.coalesce(F.col("fecha_atencion") > F.lag("fecha_atencion").over(in_order) + pause, F.lit(True))
    visits = atencion.select("pac_run", "fecha_atencion", "ate_id", "esp_id", starts.cast("int").alias("starts"))
    numbered = visits.withColumn("run", F.sum("starts").over(in_order))
    steps = F.transform(F.array_sort(F.collect_list(F.struct("fecha_atencion", "ate_id", "esp_id"))), lambda v: v["esp_id"])
    return numbered.groupBy("pac_run", "run").agg(steps.alias("steps")).where(F.size("steps") > 1)


def care_pathways(atencion: DataFrame, least_share: float = LEAST_SHARE, pause_days: int = PAUSE_DAYS) -> DataFrame:
    """Every path of two or more specialities in at least this share of the treatments.

    Each round extends the paths found so far by one speciality. For a path and a treatment
    only the earliest end matters, because it leaves the most visits to go on from. These ends
    far outnumber the visits, so they are never stored: each round follows the known paths
    through the treatments again and passes on nothing but counts. All treatments of a patient
    are in one row, so patients are counted without comparing them.
    """
    spark = atencion.sparkSession
    checkpoint_dir(spark)
    by_patient = treatments(atencion, pause_days).groupBy("pac_run").agg(F.collect_list("steps").alias("rests"))
    # Few bytes make much work here, so the rows are dealt out evenly, whatever their size.
    patients = by_patient.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).checkpoint()
    least = ceil((patients.agg(F.sum(F.size("rests"))).first()[0] or 0) * Decimal(str(least_share)))
    # ``rests`` holds what is left of each treatment after the path's earliest end.
    followed = patients.where(F.col("pac_run").isNotNull()).select(F.lit("").alias("path"), "rests")
    found = []
    while True:
        longer = followed.select("path", F.explode(F.array_distinct(F.flatten("rests"))).alias("next"), "rests")
        going_on = F.filter("rests", lambda rest: F.array_contains(rest, F.col("next")))
        # Most patients follow a path in one treatment only, which needs no second look.
        n = F.when(F.size("rests") == 1, 1).otherwise(F.size(going_on))
        counts = longer.groupBy("path", "next").agg(F.sum(n).alias("n_tratamientos"), F.count("*").alias("n_pacientes"))
        ruta = F.concat_ws(">", F.nullif("path", F.lit("")), F.col("next").cast("string"))
        usual = counts.where(F.col("n_tratamientos") >= least).withColumn("ruta", ruta).checkpoint()
        found.append(usual.select("ruta", "n_tratamientos", "n_pacientes"))
        if usual.isEmpty():
            break
        after = lambda rest: F.slice(rest, F.array_position(rest, F.col("next")).cast("int") + 1, F.size(rest))
        # However many treatments there are, an average one with n paths allows for n / least_share usual ones at most.
        followed = longer.join(F.broadcast(usual.select("path", "next", "ruta")), ["path", "next"]).select(
            F.col("ruta").alias("path"),
            F.filter(F.transform(going_on, after), lambda rest: F.size(rest) > 0).alias("rests"),
        )
    # The first round's paths are single specialities.
    paths = found[1] if len(found) > 1 else found[0]
    for more in found[2:]:
        paths = paths.unionByName(more)
    return paths


def run_care_pathways(spark: SparkSession, root: str) -> DataFrame:
    return care_pathways(Tables(spark, root).atencion)
