"""How fast bills are collected, open bills included.

Counting only paid bills would make the clinic look faster than it is, and taking open
bills as unpaid for ever would make it look slower. Here an open bill counts as long as
it is known to be open, and no longer (the product-limit estimate of Kaplan and Meier).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.functions.dates import ntz, whole_days
from rulebatch.plans.loyalty import DEFAULT_AS_OF
from rulebatch.sources.tables import Tables


def collection_curve(atencion: DataFrame, pago_atencion: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each speciality's bills still unpaid after every age at which one was paid.

    Bills are added up by speciality and age before the windows, which therefore see one
    row a day at most.
    """
    end = ntz(as_of)
    visits = atencion.where(F.col("fecha_atencion") < end).select("ate_id", "esp_id", "fecha_atencion")
    bills = pago_atencion.dropDuplicates().select("ate_id", "fecha_pago").join(visits, "ate_id")
    paid = F.coalesce(F.col("fecha_pago") <= end, F.lit(False))
    age = F.greatest(whole_days(F.col("fecha_atencion"), F.when(paid, F.col("fecha_pago")).otherwise(end)), F.lit(0))
    by_age = bills.groupBy("esp_id", age.alias("dias")).agg(F.count("*").alias("n"), F.count_if(paid).alias("pagadas"))
    older = Window.partitionBy("esp_id").orderBy(F.desc("dias"))
    younger = Window.partitionBy("esp_id").orderBy("dias")
    at_risk = by_age.withColumn("en_riesgo", F.sum("n").over(older)).where("pagadas > 0")
    left = F.product(1 - F.col("pagadas") / F.col("en_riesgo")).over(younger)
    return at_risk.select("esp_id", "dias", "en_riesgo", "pagadas", left.alias("proporcion_impaga"))


def run_bill_collection_curve(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return collection_curve(t.atencion, t.pago_atencion)
