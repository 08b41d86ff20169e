"""The highest debt each customer ever had, over all loans together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.plans.deferral import LOAN, clean_installments
from rulebatch.sources.tables import Tables


def peak_debt(credito_cliente: DataFrame, installments: DataFrame) -> DataFrame:
    """Highest debt, its first moment, the first lower one after it, and the loans owed at the peak.

    An installment is owed from the grant of its loan until it is paid. Debt only changes
    at grants and payments, so a sweep over these moments finds the peak. All changes of a
    customer at one moment are added up before the sweep: they take effect together, and
    the most active customer has no more rows than moments.
    """
    paid = clean_installments(installments).select(LOAN, F.col("fecha_pago_cuota").alias("until"), F.col("valor_cuota").alias("value"))
    granted = credito_cliente.select(LOAN, "nro_cliente", F.col("fecha_otorga_cred").alias("since"))
    owed = paid.join(granted, LOAN).where(F.col("until").isNull() | (F.col("until") > F.col("since")))
    loans = owed.groupBy(LOAN, "nro_cliente", "since").agg(
        F.sum("value").alias("value"), F.when(F.count_if(F.col("until").isNull()) == 0, F.max("until")).alias("closed")
    )
    change = lambda at, value, n: F.struct(at.alias("at"), value.cast("long").alias("value"), n.cast("long").alias("loans"))

    def end(at: str, value: Column, n: int) -> Column:
        """What ends at a moment. What never ends is a change by nothing at the grant:
        leaving it out would make Spark shuffle the installments twice."""
        ends = F.col(at).isNotNull()
        return change(F.coalesce(at, "since"), F.when(ends, value).otherwise(0), F.when(ends, n).otherwise(0))

    grant = change(F.col("since"), F.col("value"), F.lit(1))
    changes = loans.select("nro_cliente", F.explode(F.array(grant, end("closed", F.lit(0), -1))).alias("c")).unionByName(
        owed.select("nro_cliente", end("until", -F.col("value"), 0).alias("c"))
    )
    moments = changes.groupBy("nro_cliente", "c.at").agg(F.sum("c.value").alias("value"), F.sum("c.loans").alias("loans"))

    by_customer = Window.partitionBy("nro_cliente")
    so_far = by_customer.orderBy("at")
    debts = moments.select(
        "nro_cliente", "at", F.sum("value").over(so_far).alias("debt"), F.sum("loans").over(so_far).alias("loans")
    )
    owing = F.when(F.col("loans") > 0, F.col("debt"))
    debts = debts.withColumn("top", F.max(owing).over(by_customer))
    debts = debts.withColumn("first", F.min(F.when(owing == F.col("top"), F.col("at"))).over(by_customer))
    return debts.groupBy("nro_cliente").agg(
        F.first("top").alias("deuda_maxima"),
        F.first("first").alias("desde"),
        F.min(F.when((F.col("at") > F.col("first")) & (F.col("debt") < F.col("top")), F.col("at"))).alias("hasta"),
        F.max(F.when(F.col("at") == F.col("first"), F.col("loans"))).alias("n_creditos"),
    )


def run_customer_peak_debt(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return peak_debt(t.credito_cliente, t.cuota_credito_cliente)
