"""Late-payment risk: the chance that an open visit payment will be paid late.

A logistic regression is trained on past payments (distinct rows with a
payment date), labelled 1 when paid after the due date. Features come from
the payment, its visit, speciality and patient: the speciality's daily fine
rate and code, the amount, the patient's age at the due date, days from the
visit to the due date, and the due date's month, weekday and hour. Open
payments (no payment date) are scored with the fitted model. Training and
scoring are distributed Spark ML stages; only the model's coefficients live
on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.functions.dates import completed_years
from rulebatch.plans.fines import speciality_rates
from rulebatch.schemas import PAYMENT_COLUMNS
from rulebatch.sources.tables import Tables

NUMERIC = ["multa_diaria", "log_monto", "edad", "dias_a_venc", "mes", "dia_semana", "hora_venc"]


def payment_features(
    pago_atencion: DataFrame, atencion: DataFrame, paciente: DataFrame, especialidad: DataFrame
) -> DataFrame:
    """One row per distinct payment with its features and, when paid, the label."""
    payments = pago_atencion.select(*PAYMENT_COLUMNS).dropDuplicates()
    visits = atencion.select("ate_id", "pac_run", "esp_id", "fecha_atencion")
    joined = (
        payments.join(visits, "ate_id", "inner")
        .join(paciente.select("pac_run", "fecha_nacimiento"), "pac_run", "left")
        .join(speciality_rates(especialidad), "esp_id", "left")
    )
    due = F.col("fecha_venc_pago")
    return joined.select(
        "ate_id",
        "fecha_venc_pago",
        "fecha_pago",
        F.coalesce(F.col("multa_diaria"), F.lit(0)).cast("double").alias("multa_diaria"),
        F.log1p(F.greatest(F.col("monto_a_cancelar"), F.lit(0))).alias("log_monto"),
        F.coalesce(completed_years(due, F.col("fecha_nacimiento")), F.lit(-1)).cast("double").alias("edad"),
        F.datediff(F.to_date(due), F.to_date("fecha_atencion")).cast("double").alias("dias_a_venc"),
        F.month(due).cast("double").alias("mes"),
        F.dayofweek(due).cast("double").alias("dia_semana"),
        F.hour(due).cast("double").alias("hora_venc"),
        F.coalesce(F.col("esp_id").cast("string"), F.lit("?")).alias("especialidad"),
        F.when(F.col("fecha_pago").isNotNull(), (F.col("fecha_pago") > due).cast("double")).alias("label"),
    )


def fit_risk_model(features: DataFrame, especialidad: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Only the regression reads the payments; speciality codes come from their table.

    The regression standardises its features by itself.
    """
    codes = especialidad.select(F.col("esp_id").cast("string").alias("especialidad"))
    coding = Pipeline(
        stages=[
            StringIndexer(inputCol="especialidad", outputCol="esp_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["esp_idx"], outputCols=["esp_vec"], handleInvalid="keep"),
        ]
    ).fit(codes)
    assembler = VectorAssembler(inputCols=[*NUMERIC, "esp_vec"], outputCol="features", handleInvalid="keep")
    regression = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[coding, assembler, regression]).fit(features.where(F.col("label").isNotNull()))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        "ate_id",
        "fecha_venc_pago",
        vector_to_array(F.col("probability"))[1].alias("prob_atraso"),
    )


def late_payment_risk(
    pago_atencion: DataFrame, atencion: DataFrame, paciente: DataFrame, especialidad: DataFrame
) -> DataFrame:
    """Open payments with their probability of being paid late."""
    features = payment_features(pago_atencion, atencion, paciente, especialidad)
    model = fit_risk_model(features, especialidad)
    return score(model, features.where(F.col("fecha_pago").isNull()))


def run_late_payment_risk_model(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return late_payment_risk(t.pago_atencion, t.atencion, t.paciente, t.especialidad)
