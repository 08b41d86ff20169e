"""The late-payment risk model: calibrated on held-out payments, and able to
learn a planted signal."""

import math
from datetime import date, datetime, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from rulebatch.plans import risk
from rulebatch.sources.tables import Tables
from tests.conftest import data_root


def test_held_out_predictions_are_calibrated(spark):
    t = Tables(spark, data_root("sf0.01"))
    features = risk.payment_features(t.pago_atencion, t.atencion, t.paciente, t.especialidad)
    labelled = features.where(F.col("label").isNotNull())
    train, held_out = labelled.randomSplit([0.7, 0.3], seed=17)
    model = risk.fit_risk_model(train, t.especialidad)
    scored = model.transform(held_out).select(
        "label", vector_to_array("probability")[1].alias("p")
    )
    base_rate = train.agg(F.avg("label")).first()[0]
    stats = scored.agg(
        F.avg("p").alias("mean_p"),
        F.avg("label").alias("rate"),
        F.avg(-(F.col("label") * F.log("p") + (1 - F.col("label")) * F.log(1 - F.col("p")))).alias("loss"),
        F.avg(
            -(F.col("label") * math.log(base_rate) + (1 - F.col("label")) * math.log(1 - base_rate))
        ).alias("base_loss"),
    ).first()
    assert abs(stats.mean_p - stats.rate) < 0.03
    assert stats.loss <= stats.base_loss + 0.01


def test_model_learns_a_planted_signal(spark):
    # Made-up clinic rows for the test: 80% of speciality 2's payments are late
    # and 20% of speciality 1's, so the best possible AUC is 0.8.
    especialidad = spark.createDataFrame([(1, "Medicina General"), (2, "Reumatología")], "esp_id int, nombre string")
    paciente = spark.createDataFrame([(10, date(1950, 1, 1)), (11, date(1990, 6, 1))],
                                     "pac_run long, fecha_nacimiento date")
    visits, payments = [], []
    for i in range(2000):
        esp = 1 + i % 2
        seen = datetime(2024, 1, 1) + timedelta(days=i % 300)
        due = seen + timedelta(days=30)
        late = (i % 10 < 9) if esp == 2 else (i % 10 == 0)
        paid = due + timedelta(days=5 if late else -3)
        visits.append((i, seen, 10 + i % 2, esp))
        payments.append((i, due, paid, 10000 + i, paid))
    atencion = spark.createDataFrame(visits, "ate_id long, fecha_atencion timestamp_ntz, pac_run long, esp_id int")
    pago = spark.createDataFrame(
        payments,
        "ate_id long, fecha_venc_pago timestamp_ntz, fecha_pago timestamp_ntz, monto_a_cancelar long, "
        "fecha_carga timestamp_ntz",
    )
    features = risk.payment_features(pago, atencion, paciente, especialidad)
    train, held_out = features.randomSplit([0.7, 0.3], seed=3)
    model = risk.fit_risk_model(train, especialidad)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held_out))
    assert auc > 0.75


def test_open_payments_are_scored(spark):
    root = data_root("sf0.001")
    scored = risk.run_late_payment_risk_model(spark, root)
    t = Tables(spark, root)
    open_count = (
        t.pago_atencion.dropDuplicates()
        .join(t.atencion.select("ate_id"), "ate_id")
        .where(F.col("fecha_pago").isNull())
        .count()
    )
    rows = scored.collect()
    assert len(rows) == open_count
    assert all(0.0 <= r.prob_atraso <= 1.0 for r in rows)
