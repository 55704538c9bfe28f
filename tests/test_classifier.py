"""The fraud classifier against amount thresholds, on rows it has not seen."""

import random

from pyspark.sql import functions as F

from paysift.operators.classifier import fit_fraud_classifier, fraud_probabilities
from paysift.operators.ledger import dedup_redelivered
from paysift.plans import model
from paysift.schema import THRESHOLD_CANDIDATES

SCHEMA = (
    "txn_id long, type string, amount double, oldbalanceOrg double, newbalanceOrig double,"
    " oldbalanceDest double, newbalanceDest double, isFraud long"
)


def cost(rows, alert):
    return sum(20 * (alert(r) and not r.isFraud) + 500 * (r.isFraud and not alert(r)) for r in rows if r.isFraud in (0, 1))


def test_alerts_cost_less_than_any_threshold(spark, sf_mid):
    got = model.fraud_classifier(spark, sf_mid)
    assert got.dtypes == [("txn_id", "bigint"), ("fraud_probability", "double"), ("alert", "boolean")]
    first = dedup_redelivered(spark.read.parquet(f"{sf_mid}/txn_feed.parquet"))
    new = first.where(F.col("ingested_at") >= F.lit(model.INVESTIGATED_UNTIL).cast("timestamp_ntz"))
    rows = got.join(new, "txn_id").collect()
    assert len(rows) == got.count() == new.count()
    assert all(0 <= r.fraud_probability <= 1 and r.alert == (500 * r.fraud_probability > 20 * (1 - r.fraud_probability)) for r in rows)
    others = [cost(rows, lambda r, t=t: r.amount is not None and r.amount > t and r.amount == r.amount) for t in THRESHOLD_CANDIDATES]
    assert cost(rows, lambda r: r.alert) < min(*others, cost(rows, lambda r: False))


def made_payments(n):
    """Invented payments: half of those that empty an account are fraud, no other is."""
    draw = random.Random(3)
    rows = []
    for i in range(n):
        amount, emptied = float(draw.randrange(1, 10_000)), i % 10 == 0
        old = amount if emptied else amount * 3
        rows.append((i, draw.choice(["TRANSFER", "cash_out"]), amount, old, old - amount, 0.0, amount, int(emptied and draw.random() < 0.5)))
    return rows


def test_probabilities_hold_for_sampled_rows_and_odd_rows(spark, workdir):
    labelled = spark.createDataFrame(made_payments(4000), SCHEMA)
    assert fit_fraud_classifier(labelled, f"{workdir}/model", max_rows=1000, trees=20)
    odd = [
        (-1, None, None, None, None, None, None, None),
        (-2, "never seen", float("nan"), float("inf"), 0.0, -5.0, float("-inf"), 7),
        (-3, "TRANSFER", 500.0, 500.0, 0.0, 0.0, 500.0, None),
        (-3, "TRANSFER", 500.0, 500.0, 0.0, 0.0, 500.0, 0),
        (-4, "TRANSFER", 500.0, 1500.0, 1000.0, 0.0, 500.0, 1),
    ]
    got = [tuple(r) for r in fraud_probabilities(spark.createDataFrame(odd, SCHEMA), f"{workdir}/model").collect()]
    assert sorted(r[0] for r in got) == [-4, -3, -3, -2, -1]
    chance = {r[0]: r[1] for r in got}
    assert all(0 <= p <= 1 for p in chance.values())
    assert 0.35 < chance[-3] < 0.65 and chance[-4] < 0.02
    assert len({r for r in got if r[0] == -3}) == 1  # the label of a scored row plays no part


def test_one_label_gives_no_model(spark, workdir):
    honest = spark.createDataFrame(made_payments(50), SCHEMA).withColumn("isFraud", F.lit(0).cast("long"))
    assert not fit_fraud_classifier(honest, f"{workdir}/none")
    assert not fit_fraud_classifier(honest.limit(0), f"{workdir}/none")


def test_job_without_investigated_rows_returns_none(spark, sf_small):
    got = model.fraud_classifier(spark, sf_small, investigated_until="2026-01-01 00:00:00")
    assert got.columns == ["txn_id", "fraud_probability", "alert"] and got.isEmpty()
