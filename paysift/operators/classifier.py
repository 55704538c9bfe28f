"""Fraud probabilities learnt from investigated labels.

A random forest is fitted on labelled transactions and stored as one pipeline: the features, the types it
knows and the trees. Later runs load it and give new transactions a probability, without their labels.

Each probability is compared with the costs: an alert is worth its false alarm only where the fraud
it may stop is expected to cost more.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions import valid_label
from paysift.schema import FALSE_ALARM_COST, MISSED_FRAUD_COST, MONEY_FIELDS
from paysift.session import materialize, spread

LEARNED_ROWS = 2_000_000  # of each label, at most about this many are learned from
KNOWN_TYPES = 50  # the most frequent types get an indicator of their own
TREES = 100
DEPTH = 8
LEAF_ROWS = 5
SEED = 42
INPUT_COLUMNS = ("txn_id", "type", *MONEY_FIELDS)

# What a payment does to both accounts. A missing amount makes these missing, too.
_DERIVED = {
    "sender_gap": "oldbalanceOrg - amount - newbalanceOrig",
    "receiver_gap": "oldbalanceDest + amount - newbalanceDest",
    "left_over": "oldbalanceOrg - amount",
    "share_taken": "amount / nullif(oldbalanceOrg, 0)",
}


def _number(expression: str, name: str) -> str:
    """SQL for a value on a log scale that keeps its sign; 0 where it is no finite number."""
    usable = f"abs({expression}) < double('infinity')"
    return f"CASE WHEN {usable} THEN signum({expression}) * log1p(abs({expression})) ELSE 0D END AS f_{name}"


def _features() -> list:
    """Stages that turn the columns of a transaction into one vector."""
    numbers = {**{c: c for c in MONEY_FIELDS}, **_DERIVED}
    missing = [f"CASE WHEN abs({c}) < double('infinity') THEN 0D ELSE 1D END AS f_no_{c}" for c in MONEY_FIELDS]
    columns = [_number(expression, name) for name, expression in numbers.items()] + missing
    names = [c.rsplit(" AS ", 1)[1] for c in columns]
    return [
        SQLTransformer(statement=f"SELECT *, {', '.join(columns)}, array(coalesce(upper(type), '')) AS types FROM __THIS__"),
        CountVectorizer(inputCol="types", outputCol="f_types", vocabSize=KNOWN_TYPES, binary=True),
        VectorAssembler(inputCols=[*names, "f_types"], outputCol="features"),
    ]


def fit_fraud_classifier(
    labelled: DataFrame, path: str, max_rows: int = LEARNED_ROWS, trees: int = TREES, seed: int = SEED
) -> bool:
    """Learn from rows with ``isFraud`` 0 or 1 and store the model at ``path``, which must be new.

    Returns whether there is a model: both labels have to occur. Rows with another label are left out. Of a label with
    more than ``max_rows`` rows, about that many are drawn by a hash of ``txn_id``, and each stands for
    the others through its weight, so probabilities are those of the whole table.
    """
    usable = labelled.where(valid_label("isFraud")).select(*INPUT_COLUMNS, F.col("isFraud").cast("double").alias("label"))
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    if len(counts) < 2:
        return False
    shares = {label: min(1.0, max_rows / n) for label, n in counts.items()}
    share = F.when(F.col("label") == 1, F.lit(shares[1.0])).otherwise(F.lit(shares[0.0]))
    draw = F.pmod(F.xxhash64("txn_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = materialize(usable.where(draw < share).withColumn("weight", 1 / share))
    forest = RandomForestClassifier(
        weightCol="weight", numTrees=trees, maxDepth=DEPTH, minInstancesPerNode=LEAF_ROWS, maxBins=64, seed=seed
    )
    Pipeline(stages=[*_features(), forest]).fit(spread(drawn)).write().save(path)
    return True


def fraud_probabilities(
    rows: DataFrame, path: str, fp_cost: float = FALSE_ALARM_COST, fn_cost: float = MISSED_FRAUD_COST
) -> DataFrame:
    """``txn_id, fraud_probability, alert`` of every row, by the model stored at ``path``.

    Missing values and unknown types are allowed. An alert is raised where the expected loss of staying silent
    exceeds that of a false alarm.
    """
    scored = PipelineModel.load(path).transform(spread(rows.select(*INPUT_COLUMNS)))
    p = F.col("fraud_probability")
    return scored.select("txn_id", vector_to_array("probability")[1].alias("fraud_probability")).withColumn(
        "alert", F.lit(float(fn_cost)) * p > F.lit(float(fp_cost)) * (1 - p)
    )
