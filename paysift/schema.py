"""Column names, types and business constants shared across the package.

Column names keep the upstream spelling of the payment feed, including
``oldbalanceOrg`` next to ``newbalanceOrig``, so that upstream files load
without renaming.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields every transaction record must carry, in upstream order.
TRANSACTION_FIELDS = (
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
)
MONEY_FIELDS = ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
TEXT_FIELDS = ("type", "nameOrig", "nameDest")
WHOLE_FIELDS = ("step", "isFraud")

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("step", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("isFraud", T.LongType()),
    ]
)

# Columns of the stored raw transactions table, in stored order.
FEED_COLUMNS = (
    "txn_id",
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
    "event_ts",
    "ingested_at",
    "batch_id",
)

# Columns of the scored snapshot the dashboard reads.
SCORED_COLUMNS = (
    "txn_id",
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "balance_anomaly_flag",
    "ingested_at",
    "ml_fraud_flag",
    "ml_risk_score",
)

# Rule 1: a transfer larger than this out of an account with zero balance.
ZERO_BALANCE_MIN_AMOUNT = 100000
# Rule 2: this many transactions by one sender in one hour.
VELOCITY_MIN_COUNT = 3
# Rule 3: amounts above mean plus this many standard deviations.
SIGMA_MULTIPLIER = 3
# The rules report the largest few hits.
RULE_TOP_K = 5
# The rules job warns below this many rows; scoring stops below its own minimum.
RULES_MIN_ROWS = 100
SCORING_MIN_ROWS = 500

# Candidate alert thresholds on amount, in the order they are evaluated.
THRESHOLD_CANDIDATES = (10000, 50000, 100000, 250000, 500000, 1000000, 2000000)
# Cost of one false alarm (customer friction) and of one missed fraud (loss).
FALSE_ALARM_COST = 20.0
MISSED_FRAUD_COST = 500.0

# Isolation forest settings of the scoring job.
FOREST_TREES = 100
FOREST_SAMPLE_SIZE = 256
FOREST_CONTAMINATION = 0.01
FOREST_SEED = 42
