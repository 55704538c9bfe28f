"""Model jobs: type categories, features, the isolation forest and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import classifier, drift, features, forest, ledger, scoring, stored_model, thresholds
from paysift.session import materialize, scratch_path
from paysift.sources.tables import read_transactions

LAST_FIT = "2026-03-31 00:00:00"  # when the model was last fitted, in the ingestion host's local time
INVESTIGATED_UNTIL = "2026-03-25 00:00:00"  # labels of rows ingested before are final
RISK_CUTOFFS = tuple(range(10, 100, 10))


def type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each normalized type, its code-point rank and whether it is the dropped reference."""
    return features.type_values(read_transactions(spark, data_dir))


def one_hot_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's normalized type as a vector of indicators, first category dropped."""
    raw = read_transactions(spark, data_dir)
    return features.one_hot_type(raw).select("txn_id", "batch_id", "type", "type_vector")


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each scoring feature."""
    rows = features.prepare_scoring_rows(read_transactions(spark, data_dir))
    return features.fit_feature_space(rows).moments_frame(spark)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardized feature vector of every scoring row."""
    _, rows = scoring.featurize(read_transactions(spark, data_dir))
    return rows.select("txn_id", "batch_id", "features")


def isolation_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted forest's nodes: one row per node of each of the 100 trees."""
    space, rows = scoring.featurize(read_transactions(spark, data_dir), compact=True)
    model = forest.fit_isolation_forest(rows, n_rows=space.rows, indicators=features.indicator_values(space))
    return spark.createDataFrame(model.nodes, forest.NODE_SCHEMA)


def decision_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring row's decision value; negative for the most isolated one percent."""
    space, rows = scoring.featurize(read_transactions(spark, data_dir), compact=True)
    model = forest.fit_isolation_forest(rows, n_rows=space.rows, indicators=features.indicator_values(space))
    scored, _ = forest.decision_scores(rows, model, count=space.rows, indicators=features.indicator_values(space))
    return scored.select("txn_id", "batch_id", "decision")


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored table, every scoring row with its outlier flag and 0-100 risk, and read it back."""
    return scoring.run_scoring_job(read_transactions(spark, data_dir), scratch_path(spark, "scored")).scored


def score_new_transactions(spark: SparkSession, data_dir: str, last_fit: str = LAST_FIT) -> DataFrame:
    """Rows ingested since the last fit, scored by the stored model and appended to the scored table.

    The nightly part fits on the rows before ``last_fit``, writes the scored table and stores the model. With too few rows
    there is no model, and no row is scored.
    """
    raw = read_transactions(spark, data_dir)
    since = F.lit(last_fit).cast("timestamp_ntz")
    scored, models = scratch_path(spark, "scored"), scratch_path(spark, "models")
    try:
        run = scoring.run_scoring_job(raw.where(F.col("ingested_at") < since), scored)
    except scoring.NotEnoughRows:
        empty = scoring.prepare_scoring_rows(raw).limit(0).withColumn("decision", F.lit(0.0))
        return empty.select(*stored_model.ROW_COLUMNS, *scoring.scored_columns(0.0, 1.0))
    stored_model.save_model(spark, run, models)
    stored_model.score_appended(raw, stored_model.load_model(spark, models), scored, since=last_fit)
    return spark.read.parquet(scored).where(F.col("ingested_at") >= since)


def feature_drift(spark: SparkSession, data_dir: str, last_fit: str = LAST_FIT) -> DataFrame:
    """How far each feature of the rows since the last fit has moved from the fitted ones."""
    return drift.feature_drift(read_transactions(spark, data_dir), last_fit)


def risk_cutoff_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of alerting above each of nine risk scores, and which one is cheapest."""
    raw = read_transactions(spark, data_dir)
    try:
        scored = scoring.score_transactions(raw, also=("isFraud",)).scored
    except scoring.NotEnoughRows:
        return thresholds.cutoff_costs(raw.withColumn("ml_risk_score", F.lit(0.0)), "ml_risk_score", RISK_CUTOFFS).limit(0)
    return thresholds.cutoff_costs(scored, "ml_risk_score", RISK_CUTOFFS)


def fraud_classifier(spark: SparkSession, data_dir: str, investigated_until: str = INVESTIGATED_UNTIL) -> DataFrame:
    """Fraud probability and alert of every transaction that arrived after the last investigated one.

    Learns from the investigated transactions and stores the model. Without both labels among them, no row is returned.
    """
    columns = (*classifier.INPUT_COLUMNS, "isFraud", "ingested_at", "batch_id")
    first = materialize(ledger.dedup_redelivered(read_transactions(spark, data_dir), columns))
    until = F.lit(investigated_until).cast("timestamp_ntz")
    path = scratch_path(spark, "fraud-classifier")
    if not classifier.fit_fraud_classifier(first.where(F.col("ingested_at") < until), path):
        return spark.createDataFrame([], "txn_id bigint, fraud_probability double, alert boolean")
    return classifier.fraud_probabilities(first.where(F.col("ingested_at") >= until), path)
