"""The nightly batch: rules, threshold report and scoring over one snapshot of the raw table.

Ingestion keeps appending while the batch runs. Reading the table once pins
its file listing (for a streaming sink folder, its committed log), and every
report below uses that one DataFrame, so all of them see the same rows even
as new files land. ``copy=True`` also materializes the snapshot into the
checkpoint folder, for tables whose files may be rewritten underneath.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import scoring, thresholds
from paysift.plans.rules import RulesRun, run_rules
from paysift.session import materialize
from paysift.sources.tables import table_path


@dataclass
class NightlyRun:
    rows: int
    rules: RulesRun
    threshold_report: DataFrame
    best_threshold: DataFrame
    scoring: scoring.ScoringRun | None
    summary: DataFrame


def run_nightly(spark: SparkSession, raw_path: str, copy: bool = False) -> NightlyRun:
    """Run every nightly report over one snapshot of the table at ``raw_path``."""
    snapshot = spark.read.parquet(raw_path)
    if copy:
        snapshot = materialize(snapshot)
    rules_run = run_rules(spark, snapshot)
    report = materialize(thresholds.threshold_report(snapshot))
    best = thresholds.best_threshold(report)
    try:
        scored = scoring.score_transactions(snapshot)
    except scoring.NotEnoughRows:
        scored = None

    items: list[tuple[str, str, float]] = [("snapshot", "rows", float(rules_run.total_rows))]
    for r in rules_run.summary.collect():
        items.append(("rules", r["rule"], float(r["hits"])))
    b = best.first()
    items.append(("thresholds", "best_threshold", float(b["threshold"])))
    items.append(("thresholds", "best_total_cost", float(b["total_cost"])))
    if scored is not None:
        flags = scored.scored.groupBy().sum("ml_fraud_flag").first()[0] or 0
        items.append(("scoring", "scored_rows", float(scored.space.rows)))
        items.append(("scoring", "flagged_rows", float(flags)))
    summary = spark.createDataFrame(items, "report string, item string, value double")
    return NightlyRun(rules_run.total_rows, rules_run, report, best, scored, summary)


def nightly_fraud_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the nightly batch: snapshot size, rule hits, best threshold, scoring counts."""
    return run_nightly(spark, table_path(data_dir, "txn_feed")).summary
