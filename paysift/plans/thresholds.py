"""Threshold-cost jobs over the raw transactions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import thresholds
from paysift.sources.tables import read_transactions

REPORT_COLUMNS = ("threshold", "tp", "fp", "fn", "false_alarm_pct", "total_cost")


def confusion_at_threshold(spark: SparkSession, data_dir: str, threshold: int = 500000) -> DataFrame:
    """Confusion counts when alerting on amount above one threshold."""
    return thresholds.confusion_counts(read_transactions(spark, data_dir), (threshold,)).select(
        "threshold", "tp", "fp", "fn"
    )


def threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of each of the seven candidate thresholds, in candidate order."""
    report = thresholds.threshold_report(read_transactions(spark, data_dir))
    return report.orderBy("position").select(*REPORT_COLUMNS)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate threshold with the lowest total cost."""
    report = thresholds.threshold_report(read_transactions(spark, data_dir))
    return thresholds.best_threshold(report).select(*REPORT_COLUMNS)


def best_threshold_exhaustive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observed amount that, used as the threshold, gives the lowest total cost."""
    return thresholds.best_threshold_exhaustive(read_transactions(spark, data_dir))


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's cost with the threshold that was cheapest on the days before it."""
    return thresholds.threshold_backtest(read_transactions(spark, data_dir))
