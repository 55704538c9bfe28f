"""Dashboard jobs over the scored snapshot, and CSV exports for BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import dashboard
from paysift.session import scratch_path
from paysift.sources.export import export_csv
from paysift.sources.tables import read_scored, read_transactions


def risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk scores in ten bins of width 10."""
    return dashboard.risk_histogram(read_scored(spark, data_dir))


def risk_histogram_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-score bins per stored transaction type."""
    return dashboard.risk_histogram_by_type(read_scored(spark, data_dir))


def fraud_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 riskiest flagged transactions."""
    return dashboard.fraud_watchlist(read_scored(spark, data_dir))


def account_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sending accounts with flagged transactions, with flag count, peak risk and volume."""
    return dashboard.account_watchlist(read_scored(spark, data_dir))


def risk_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the risk score."""
    return dashboard.risk_quantiles_approx(read_scored(spark, data_dir))


def export_scores_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the scored table as a CSV folder and return it read back.

    Without ``path`` the folder is a fresh one under the session's checkpoint folder.
    """
    target = path or scratch_path(spark, "scores-csv")
    return export_csv(read_scored(spark, data_dir), target)


def export_dashboard_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the whole raw transactions table as a CSV folder and return it read back."""
    target = path or scratch_path(spark, "dashboard-csv")
    return export_csv(read_transactions(spark, data_dir), target)
