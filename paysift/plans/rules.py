"""Fraud-rule jobs over the raw transactions table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import alerts, networks, rules, trail
from paysift.schema import RULES_MIN_ROWS, SCORING_MIN_ROWS
from paysift.session import materialize
from paysift.sources.tables import read_transactions

log = logging.getLogger(__name__)

LAST_RUN = "2026-03-31 00:00:00"  # when the rules last ran, in the ingestion host's local time


def rule_zero_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 1: the five largest zero-balance transfers."""
    return rules.rule_zero_balance(read_transactions(spark, data_dir))


def rule_zero_balance_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 1 without the top-five limit."""
    return rules.rule_zero_balance(read_transactions(spark, data_dir), limit=None)


def rule_zero_balance_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 1 with receiver balances also zero."""
    return rules.rule_zero_balance_both_sides(read_transactions(spark, data_dir))


def sender_step_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and hour: count, volume and latest ingestion time."""
    return rules.sender_step_velocity(read_transactions(spark, data_dir))


def rule_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 2: the five busiest account-hours with at least three transactions."""
    return rules.rule_velocity(read_transactions(spark, data_dir))


def rule_velocity_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 2 without the top-five limit."""
    return rules.rule_velocity(read_transactions(spark, data_dir), limit=None)


def rolling_transfer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers by accounts with three or more transfers in a trailing hour of event time."""
    return rules.rolling_transfer_velocity(read_transactions(spark, data_dir))


def type_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type: rows, numeric amounts, mean and sample deviation of amount."""
    return rules.type_amount_stats(read_transactions(spark, data_dir))


def rule_three_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 3: the five largest per-type three-sigma outliers."""
    return rules.rule_three_sigma(read_transactions(spark, data_dir))


def rule_three_sigma_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 3 without the top-five limit."""
    return rules.rule_three_sigma(read_transactions(spark, data_dir), limit=None)


def rule_three_sigma_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 3 against the whole table's mean and deviation."""
    return rules.rule_three_sigma_global(read_transactions(spark, data_dir))


def combined_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row hit by any rule, labelled by rule."""
    return rules.combined_alerts(read_transactions(spark, data_dir))


def alert_precision_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule: hits, hits labelled fraud and not fraud, and the precision."""
    return alerts.alert_precision_by_rule(read_transactions(spark, data_dir))


def alert_changes(spark: SparkSession, data_dir: str, last_run: str = LAST_RUN) -> DataFrame:
    """Alerts that are new since the last run, and earlier ones that no longer hold."""
    return alerts.alert_changes(read_transactions(spark, data_dir), last_run)


def mule_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts tied together by fraudulent transfers, with their network and number of senders."""
    return networks.mule_networks(read_transactions(spark, data_dir))


def rule_mix_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of every combination of the three rules, and the cheapest one."""
    return alerts.rule_mix_costs(read_transactions(spark, data_dir))


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases for investigators: one per account and spell of alerts."""
    return alerts.alert_cases(read_transactions(spark, data_dir))


def stolen_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraudulent transfers and what may have carried their money on, hop by hop."""
    return trail.stolen_money_trail(read_transactions(spark, data_dir))


def volume_guard_frame(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """One row: the row count and whether it suffices for the rules and for scoring."""
    return raw.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        (F.col("row_count") >= RULES_MIN_ROWS).alias("rules_enough"),
        (F.col("row_count") >= SCORING_MIN_ROWS).alias("scoring_enough"),
    )


def volume_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the raw table holds enough rows for the rules (100) and for scoring (500)."""
    return volume_guard_frame(spark, read_transactions(spark, data_dir))


@dataclass
class RulesRun:
    """Result of one rules job: the row count, each rule's top hits and the hit summary."""

    total_rows: int
    enough: bool
    zero_balance: DataFrame
    velocity: DataFrame
    three_sigma: DataFrame
    summary: DataFrame


def run_rules(spark: SparkSession, raw: DataFrame) -> RulesRun:
    """The rules job: count the table, warn when small, run the three rules independently.

    Below ``RULES_MIN_ROWS`` rows the job logs a warning and still runs. The
    summary has one row per rule with every hit counted before any top-five
    limit; each rule's own top five comes back in its own order. One scan gives the row count, the
    zero-balance hits and the amounts' statistics; the other two rules read the table once each.
    """
    zero_hits = F.count_if(rules.zero_balance_condition()).alias("zero_hits")
    by_type = materialize(rules.type_amount_stats(raw, zero_hits))
    total = by_type.agg(F.coalesce(F.sum("tx_count"), F.lit(0))).first()[0]
    enough = total >= RULES_MIN_ROWS
    if not enough:
        log.warning("only %d transactions; rule statistics are unreliable below %d", total, RULES_MIN_ROWS)
    zero_all = rules.zero_balance_hits(raw)
    velocity_all = rules.velocity_groups(raw)
    sigma_all = rules.three_sigma_hits(raw, type_stats=by_type)

    def hits(name: str, df: DataFrame, number: Column | None = None) -> DataFrame:
        counted = F.count(F.lit(1)) if number is None else number
        return df.agg(counted.alias("hits")).select(
            F.lit(name).alias("rule"),
            "hits",
            F.lit(total).cast("bigint").alias("total_rows"),
            F.lit(enough).alias("enough"),
        )

    summary = (
        hits("zero_balance", by_type, F.coalesce(F.sum("zero_hits"), F.lit(0)))
        .unionByName(hits("velocity", velocity_all))
        .unionByName(hits("three_sigma", sigma_all))
    )
    return RulesRun(
        total_rows=total,
        enough=enough,
        zero_balance=rules.top_zero_balance(zero_all),
        velocity=rules.top_velocity(velocity_all),
        three_sigma=rules.top_three_sigma(sigma_all),
        summary=summary,
    )


def run_fraud_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules job's summary: hits per rule, the row count and whether it is enough."""
    return run_rules(spark, read_transactions(spark, data_dir)).summary


VOLUME_GUARD_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count, count(*) >= 100 AS rules_enough,
       count(*) >= 500 AS scoring_enough
FROM txn_feed
"""

RUN_FRAUD_RULES_SQL = f"""
WITH n AS (SELECT CAST(count(*) AS BIGINT) AS total_rows FROM txn_feed)
SELECT r.rule, CAST(r.hits AS BIGINT) AS hits, n.total_rows, n.total_rows >= 100 AS enough
FROM (
  SELECT 'zero_balance' AS rule, count(*) AS hits FROM ({rules.ZERO_BALANCE_ALL_SQL})
  UNION ALL SELECT 'velocity', count(*) FROM ({rules.VELOCITY_ALL_SQL})
  UNION ALL SELECT 'three_sigma', count(*) FROM ({rules.THREE_SIGMA_ALL_SQL})
) r, n
"""
