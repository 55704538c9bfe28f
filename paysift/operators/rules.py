"""The three fraud rules and their documented variants.

All rules read enriched rows (``type`` upper-cased, untrimmed). Repeated rows
count each time, as they are stored.

* Rule 1, zero balance: transfers over 100,000 out of an account whose balance
  is zero before and after.
* Rule 2, velocity: senders with three or more transactions in one hour
  (``step``), over every type.
* Rule 3, three sigma: amounts above their type's mean plus three sample
  standard deviations.

Plans: rule 1 is a pushed-down filter with no shuffle; rule 2 is one
partially-aggregated shuffle on (sender, step); rule 3 aggregates per type
(partial aggregation, tiny shuffle), materializes the statistics and joins them
back with a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions import is_number, normalize_type, number_or_null, round_half_away
from paysift.operators.joins import join_small
from paysift.schema import (
    RULE_TOP_K,
    SIGMA_MULTIPLIER,
    VELOCITY_MIN_COUNT,
    ZERO_BALANCE_MIN_AMOUNT,
)
from paysift.session import materialize

# ---------------------------------------------------------------- rule 1


def zero_balance_condition(min_amount: float = ZERO_BALANCE_MIN_AMOUNT, both_sides: bool = False):
    cond = (
        (normalize_type("type") == F.lit("TRANSFER"))
        & is_number("amount")
        & (F.col("amount") > F.lit(min_amount))
        & (F.col("oldbalanceOrg") == 0)
        & (F.col("newbalanceOrig") == 0)
    )
    if both_sides:
        cond = cond & (F.col("oldbalanceDest") == 0) & (F.col("newbalanceDest") == 0)
    # NaN compares equal to nothing but NaN, and NULL never passes a filter.
    return cond


def zero_balance_hits(raw: DataFrame, min_amount: float = ZERO_BALANCE_MIN_AMOUNT) -> DataFrame:
    """Every rule 1 hit, with the stored columns the rule reports."""
    return raw.filter(zero_balance_condition(min_amount)).select(
        "step",
        normalize_type("type").alias("type"),
        "amount",
        "nameOrig",
        "oldbalanceOrg",
        "newbalanceOrig",
        "ingested_at",
    )


def rule_zero_balance(
    raw: DataFrame, min_amount: float = ZERO_BALANCE_MIN_AMOUNT, limit: int | None = RULE_TOP_K
) -> DataFrame:
    """Rule 1: the largest zero-balance transfers; ``limit=None`` returns all hits."""
    hits = zero_balance_hits(raw, min_amount)
    return hits if limit is None else top_zero_balance(hits, limit)


def top_zero_balance(hits: DataFrame, limit: int = RULE_TOP_K) -> DataFrame:
    """The largest rule 1 hits; ties by step, sender and ingestion time."""
    return hits.orderBy(
        F.desc("amount"), F.asc("step"), F.asc("nameOrig"), F.asc("ingested_at")
    ).limit(limit)


def rule_zero_balance_both_sides(
    raw: DataFrame, min_amount: float = ZERO_BALANCE_MIN_AMOUNT
) -> DataFrame:
    """Rule 1 as documented: receiver balances must also be zero before and after."""
    return raw.filter(zero_balance_condition(min_amount, both_sides=True)).select(
        "step",
        normalize_type("type").alias("type"),
        "amount",
        "nameOrig",
        "nameDest",
        "ingested_at",
    )


# ---------------------------------------------------------------- rule 2


def sender_step_velocity(raw: DataFrame) -> DataFrame:
    """Per (sender, hour): row count, total of numeric amounts, latest ingestion time.

    ``last_tx_time`` is ingestion time, not event time. The aggregate is
    algebraic, so a hot sender is combined map-side before the shuffle.
    """
    return raw.groupBy("nameOrig", "step").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum(number_or_null("amount")).alias("total_volume"),
        F.max("ingested_at").alias("last_tx_time"),
    )


def velocity_groups(raw: DataFrame, min_count: int = VELOCITY_MIN_COUNT) -> DataFrame:
    """Every (sender, hour) with at least ``min_count`` transactions."""
    return sender_step_velocity(raw).filter(F.col("tx_count") >= min_count)


def rule_velocity(
    raw: DataFrame, min_count: int = VELOCITY_MIN_COUNT, limit: int | None = RULE_TOP_K
) -> DataFrame:
    """Rule 2: the busiest account-hours, most transactions then largest volume first."""
    groups = velocity_groups(raw, min_count)
    return groups if limit is None else top_velocity(groups, limit)


def top_velocity(groups: DataFrame, limit: int = RULE_TOP_K) -> DataFrame:
    """The busiest rule 2 groups: most transactions, then largest volume (NULL first)."""
    return groups.orderBy(
        F.desc("tx_count"),
        F.desc_nulls_first("total_volume"),
        F.asc("nameOrig"),
        F.asc("step"),
    ).limit(limit)


def rolling_transfer_velocity(
    raw: DataFrame,
    span_seconds: int = 3600,
    min_count: int = VELOCITY_MIN_COUNT,
    slices_per_span: int = 1,
) -> DataFrame:
    """Transfers by an account with ``min_count`` or more transfers in a trailing window.

    For each transfer with an event time, ``tx_count`` counts the same
    account's transfers from ``span_seconds`` before it up to it, both ends
    included, copies included.

    A plain window partitioned by account would put a hot account into one
    task. Instead time is cut into slots of ``span_seconds / slices_per_span``;
    every transfer sits in its own slot and is copied, as context only, into
    the next ``slices_per_span`` slots. A slot then holds everything its own
    rows can see, so the window runs per (account, slot) and a busy account
    spreads over many tasks. Raising ``slices_per_span`` makes slots smaller
    at the cost of more context copies.

    Copies of a row are counted before the window and written out after it, so
    a row stored very often does not fill a slot.
    """
    span_us = int(span_seconds) * 1_000_000
    k = max(1, int(slices_per_span))
    width = -(-span_us // k)
    considered = raw.filter(
        (normalize_type("type") == F.lit("TRANSFER")) & F.col("event_ts").isNotNull()
    ).select(
        "txn_id",
        "batch_id",
        "nameOrig",
        "event_ts",
        "amount",
        F.unix_micros(F.col("event_ts").cast("timestamp")).alias("_t"),
    )
    considered = considered.groupBy(*considered.columns).agg(F.count(F.lit(1)).alias("_copies"))
    slot = F.floor(F.col("_t") / F.lit(width)).cast("bigint")
    # One scan: each row yields itself in its own slot and context copies in the next k.
    placed = considered.withColumn(
        "_place",
        F.explode(
            F.array(
                *[
                    F.struct((slot + j).alias("slot"), F.lit(j == 0).alias("own"))
                    for j in range(k + 1)
                ]
            )
        ),
    ).select("*", F.col("_place.slot").alias("_slot"), F.col("_place.own").alias("_own")).drop("_place")
    w = Window.partitionBy("nameOrig", "_slot").orderBy("_t").rangeBetween(-span_us, 0)
    counted = placed.withColumn("tx_count", F.sum("_copies").over(w))
    hits = counted.filter(F.col("_own") & (F.col("tx_count") >= min_count))
    return hits.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))).select(
        "txn_id", "batch_id", "nameOrig", "event_ts", "amount", "tx_count"
    )


# ---------------------------------------------------------------- rule 3


def type_amount_stats(raw: DataFrame, *also: Column) -> DataFrame:
    """Per upper-cased type (NULL its own group): rows, numeric amounts, mean, sample deviation.

    ``sigma_amount`` is 0 with fewer than two numeric amounts. Outliers stay in. The aggregates ``also``
    are computed in the same scan.
    """
    amount = number_or_null("amount")
    return raw.groupBy(normalize_type("type").alias("type")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count(amount).alias("amount_count"),
        F.avg(amount).alias("mu_amount"),
        F.coalesce(F.stddev_samp(amount), F.lit(0.0)).alias("sigma_amount"),
        *also,
    )


def _sigma_outliers(raw: DataFrame, k: float, type_stats: DataFrame | None = None) -> DataFrame:
    """Rows above their type's mean plus ``k`` deviations, with ``_stat_type`` and ``mu_amount``.

    The per-type statistics are materialized once; only types with a positive
    deviation can produce hits, and that side is broadcast when it is small.
    """
    if type_stats is None:
        type_stats = materialize(type_amount_stats(raw))
    stats = type_stats.filter(F.col("type").isNotNull() & (F.col("sigma_amount") > 0)).select(
        F.col("type").alias("_stat_type"), "mu_amount", "sigma_amount"
    )
    rows = raw.withColumn("_stat_type", normalize_type("type")).filter(
        is_number("amount") & F.col("_stat_type").isNotNull()
    )
    return join_small(rows, stats, "_stat_type").filter(
        F.col("amount") > F.col("mu_amount") + F.lit(float(k)) * F.col("sigma_amount")
    )


def three_sigma_hits(
    raw: DataFrame, k: float = SIGMA_MULTIPLIER, type_stats: DataFrame | None = None
) -> DataFrame:
    """Every rule 3 hit: amount above its type's mean plus ``k`` sample deviations.

    ``type_stats`` are the stored results of :func:`type_amount_stats`, if the caller has them already.
    """
    return _sigma_outliers(raw, k, type_stats).select(
        "step",
        F.col("_stat_type").alias("type"),
        "amount",
        round_half_away("mu_amount", 2).alias("avg_for_this_type"),
        "nameOrig",
    )


def rule_three_sigma(
    raw: DataFrame, k: float = SIGMA_MULTIPLIER, limit: int | None = RULE_TOP_K
) -> DataFrame:
    """Rule 3: the largest per-type outliers; ``limit=None`` returns all hits."""
    hits = three_sigma_hits(raw, k)
    return hits if limit is None else top_three_sigma(hits, limit)


def top_three_sigma(hits: DataFrame, limit: int = RULE_TOP_K) -> DataFrame:
    """The largest rule 3 hits; ties by step, sender and type."""
    return hits.orderBy(
        F.desc("amount"), F.asc("step"), F.asc("nameOrig"), F.asc("type")
    ).limit(limit)


def rule_three_sigma_global(raw: DataFrame, k: float = SIGMA_MULTIPLIER) -> DataFrame:
    """Rule 3 as documented: one mean and deviation over the whole table.

    The two statistics come back as scalars from one ungrouped aggregate and
    enter the filter as literals, so the scan is not joined to anything.
    """
    amount = number_or_null("amount")
    row = raw.agg(
        F.avg(amount).alias("mu"), F.coalesce(F.stddev_samp(amount), F.lit(0.0)).alias("sigma")
    ).first()
    mu, sigma = row["mu"], row["sigma"]
    if mu is None or sigma is None or not sigma > 0:
        return raw.sparkSession.createDataFrame(
            [], "step bigint, type string, amount double, avg_all decimal(38,2), nameOrig string"
        )
    return raw.filter(
        is_number("amount") & (F.col("amount") > F.lit(mu) + F.lit(float(k)) * F.lit(sigma))
    ).select(
        "step",
        normalize_type("type").alias("type"),
        "amount",
        round_half_away(F.lit(mu), 2).alias("avg_all"),
        "nameOrig",
    )


# ---------------------------------------------------------------- all rules


ALERT_COLUMNS = ("txn_id", "batch_id", "step", "nameOrig", "amount")


def velocity_rows(raw: DataFrame, min_count: int = VELOCITY_MIN_COUNT) -> DataFrame:
    """Every transaction belonging to a qualifying (sender, hour) group.

    A left-semi join against the qualifying groups: adaptive execution can
    split a skewed (sender, hour) partition of a semi join.
    """
    groups = velocity_groups(raw, min_count).select("nameOrig", "step")
    return raw.join(groups, ["nameOrig", "step"], "left_semi")


def combined_alerts(
    raw: DataFrame,
    min_amount: float = ZERO_BALANCE_MIN_AMOUNT,
    min_count: int = VELOCITY_MIN_COUNT,
    k: float = SIGMA_MULTIPLIER,
    columns: tuple[str, ...] = ALERT_COLUMNS,
) -> DataFrame:
    """One alert table: every row hit by any rule, once per rule that hits it, with ``columns`` of the row."""
    cols = list(columns)
    zero = raw.filter(zero_balance_condition(min_amount)).select(
        F.lit("zero_balance").alias("rule"), *cols
    )
    velocity = velocity_rows(raw, min_count).select(F.lit("velocity").alias("rule"), *cols)
    sigma = _sigma_outliers(raw, k).select(F.lit("three_sigma").alias("rule"), *cols)
    return zero.unionByName(velocity).unionByName(sigma)


# DuckDB statements stating each rule's full hit set over the stored table.
ZERO_BALANCE_ALL_SQL = """
SELECT step, upper(type) AS type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, ingested_at
FROM txn_feed
WHERE upper(type) = 'TRANSFER' AND amount IS NOT NULL AND NOT isnan(amount)
  AND amount > 100000 AND oldbalanceOrg = 0 AND newbalanceOrig = 0
"""

ZERO_BALANCE_TOP5_SQL = ZERO_BALANCE_ALL_SQL + """
ORDER BY amount DESC, step, nameOrig, ingested_at
LIMIT 5
"""

ZERO_BALANCE_BOTH_SIDES_SQL = """
SELECT step, upper(type) AS type, amount, nameOrig, nameDest, ingested_at
FROM txn_feed
WHERE upper(type) = 'TRANSFER' AND amount IS NOT NULL AND NOT isnan(amount)
  AND amount > 100000 AND oldbalanceOrg = 0 AND newbalanceOrig = 0
  AND oldbalanceDest = 0 AND newbalanceDest = 0
"""

SENDER_STEP_VELOCITY_SQL = """
SELECT nameOrig, step, count(*) AS tx_count,
       sum(CASE WHEN NOT isnan(amount) THEN amount END) AS total_volume,
       max(ingested_at) AS last_tx_time
FROM txn_feed
GROUP BY nameOrig, step
"""

VELOCITY_ALL_SQL = f"SELECT * FROM ({SENDER_STEP_VELOCITY_SQL}) WHERE tx_count >= 3"

VELOCITY_TOP5_SQL = VELOCITY_ALL_SQL + """
ORDER BY tx_count DESC, total_volume DESC NULLS FIRST, nameOrig, step
LIMIT 5
"""

ROLLING_TRANSFER_VELOCITY_SQL = """
SELECT * FROM (
  SELECT txn_id, batch_id, nameOrig, event_ts, amount,
         count(*) OVER (PARTITION BY nameOrig ORDER BY event_ts
                        RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS tx_count
  FROM txn_feed
  WHERE upper(type) = 'TRANSFER' AND event_ts IS NOT NULL
) WHERE tx_count >= 3
"""

TYPE_AMOUNT_STATS_SQL = """
SELECT upper(type) AS type, count(*) AS tx_count, count(a) AS amount_count,
       avg(a) AS mu_amount, coalesce(stddev_samp(a), 0) AS sigma_amount
FROM (SELECT type, CASE WHEN NOT isnan(amount) THEN amount END AS a FROM txn_feed)
GROUP BY upper(type)
"""

THREE_SIGMA_ALL_SQL = f"""
WITH s AS ({TYPE_AMOUNT_STATS_SQL})
SELECT t.step, upper(t.type) AS type, t.amount,
       CAST(round(s.mu_amount, 2) AS DECIMAL(38,2)) AS avg_for_this_type, t.nameOrig
FROM txn_feed t JOIN s ON upper(t.type) = s.type
WHERE s.sigma_amount > 0 AND t.amount IS NOT NULL AND NOT isnan(t.amount)
  AND t.amount > s.mu_amount + 3 * s.sigma_amount
"""

THREE_SIGMA_TOP5_SQL = THREE_SIGMA_ALL_SQL + """
ORDER BY amount DESC, step, nameOrig, type
LIMIT 5
"""

THREE_SIGMA_GLOBAL_SQL = """
WITH s AS (
  SELECT avg(a) AS mu, coalesce(stddev_samp(a), 0) AS sigma
  FROM (SELECT CASE WHEN NOT isnan(amount) THEN amount END AS a FROM txn_feed)
)
SELECT t.step, upper(t.type) AS type, t.amount,
       CAST(round(s.mu, 2) AS DECIMAL(38,2)) AS avg_all, t.nameOrig
FROM txn_feed t, s
WHERE s.sigma > 0 AND t.amount IS NOT NULL AND NOT isnan(t.amount)
  AND t.amount > s.mu + 3 * s.sigma
"""

COMBINED_ALERTS_SQL = f"""
SELECT 'zero_balance' AS rule, txn_id, batch_id, step, nameOrig, amount
FROM txn_feed
WHERE upper(type) = 'TRANSFER' AND amount IS NOT NULL AND NOT isnan(amount)
  AND amount > 100000 AND oldbalanceOrg = 0 AND newbalanceOrig = 0
UNION ALL
SELECT 'velocity', t.txn_id, t.batch_id, t.step, t.nameOrig, t.amount
FROM txn_feed t
JOIN (SELECT nameOrig, step FROM txn_feed GROUP BY 1, 2 HAVING count(*) >= 3) g
  ON t.nameOrig = g.nameOrig AND t.step = g.step
UNION ALL
SELECT 'three_sigma', t.txn_id, t.batch_id, t.step, t.nameOrig, t.amount
FROM txn_feed t JOIN ({TYPE_AMOUNT_STATS_SQL}) s ON upper(t.type) = s.type
WHERE s.sigma_amount > 0 AND t.amount IS NOT NULL AND NOT isnan(t.amount)
  AND t.amount > s.mu_amount + 3 * s.sigma_amount
"""
