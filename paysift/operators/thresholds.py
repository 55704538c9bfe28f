"""Choosing the amount threshold that minimizes misclassification cost.

Alerting on ``amount > T`` turns the fraud label into a confusion table: true
positives (fraud above T), false positives (legitimate above T) and missed
fraud (fraud at or below T). Each false alarm costs 20 and each missed fraud
500. Rows with a NULL or NaN amount, or a label other than 0 or 1, count
nowhere.

The seven-candidate report is one ungrouped aggregate: a single scan computes
every candidate's counts, and an empty table still yields seven rows of zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions import half_even_percent_label, is_number, valid_label
from paysift.operators.prefix import running_totals
from paysift.schema import FALSE_ALARM_COST, MISSED_FRAUD_COST, THRESHOLD_CANDIDATES
from paysift.session import materialize


def _labelled(raw: DataFrame):
    usable = is_number("amount") & valid_label("isFraud")
    fraud = usable & (F.col("isFraud") == 1)
    legit = usable & (F.col("isFraud") == 0)
    return fraud, legit


def cost(fp, fn, fp_cost: float = FALSE_ALARM_COST, fn_cost: float = MISSED_FRAUD_COST):
    """Total misclassification cost of a confusion table, as a double."""
    return F.lit(float(fp_cost)) * fp + F.lit(float(fn_cost)) * fn


def confusion_counts(raw: DataFrame, thresholds=THRESHOLD_CANDIDATES) -> DataFrame:
    """One row per threshold with tp, fp and fn, all from a single aggregate."""
    fraud, legit = _labelled(raw)
    amount = F.col("amount")
    aggs = []
    for i, t in enumerate(thresholds):
        above = amount > F.lit(t)
        aggs += [
            F.count_if(fraud & above).alias(f"tp{i}"),
            F.count_if(legit & above).alias(f"fp{i}"),
            F.count_if(fraud & ~above).alias(f"fn{i}"),
        ]
    wide = raw.select("amount", "isFraud").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(t).cast("bigint").alias("threshold"),
                F.col(f"tp{i}").alias("tp"),
                F.col(f"fp{i}").alias("fp"),
                F.col(f"fn{i}").alias("fn"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return wide.select(F.inline(rows))


def threshold_report(
    raw: DataFrame,
    thresholds=THRESHOLD_CANDIDATES,
    fp_cost: float = FALSE_ALARM_COST,
    fn_cost: float = MISSED_FRAUD_COST,
) -> DataFrame:
    """Counts, false-alarm share and total cost for each candidate, in candidate order.

    ``false_alarm_pct`` is fp / (fp + tp), the share of alerts that were
    wrong, as a percentage with two decimals.
    """
    counts = confusion_counts(raw, thresholds)
    return counts.select(
        "position",
        "threshold",
        "tp",
        "fp",
        "fn",
        half_even_percent_label(F.col("fp"), F.col("fp") + F.col("tp")).alias("false_alarm_pct"),
        cost(F.col("fp"), F.col("fn"), fp_cost, fn_cost).alias("total_cost"),
    )


def best_threshold(report: DataFrame) -> DataFrame:
    """The lowest-cost row of a threshold report; the earliest candidate wins a tie."""
    return report.orderBy(F.asc("total_cost"), F.asc("position")).limit(1)


def best_threshold_exhaustive(
    raw: DataFrame, fp_cost: float = FALSE_ALARM_COST, fn_cost: float = MISSED_FRAUD_COST
) -> DataFrame:
    """Try every distinct numeric amount as the threshold and keep the cheapest.

    Per distinct amount the fraud and legitimate counts are aggregated, and a
    distributed running total gives, for each candidate T, the counts at or
    below T; the counts above T follow from the grand totals. The smallest T
    wins a tie. No rows when no amount is numeric.
    """
    fraud, legit = _labelled(raw)
    per_amount = materialize(
        raw.select("amount", "isFraud")
        .filter(is_number("amount"))
        .groupBy("amount")
        .agg(
            F.count_if(fraud).alias("f1"),
            F.count_if(legit).alias("f0"),
        )
    )
    cum = running_totals(per_amount, "amount", ["f1", "f0"], materialized=True)
    totals = per_amount.agg(
        F.coalesce(F.sum("f1"), F.lit(0)).alias("all_f1"),
        F.coalesce(F.sum("f0"), F.lit(0)).alias("all_f0"),
    ).first()
    all_f1, all_f0 = int(totals["all_f1"]), int(totals["all_f0"])
    scored = cum.select(
        F.col("amount").alias("threshold"),
        (F.lit(all_f1) - F.col("cum_f1")).cast("bigint").alias("tp"),
        (F.lit(all_f0) - F.col("cum_f0")).cast("bigint").alias("fp"),
        F.col("cum_f1").cast("bigint").alias("fn"),
    ).withColumn("total_cost", cost(F.col("fp"), F.col("fn"), fp_cost, fn_cost))
    return scored.orderBy(F.asc("total_cost"), F.asc("threshold")).limit(1)


def cutoff_costs(rows: DataFrame, score: str, cutoffs) -> DataFrame:
    """Cost of alerting on ``score`` above each cutoff, and whether it is the cheapest; the smallest wins a tie."""
    counts = confusion_counts(rows.select(F.col(score).alias("amount"), "isFraud"), sorted(cutoffs))
    costs = counts.withColumn("total_cost", cost(F.col("fp"), F.col("fn")))
    cheapest = F.min(F.struct("total_cost", "threshold")).over(Window.partitionBy(F.lit(0)))  # one row per cutoff
    return costs.select(
        F.col("threshold").alias("cutoff"), "tp", "fp", "fn", "total_cost",
        (cheapest["threshold"] == F.col("threshold")).alias("recommended"),
    )


def threshold_backtest(
    raw: DataFrame,
    thresholds=THRESHOLD_CANDIDATES,
    fp_cost: float = FALSE_ALARM_COST,
    fn_cost: float = MISSED_FRAUD_COST,
) -> DataFrame:
    """What each day would have cost with the threshold that was cheapest on all days before it.

    A day is 24 hours of ``step``, numbered from 1. One row per day with usable rows that has an earlier such
    day: the chosen ``threshold`` (the smallest on a tie), its counts and cost on the day, and
    ``best_cost``, the lowest cost of any candidate on the day. The table is reduced to one vector of counts
    per day, and running totals of these vectors give the counts of all earlier days.
    """
    fraud, legit = _labelled(raw)
    candidates = sorted(thresholds)
    amount = F.col("amount")
    counts = {}
    for i, t in enumerate(candidates):
        counts[f"tp{i}"] = F.count_if(fraud & (amount > F.lit(t)))
        counts[f"fp{i}"] = F.count_if(legit & (amount > F.lit(t)))
        counts[f"fn{i}"] = F.count_if(fraud & (amount <= F.lit(t)))
    daily = (
        raw.where(fraud | legit)
        .groupBy((F.floor((F.col("step") - 1) / 24) + 1).cast("bigint").alias("day"))
        .agg(F.count(F.lit(1)).alias("used"), *[c.alias(name) for name, c in counts.items()])
    )
    known = running_totals(daily, "day", ["used", *counts])

    def before(name: str) -> Column:
        return F.col(f"cum_{name}") - F.col(name)

    def options(value) -> Column:
        return F.array(
            *[
                F.struct(
                    cost(value(f"fp{i}"), value(f"fn{i}"), fp_cost, fn_cost).alias("total_cost"),
                    F.lit(t).cast("bigint").alias("threshold"),
                    *[F.col(f"{name}{i}").alias(name) for name in ("tp", "fp", "fn")],
                )
                for i, t in enumerate(candidates)
            ]
        )

    chosen = known.where(before("used") > 0).select(
        "day", F.array_min(options(before)).alias("then"), F.array_min(options(F.col))["total_cost"].alias("best_cost")
    )
    return chosen.select(
        "day", "then.threshold", "then.tp", "then.fp", "then.fn",
        cost(F.col("then.fp"), F.col("then.fn"), fp_cost, fn_cost).alias("total_cost"), "best_cost",
    )


# DuckDB statements stating the sweep over the stored table.
THRESHOLD_REPORT_SQL = """
WITH c(position, threshold) AS (
  VALUES (0, 10000), (1, 50000), (2, 100000), (3, 250000), (4, 500000), (5, 1000000), (6, 2000000)
), r AS (
  SELECT amount, isFraud FROM txn_feed
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND isFraud IN (0, 1)
), m AS (
  SELECT c.position, CAST(c.threshold AS BIGINT) AS threshold,
         CAST(count(*) FILTER (WHERE r.amount > c.threshold AND r.isFraud = 1) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE r.amount > c.threshold AND r.isFraud = 0) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE r.amount <= c.threshold AND r.isFraud = 1) AS BIGINT) AS fn
  FROM c LEFT JOIN r ON TRUE
  GROUP BY c.position, c.threshold
), q AS (
  SELECT *, fp + tp AS den, fp * 10000 AS num FROM m
), h AS (
  SELECT *, CASE WHEN den = 0 THEN 0
                 WHEN 2 * (num % den) > den THEN num // den + 1
                 WHEN 2 * (num % den) < den THEN num // den
                 ELSE num // den + (num // den) % 2 END AS hundredths
  FROM q
)
SELECT threshold, tp, fp, fn,
       printf('%d.%02d%%', hundredths // 100, hundredths % 100) AS false_alarm_pct,
       CAST(20.0 * fp + 500.0 * fn AS DOUBLE) AS total_cost
FROM h
ORDER BY position
"""

BEST_THRESHOLD_SQL = f"""
SELECT * FROM ({THRESHOLD_REPORT_SQL}) ORDER BY total_cost, threshold LIMIT 1
"""

CONFUSION_AT_500K_SQL = """
SELECT CAST(500000 AS BIGINT) AS threshold,
       CAST(count(*) FILTER (WHERE amount > 500000 AND isFraud = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE amount > 500000 AND isFraud = 0) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE amount <= 500000 AND isFraud = 1) AS BIGINT) AS fn
FROM txn_feed
WHERE amount IS NOT NULL AND NOT isnan(amount) AND isFraud IN (0, 1)
"""

BEST_THRESHOLD_EXHAUSTIVE_SQL = """
WITH r AS (
  SELECT amount, isFraud FROM txn_feed WHERE amount IS NOT NULL AND NOT isnan(amount)
), a AS (
  SELECT amount,
         count(*) FILTER (WHERE isFraud = 1) AS f1,
         count(*) FILTER (WHERE isFraud = 0) AS f0
  FROM r GROUP BY amount
), c AS (
  SELECT amount, sum(f1) OVER (ORDER BY amount) AS c1, sum(f0) OVER (ORDER BY amount) AS c0,
         sum(f1) OVER () AS t1, sum(f0) OVER () AS t0
  FROM a
)
SELECT amount AS threshold, CAST(t1 - c1 AS BIGINT) AS tp, CAST(t0 - c0 AS BIGINT) AS fp,
       CAST(c1 AS BIGINT) AS fn, CAST(20.0 * (t0 - c0) + 500.0 * c1 AS DOUBLE) AS total_cost
FROM c
ORDER BY total_cost, threshold
LIMIT 1
"""

THRESHOLD_BACKTEST_SQL = """
WITH r AS (
  SELECT CAST(floor((step - 1) / 24.0) + 1 AS BIGINT) AS day, amount, isFraud FROM txn_feed
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND isFraud IN (0, 1)
), c(threshold) AS (
  VALUES (10000), (50000), (100000), (250000), (500000), (1000000), (2000000)
), d AS (
  SELECT day, threshold,
         count(*) FILTER (WHERE amount > threshold AND isFraud = 1) AS tp,
         count(*) FILTER (WHERE amount > threshold AND isFraud = 0) AS fp,
         count(*) FILTER (WHERE amount <= threshold AND isFraud = 1) AS fn
  FROM r, c GROUP BY day, threshold
), e AS (
  SELECT t.day, p.threshold, sum(20 * p.fp + 500 * p.fn) AS earlier
  FROM (SELECT DISTINCT day FROM d) t JOIN d p ON p.day < t.day GROUP BY t.day, p.threshold
), f AS (
  SELECT day, threshold FROM e QUALIFY row_number() OVER (PARTITION BY day ORDER BY earlier, threshold) = 1
)
SELECT d.day, CAST(d.threshold AS BIGINT) AS threshold, CAST(d.tp AS BIGINT) AS tp, CAST(d.fp AS BIGINT) AS fp,
       CAST(d.fn AS BIGINT) AS fn, CAST(20 * d.fp + 500 * d.fn AS DOUBLE) AS total_cost,
       CAST((SELECT min(20 * b.fp + 500 * b.fn) FROM d b WHERE b.day = d.day) AS DOUBLE) AS best_cost
FROM f JOIN d USING (day, threshold)
"""
