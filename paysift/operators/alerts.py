"""Reports over the combined alerts: how precise each rule is, and what changed since the last run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions import is_number, normalize_type, number_or_null
from paysift.operators.joins import join_small
from paysift.operators.ledger import DEDUP_REDELIVERED_SQL, dedup_redelivered
from paysift.operators.rules import (
    ALERT_COLUMNS,
    COMBINED_ALERTS_SQL,
    combined_alerts,
    type_amount_stats,
    zero_balance_condition,
)
from paysift.operators.thresholds import cost
from paysift.schema import SIGMA_MULTIPLIER, VELOCITY_MIN_COUNT
from paysift.session import materialize

RULES = ("zero_balance", "velocity", "three_sigma")


def alert_precision_by_rule(raw: DataFrame) -> DataFrame:
    """Per rule: all hits, hits labelled fraud and not fraud, and the share of fraud among the labelled.

    Rows count as often as they are stored. A rule without hits has a row of zeros and a null precision.
    """
    spark = raw.sparkSession
    names = spark.range(1).select(F.explode(F.lit(list(RULES))).alias("rule"), F.lit(0).alias("hit"), F.lit(None).cast("bigint").alias("isFraud"))
    hits = combined_alerts(raw, columns=("isFraud",)).select("rule", F.lit(1).alias("hit"), "isFraud")
    counts = hits.union(names).groupBy("rule").agg(
        F.sum("hit").alias("hits"), F.count_if(F.col("isFraud") == 1).alias("tp"), F.count_if(F.col("isFraud") == 0).alias("fp")
    )
    return counts.withColumn("precision", F.try_divide("tp", F.col("tp") + F.col("fp")))


def alert_changes(
    raw: DataFrame, last_run: str, min_count: int = VELOCITY_MIN_COUNT, k: float = SIGMA_MULTIPLIER
) -> DataFrame:
    """Alerts that hold now but did not at ``last_run``, and the other way round.

    The earlier run saw only rows ingested before ``last_run`` (a local time), and took its account-hours and the
    statistics of each type from them. Returns ``rule, txn_id, batch_id, change`` (``new`` or ``withdrawn``),
    ``step, nameOrig, amount``; copies of a row give one.

    Both runs share their scans: every aggregate is taken over all rows and over the earlier ones at once.
    """
    old = F.col("ingested_at") < F.lit(last_run).cast("timestamp_ntz")
    rows = raw.withColumn("_old", F.coalesce(old, F.lit(False)))
    amount = number_or_null("amount")

    hours = (
        rows.groupBy("nameOrig", "step")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if("_old").alias("_then"))
        .where(F.col("_n") >= min_count)
    )
    busy = rows.join(hours, ["nameOrig", "step"])

    stats = materialize(
        rows.groupBy(normalize_type("type").alias("_type")).agg(
            F.avg(amount).alias("_mean"), F.stddev_samp(amount).alias("_spread"),
            F.avg(F.when(F.col("_old"), amount)).alias("_old_mean"),
            F.stddev_samp(F.when(F.col("_old"), amount)).alias("_old_spread"),
        )
    )
    typed = join_small(rows.withColumn("_type", normalize_type("type")).where(is_number("amount")), stats, "_type")

    def outlier(mean: str, spread: str) -> Column:
        return (F.col(spread) > 0) & (F.col("amount") > F.col(mean) + F.lit(float(k)) * F.col(spread))

    def changed(hits: DataFrame, rule: str, now: Column, then: Column) -> DataFrame:
        now, then = F.coalesce(now, F.lit(False)), F.coalesce(F.col("_old") & then, F.lit(False))
        return hits.where(now != then).select(
            F.lit(rule).alias("rule"), "txn_id", "batch_id", F.when(now, "new").otherwise("withdrawn").alias("change"),
            *ALERT_COLUMNS[2:],
        )

    large = zero_balance_condition()
    return (
        changed(rows, "zero_balance", large, large)
        .union(changed(busy, "velocity", F.lit(True), F.col("_then") >= min_count))
        .union(changed(typed, "three_sigma", outlier("_mean", "_spread"), outlier("_old_mean", "_old_spread")))
        .distinct()
    )


def rule_mix_costs(raw: DataFrame, min_count: int = VELOCITY_MIN_COUNT, k: float = SIGMA_MULTIPLIER) -> DataFrame:
    """Cost of alerting on every combination of rules, and which one is cheapest.

    A row counts once per combination, however many of its rules hit it. Returns ``rules`` (joined by ``+``, or ``none``),
    ``tp, fp, fn, total_cost`` and ``recommended``; fewer rules win a tie, then the first name.

    Rows are reduced to counts per account-hour first, split by the other two rules and the label. So the
    velocity rule needs no join back to the rows.
    """
    stats = materialize(type_amount_stats(raw).where("type is not null and sigma_amount > 0"))
    known = stats.select(F.col("type").alias("_type"), (F.col("mu_amount") + F.lit(float(k)) * F.col("sigma_amount")).alias("_limit"))
    rows = join_small(raw.withColumn("_type", normalize_type("type")), known, "_type", "left", small_rows=stats.count())
    outlier = F.coalesce(is_number("amount") & (F.col("amount") > F.col("_limit")), F.lit(False))
    large = F.coalesce(zero_balance_condition(), F.lit(False))
    hit = large.cast("int") + 4 * outlier.cast("int")
    kinds = [(mask, label) for mask in (0, 1, 4, 5) for label in (0, 1)]
    counts = [F.count_if((hit == mask) & (F.col("isFraud") == label)).alias(f"n{mask}{label}") for mask, label in kinds]
    hours = rows.groupBy("nameOrig", "step").agg(F.count(F.lit(1)).alias("n"), *counts)
    busy = F.when(F.col("n") >= min_count, 2).otherwise(0)
    totals = hours.groupBy(busy.alias("busy")).agg(*[F.sum(f"n{mask}{label}").alias(f"n{mask}{label}") for mask, label in kinds])
    parts = totals.select(
        F.inline(F.array(*[F.struct((F.col("busy") + mask).alias("hit"), F.lit(label).alias("label"), F.col(f"n{mask}{label}").alias("n")) for mask, label in kinds]))
    )

    def name(mix: int) -> str:
        return "+".join(rule for i, rule in enumerate(RULES) if mix >> i & 1) or "none"

    mixes = F.array(*[F.struct(F.lit(m).alias("mix"), F.lit(name(m)).alias("rules"), F.lit(m.bit_count()).alias("size")) for m in range(8)])
    nothing = raw.sparkSession.range(1).select(F.lit(0).alias("hit"), F.lit(0).alias("label"), F.lit(0).cast("bigint").alias("n"))
    alert = F.col("hit").bitwiseAND(F.col("mix")) != 0

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    costs = (
        parts.union(nothing).select("*", F.inline(mixes)).groupBy("rules", "size")
        .agg(
            total(alert & (F.col("label") == 1)).alias("tp"), total(alert & (F.col("label") == 0)).alias("fp"),
            total(~alert & (F.col("label") == 1)).alias("fn"),
        )
        .withColumn("total_cost", cost(F.col("fp"), F.col("fn")))
    )
    cheapest = F.min(F.struct("total_cost", "size", "rules")).over(Window.partitionBy(F.lit(0)))  # eight rows
    return costs.withColumn("recommended", cheapest["rules"] == F.col("rules")).drop("size")


def alert_cases(raw: DataFrame, gap: int = 24) -> DataFrame:
    """Alerts of all rules as cases: one per account and spell without a pause of more than ``gap`` hours.

    Each transaction counts with its first delivery only, also in the rules' statistics. Returns ``nameOrig, first_step,
    last_step, transactions, rules`` (joined by commas) and ``total_amount`` (numeric amounts, each transaction once).
    Alerts are reduced to one row per account and hour before they are put in order, so a busy account stays small.
    """
    deliveries = materialize(dedup_redelivered(raw))
    flags = [F.max(F.col("rule") == rule).alias(rule) for rule in RULES]
    alerts = combined_alerts(deliveries, columns=("txn_id", "nameOrig", "step", "amount"))
    hours = (
        alerts.groupBy("nameOrig", "step", "txn_id").agg(F.max(number_or_null("amount")).alias("amount"), *flags)
        .groupBy("nameOrig", "step")
        .agg(F.count("txn_id").alias("transactions"), F.sum("amount").alias("amount"), *[F.max(rule).alias(rule) for rule in RULES])
    )
    in_order = Window.partitionBy("nameOrig").orderBy("step")
    opens = F.coalesce(F.col("step") - F.lag("step").over(in_order) > gap, F.lit(False)).cast("int")
    cases = hours.withColumn("opens", opens).withColumn("case", F.sum("opens").over(in_order))
    return cases.groupBy("nameOrig", "case").agg(
        F.min("step").alias("first_step"), F.max("step").alias("last_step"), F.sum("transactions").alias("transactions"),
        F.concat_ws(",", *[F.when(F.max(rule), F.lit(rule)) for rule in sorted(RULES)]).alias("rules"),
        F.sum("amount").alias("total_amount"),
    ).drop("case")


ALERT_PRECISION_SQL = f"""
WITH a AS ({COMBINED_ALERTS_SQL}), h AS (
  SELECT a.rule, l.isFraud FROM a JOIN (SELECT txn_id, batch_id, max(isFraud) AS isFraud FROM txn_feed GROUP BY 1, 2) l
    ON a.txn_id = l.txn_id AND a.batch_id = l.batch_id
), r(rule) AS (VALUES ('zero_balance'), ('velocity'), ('three_sigma'))
SELECT r.rule, count(h.rule) AS hits, count(*) FILTER (WHERE h.isFraud = 1) AS tp,
       count(*) FILTER (WHERE h.isFraud = 0) AS fp,
       count(*) FILTER (WHERE h.isFraud = 1) / nullif(count(*) FILTER (WHERE h.isFraud IN (0, 1)), 0) AS precision
FROM r LEFT JOIN h ON r.rule = h.rule GROUP BY r.rule
"""

_EARLIER_ALERTS_SQL = COMBINED_ALERTS_SQL.replace(
    "txn_feed", "(SELECT * FROM txn_feed WHERE ingested_at < TIMESTAMP '2026-03-31 00:00:00')"
)

ALERT_CHANGES_SQL = f"""
WITH now AS (SELECT DISTINCT * FROM ({COMBINED_ALERTS_SQL})), earlier AS (SELECT DISTINCT * FROM ({_EARLIER_ALERTS_SQL}))
SELECT rule, txn_id, batch_id, 'new' AS change, step, nameOrig, amount
FROM now ANTI JOIN earlier USING (rule, txn_id, batch_id)
UNION ALL
SELECT rule, txn_id, batch_id, 'withdrawn', step, nameOrig, amount
FROM earlier ANTI JOIN now USING (rule, txn_id, batch_id)
"""

# Every stored row counts, copies too; the rules that hit it are looked up by its key.
RULE_MIX_COSTS_SQL = f"""
WITH m(mix, rules, size) AS (VALUES
  (0, 'none', 0), (1, 'zero_balance', 1), (2, 'velocity', 1), (3, 'zero_balance+velocity', 2), (4, 'three_sigma', 1),
  (5, 'zero_balance+three_sigma', 2), (6, 'velocity+three_sigma', 2), (7, 'zero_balance+velocity+three_sigma', 3)
), a AS (
  SELECT txn_id, batch_id, bit_or(CASE rule WHEN 'zero_balance' THEN 1 WHEN 'velocity' THEN 2 ELSE 4 END) AS hit
  FROM ({COMBINED_ALERTS_SQL}) GROUP BY ALL
), r AS (
  SELECT isFraud, coalesce(hit, 0) AS hit FROM txn_feed LEFT JOIN a USING (txn_id, batch_id) WHERE isFraud IN (0, 1)
), c AS (
  SELECT rules, size, count(*) FILTER (WHERE hit & mix <> 0 AND isFraud = 1) AS tp,
         count(*) FILTER (WHERE hit & mix <> 0 AND isFraud = 0) AS fp,
         count(*) FILTER (WHERE hit & mix = 0 AND isFraud = 1) AS fn
  FROM m LEFT JOIN r ON TRUE GROUP BY ALL
)
SELECT rules, tp, fp, fn, CAST(20 * fp + 500 * fn AS DOUBLE) AS total_cost,
       row_number() OVER (ORDER BY 20 * fp + 500 * fn, size, rules) = 1 AS recommended
FROM c
"""

ALERT_CASES_SQL = f"""
WITH first AS ({DEDUP_REDELIVERED_SQL}), a AS ({COMBINED_ALERTS_SQL.replace("txn_feed", "first")}), g AS (
  SELECT *, CASE WHEN step - lag(step) OVER (PARTITION BY nameOrig ORDER BY step) > 24 THEN 1 ELSE 0 END AS opens FROM a
), c AS (
  SELECT *, sum(opens) OVER (PARTITION BY nameOrig ORDER BY step) AS spell FROM g
), t AS (
  SELECT nameOrig, spell, txn_id, min(CASE WHEN NOT isnan(amount) THEN amount END) AS amount FROM c GROUP BY ALL
), s AS (
  SELECT nameOrig, spell, sum(amount) AS total_amount FROM t GROUP BY ALL
)
SELECT nameOrig, min(step) AS first_step, max(step) AS last_step, count(DISTINCT txn_id) AS transactions,
       string_agg(DISTINCT rule, ',' ORDER BY rule) AS rules, any_value(total_amount) AS total_amount
FROM c JOIN s USING (nameOrig, spell) GROUP BY nameOrig, spell
"""
