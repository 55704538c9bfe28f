"""How far the features of new rows have moved from those a model was fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.operators.features import BASE_FEATURES, prepare_scoring_rows
from paysift.operators.prefix import running_totals


def feature_drift(raw: DataFrame, last_fit: str) -> DataFrame:
    """Per feature, the distance between its distributions before and from ``last_fit`` (a local time) on.

    For a number it is the largest difference between the shares of rows up to any value, for the type half the sum of
    the differences between shares. Returns ``feature, drift`` (0 to 1; null if either side is empty),
    ``fitted_rows`` and ``new_rows``. Numbers are counted per value first; distributed running totals
    then give the shares, so no task sorts a whole column.
    """
    rows = prepare_scoring_rows(raw).withColumn("_new", F.col("ingested_at") >= F.lit(last_fit).cast("timestamp_ntz"))
    sides = [F.count_if(~F.col("_new")).alias("old"), F.count_if("_new").alias("new")]
    fitted, fresh = rows.agg(*sides).first()

    def apart(old: Column, new: Column) -> Column:
        return F.abs(F.try_divide(old, F.lit(fitted)) - F.try_divide(new, F.lit(fresh)))

    numbers = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("double").alias("value")) for i, c in enumerate(BASE_FEATURES)])
    upto = running_totals(rows.select("_new", F.inline(numbers)).groupBy("place", "value").agg(*sides), ["place", "value"], ["old", "new"])
    # Every feature before this one has added all rows once.
    distance = apart(F.col("cum_old") - F.col("place") * fitted, F.col("cum_new") - F.col("place") * fresh)
    names = F.array(*[F.lit(c) for c in BASE_FEATURES])
    moved = upto.groupBy("place").agg(F.max(distance).alias("drift")).select(F.element_at(names, F.col("place") + 1).alias("feature"), "drift")
    types = rows.groupBy("type").agg(*sides).agg((F.sum(apart(F.col("old"), F.col("new"))) / 2).alias("drift"))
    known = moved.union(types.select(F.lit("type"), "drift"))
    every = raw.sparkSession.range(1).select(F.explode(F.lit([*BASE_FEATURES, "type"])).alias("feature"))
    return every.join(known, "feature", "left").select(
        "feature", "drift", F.lit(fitted).cast("bigint").alias("fitted_rows"), F.lit(fresh).cast("bigint").alias("new_rows")
    )


FEATURE_DRIFT_SQL = """
WITH r AS (
  SELECT amount, oldbalanceOrg, newbalanceOrig, upper(type) AS type, ingested_at >= TIMESTAMP '2026-03-31 00:00:00' AS new,
         CASE WHEN oldbalanceOrg - amount = newbalanceOrig THEN 0.0 ELSE 1.0 END AS balance_anomaly_flag
  FROM txn_feed
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND oldbalanceOrg IS NOT NULL AND NOT isnan(oldbalanceOrg)
    AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig)
), n AS (
  SELECT count(*) FILTER (WHERE NOT new) AS f, count(*) FILTER (WHERE new) AS w FROM r
), v AS (
  UNPIVOT (SELECT new, amount, oldbalanceOrg, newbalanceOrig, CAST(balance_anomaly_flag AS DOUBLE) AS balance_anomaly_flag FROM r)
  ON amount, oldbalanceOrg, newbalanceOrig, balance_anomaly_flag INTO NAME feature VALUE x
), c AS (
  SELECT DISTINCT feature, x, count(*) FILTER (WHERE NOT new) OVER upto AS a, count(*) FILTER (WHERE new) OVER upto AS b
  FROM v WINDOW upto AS (PARTITION BY feature ORDER BY x RANGE UNBOUNDED PRECEDING)
), t AS (
  SELECT type, count(*) FILTER (WHERE NOT new) AS a, count(*) FILTER (WHERE new) AS b FROM r GROUP BY type
)
SELECT feature, max(abs(a / f - b / w)) AS drift, any_value(f) AS fitted_rows, any_value(w) AS new_rows FROM c, n GROUP BY feature
UNION ALL SELECT 'type', sum(abs(a / f - b / w)) / 2, any_value(f), any_value(w) FROM t, n
"""
