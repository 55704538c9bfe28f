"""Reports the dashboard reads from the scored snapshot.

The risk score runs from 0 to 100. Histograms use ten bins of width 10,
bin b holding scores from 10 * (b - 1) up to but excluding 10 * b, with 100 in
bin 10. Bins are assigned by comparisons, not division, so scores on a bin
edge land exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.schema import SCORED_COLUMNS

BINS = 10
BIN_WIDTH = 10.0


def _score_in_range(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c >= 0) & (c <= 100)


def risk_bin(c: Column | str = "ml_risk_score") -> Column:
    """The 1-based histogram bin of a score in [0, 100]."""
    c = F.col(c) if isinstance(c, str) else c
    edges = [(c >= F.lit(BIN_WIDTH * k)).cast("int") for k in range(1, BINS)]
    total = edges[0]
    for e in edges[1:]:
        total = total + e
    return (total + 1).cast("bigint")


def _bin_counts(scored: DataFrame) -> list[Column]:
    b = risk_bin()
    return [F.count_if(b == k).alias(f"b{k}") for k in range(1, BINS + 1)]


def _explode_bins(wide: DataFrame, keys: list[str]) -> DataFrame:
    bins = F.array(
        *[
            F.struct(F.lit(k).cast("bigint").alias("bin"), F.col(f"b{k}").alias("tx_count"))
            for k in range(1, BINS + 1)
        ]
    )
    return wide.select(*keys, F.inline(bins))


def risk_histogram(scored: DataFrame) -> DataFrame:
    """Ten rows: bin, its bounds and how many scores fall in it (all bins present)."""
    counted = scored.filter(_score_in_range(F.col("ml_risk_score")))
    wide = counted.agg(*_bin_counts(counted))
    out = _explode_bins(wide, [])
    return out.select(
        "bin",
        ((F.col("bin") - 1) * F.lit(BIN_WIDTH)).alias("low"),
        (F.col("bin") * F.lit(BIN_WIDTH)).alias("high"),
        "tx_count",
    )


def risk_histogram_by_type(scored: DataFrame) -> DataFrame:
    """Per stored type (NULL its own group) with a counted score: ten bins each."""
    counted = scored.filter(_score_in_range(F.col("ml_risk_score")))
    wide = counted.groupBy("type").agg(*_bin_counts(counted))
    return _explode_bins(wide, ["type"])


def fraud_watchlist(scored: DataFrame, limit: int = 100, columns=SCORED_COLUMNS) -> DataFrame:
    """The riskiest model-flagged transactions, numbered by rank.

    Riskiest first (NULL scores last), then larger amounts, then txn_id and
    ingested_at. A top-k: each partition keeps its best ``limit`` rows.
    """
    order = [
        F.desc_nulls_last("ml_risk_score"),
        F.desc("amount"),
        F.asc("txn_id"),
        F.asc("ingested_at"),
    ]
    top = scored.filter(F.col("ml_fraud_flag") == 1).orderBy(*order).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", *columns)


def account_watchlist(scored: DataFrame) -> DataFrame:
    """Per sending account with a flagged transaction: rows, flags, peak risk and volume.

    Algebraic aggregates, so a hot account is combined map-side.
    """
    agg = scored.groupBy("nameOrig").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count_if(F.col("ml_fraud_flag") == 1).alias("flagged_count"),
        F.max("ml_risk_score").alias("max_risk"),
        F.sum("amount").alias("total_amount"),
    )
    return agg.filter(F.col("flagged_count") >= 1)


def risk_quantiles_approx(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Deciles of the risk score with rank error at most ``n / accuracy``.

    One ``percentile_approx`` aggregate; its sketches merge map-side, so no
    task sees more than a sketch. No rows when there are no scores.
    """
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    s = F.col("ml_risk_score")
    wide = scored.filter(s.isNotNull()).agg(
        F.percentile_approx(s, qs, accuracy).alias("v"), F.count(F.lit(1)).alias("n")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("risk"))
    return wide.filter(F.col("n") > 0).select(F.inline(pairs)).select(
        F.col("quantile").cast("double"), F.col("risk").cast("double")
    )


RISK_HISTOGRAM_SQL = """
WITH b AS (
  SELECT CASE WHEN ml_risk_score >= 100 THEN 10 ELSE CAST(floor(ml_risk_score / 10) AS BIGINT) + 1 END AS bin
  FROM risk_scores
  WHERE ml_risk_score IS NOT NULL AND NOT isnan(ml_risk_score) AND ml_risk_score BETWEEN 0 AND 100
)
SELECT CAST(g.bin AS BIGINT) AS bin, CAST((g.bin - 1) * 10 AS DOUBLE) AS low, CAST(g.bin * 10 AS DOUBLE) AS high,
       CAST(count(b.bin) AS BIGINT) AS tx_count
FROM range(1, 11) g(bin) LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin
"""

RISK_HISTOGRAM_BY_TYPE_SQL = """
WITH b AS (
  SELECT type, CASE WHEN ml_risk_score >= 100 THEN 10 ELSE CAST(floor(ml_risk_score / 10) AS BIGINT) + 1 END AS bin
  FROM risk_scores
  WHERE ml_risk_score IS NOT NULL AND NOT isnan(ml_risk_score) AND ml_risk_score BETWEEN 0 AND 100
), t AS (SELECT DISTINCT type FROM b)
SELECT t.type, CAST(g.bin AS BIGINT) AS bin,
       CAST(count(b.bin) AS BIGINT) AS tx_count
FROM t CROSS JOIN range(1, 11) g(bin)
LEFT JOIN b ON b.bin = g.bin AND b.type IS NOT DISTINCT FROM t.type
GROUP BY t.type, g.bin
"""

FRAUD_WATCHLIST_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ml_risk_score DESC NULLS LAST, amount DESC, txn_id, ingested_at) AS BIGINT) AS rank,
         txn_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
         balance_anomaly_flag, ingested_at, ml_fraud_flag, ml_risk_score
  FROM risk_scores WHERE ml_fraud_flag = 1
) WHERE rank <= 100
"""

ACCOUNT_WATCHLIST_SQL = """
SELECT nameOrig, CAST(count(*) AS BIGINT) AS tx_count,
       CAST(count(*) FILTER (WHERE ml_fraud_flag = 1) AS BIGINT) AS flagged_count,
       max(ml_risk_score) AS max_risk, sum(amount) AS total_amount
FROM risk_scores
GROUP BY nameOrig
HAVING count(*) FILTER (WHERE ml_fraud_flag = 1) >= 1
"""
