"""Ingestion jobs: enrichment, validation, deduplication, feed decoding and CSV loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions import balance_anomaly_flag
from paysift.operators import clean, enrich, ledger, rules
from paysift.schema import FEED_COLUMNS, MONEY_FIELDS, TRANSACTION_FIELDS, WHOLE_FIELDS
from paysift.session import materialize, scratch_path
from paysift.sources import feed, landing
from paysift.sources.tables import read_feed_batches, read_landed_lines, read_transactions

LAST_RUN = "2026-03-31 00:00:00"  # when the clean table was last refreshed, in the ingestion host's local time


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with ``type`` upper-cased and the exact balance flag added."""
    raw = read_transactions(spark, data_dir)
    return enrich.enrich_transactions(raw).select(*FEED_COLUMNS, "balance_anomaly_flag")


def balance_mismatch_tolerant(spark: SparkSession, data_dir: str, tolerance: float = 0.005) -> DataFrame:
    """The balance flag with half a cent of tolerance for rounding noise."""
    raw = read_transactions(spark, data_dir)
    return raw.select(
        "txn_id", "batch_id", balance_anomaly_flag(tolerance=tolerance).alias("balance_anomaly_flag")
    )


def conform_into(raw: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Append valid rows to one table and the others, with a reason, to the quarantine."""
    valid, quarantined = enrich.split_valid(raw)
    quarantined.write.mode("append").parquet(quarantine_path)
    valid.write.mode("append").parquet(valid_path)


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored rows by the ten-field schema into two tables; returns the verdict on each row from them."""
    valid, quarantine = scratch_path(spark, "conformed"), scratch_path(spark, "quarantine")
    conform_into(read_transactions(spark, data_dir), valid, quarantine)
    keys = ["txn_id", "batch_id"]
    good = spark.read.parquet(valid).select(*keys, F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    return good.union(spark.read.parquet(quarantine).select(*keys, F.lit(False), "reason"))


def refresh_clean_transactions(spark: SparkSession, data_dir: str, last_run: str = LAST_RUN) -> DataFrame:
    """The clean transactions table after adding what arrived since the last run; ``added`` marks what is new."""
    raw = read_transactions(spark, data_dir)
    table, quarantine = scratch_path(spark, "clean"), scratch_path(spark, "quarantine")
    late = F.col("ingested_at") >= F.lit(last_run).cast("timestamp_ntz")
    clean.add_to_clean(raw.where(~late), table, quarantine)
    added = clean.add_to_clean(raw.where(late), table, quarantine).withColumn("added", F.lit(True))
    return clean.read_clean(spark, table).join(added, "txn_id", "left").select(
        "day", *FEED_COLUMNS, F.coalesce("added", F.lit(False)).alias("added")
    )


def dedup_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table with each transaction's first delivery only."""
    return ledger.dedup_redelivered(read_transactions(spark, data_dir))


def feed_page(spark: SparkSession, data_dir: str, offset: int = 1000, limit: int = 15) -> DataFrame:
    """One page of stored rows by position in ingestion order."""
    return ledger.feed_page(read_transactions(spark, data_dir), offset, limit)


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows appended per ingestion stamp and the running total."""
    return ledger.ingest_progress(read_transactions(spark, data_dir))


def decode_feed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per transaction object of each successful feed response."""
    return feed.decode_feed_batches(read_feed_batches(spark, data_dir))


def bad_feed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful feed responses whose body is missing or malformed."""
    return feed.bad_feed_payloads(read_feed_batches(spark, data_dir))


def load_csv_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV files into a raw table, and return its rows: valid, enriched, bound by header name."""
    raw = scratch_path(spark, "raw")
    load_csv_into(landing.attach_headers(read_landed_lines(spark, data_dir)), raw, scratch_path(spark, "quarantine"))
    return spark.read.parquet(raw)


def reject_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV data lines that fail validation, with the reason."""
    return landing.parse_landed_lines(landing.attach_headers(read_landed_lines(spark, data_dir)))[1]


def load_csv_into(lines: DataFrame, raw_path: str, quarantine_path: str) -> int:
    """Append valid landed rows to the raw table and rejected lines to the quarantine.

    Both outputs come from one materialized check, so every data line lands in
    exactly one of them. Returns the number of rows appended.
    """
    checked = materialize(landing.check_landed_lines(lines))
    good = checked.filter(F.col("reason").isNull()).select(*landing.LOADED_COLUMNS)
    bad = checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    bad.write.mode("append").parquet(quarantine_path)
    good.write.mode("append").parquet(raw_path)
    return good.count()


LOAD_COLUMNS = ("source", "origin", "position", *TRANSACTION_FIELDS, "balance_anomaly_flag", "ingested_at", "reason", "line")


def load_sources(lines: DataFrame, responses: DataFrame, path: str) -> None:
    """Load landed CSV lines and feed responses into one table, in one commit.

    ``lines`` come from :func:`paysift.sources.landing.read_landed_files` or ``attach_headers``. The table is partitioned by
    ``outcome``: ``valid`` rows are the raw transactions, ``rejected`` are lines and records that failed validation, and
    ``undecodable`` are responses without a readable body, the last two with a ``reason``. All are
    written by one job, so a load that fails leaves nothing behind.

    ``source`` is ``file`` or ``feed``, ``origin`` the file's name or the fetch's batch id, and ``position`` the
    line number or the place in the response.
    """
    stamp = F.localtimestamp()
    nothing = F.lit(None).cast("string")
    checked = landing.check_landed_lines(lines, stamp)
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("rejected")
    from_files = checked.select(
        outcome.alias("outcome"), F.lit("file").alias("source"), F.col("file_name").alias("origin"),
        F.col("line_no").alias("position"), *TRANSACTION_FIELDS, "balance_anomaly_flag", "ingested_at", "reason",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
    )
    decoded = feed.decode_responses(responses).withColumnRenamed("reason", "fault")
    records = enrich.enrich_transactions(enrich.conform_transactions(decoded), ingested_at=stamp)
    undecodable = F.col("kind") == "bad"
    from_feed = records.select(
        F.when(undecodable, "undecodable").when(F.col("valid"), "valid").otherwise("rejected").alias("outcome"),
        F.lit("feed").alias("source"), F.col("batch_id").cast("string").alias("origin"), "position",
        *TRANSACTION_FIELDS, "balance_anomaly_flag", "ingested_at",
        F.when(undecodable, F.col("fault")).otherwise(F.col("reason")).alias("reason"), nothing.alias("line"),
    )
    from_files.unionByName(from_feed).write.mode("append").partitionBy("outcome").parquet(path)


def loaded(spark: SparkSession, path: str, outcome: str = "valid") -> DataFrame:
    """Rows of one outcome in a table that :func:`load_sources` wrote."""
    whole = {name: "bigint" for name in ("position", *WHOLE_FIELDS, "balance_anomaly_flag")}
    kinds = whole | {name: "double" for name in MONEY_FIELDS} | {"ingested_at": "timestamp_ntz"}
    schema = ", ".join(f"{name} {kinds.get(name, 'string')}" for name in (*LOAD_COLUMNS, "outcome"))
    return spark.read.schema(schema).parquet(path).where(F.col("outcome") == outcome).drop("outcome")


def load_sources_and_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed files and feed responses into one raw table and raise all fraud alerts over it."""
    path = scratch_path(spark, "loaded")
    load_sources(landing.attach_headers(read_landed_lines(spark, data_dir)), read_feed_batches(spark, data_dir), path)
    columns = ("source", "origin", "position", "step", "nameOrig", "amount")
    return rules.combined_alerts(loaded(spark, path), columns=columns)


_FLAG_SQL = """CASE WHEN oldbalanceOrg IS NOT NULL AND amount IS NOT NULL AND newbalanceOrig IS NOT NULL
            AND NOT isnan(oldbalanceOrg) AND NOT isnan(amount) AND NOT isnan(newbalanceOrig)
            AND {test} THEN 0 ELSE 1 END"""

ENRICH_TRANSACTIONS_SQL = f"""
SELECT txn_id, step, upper(type) AS type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
       oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, event_ts, ingested_at, batch_id,
       CAST({_FLAG_SQL.format(test="oldbalanceOrg - amount = newbalanceOrig")} AS BIGINT)
         AS balance_anomaly_flag
FROM txn_feed
"""

BALANCE_MISMATCH_TOLERANT_SQL = f"""
SELECT txn_id, batch_id,
       CAST({_FLAG_SQL.format(test="abs((oldbalanceOrg - amount) - newbalanceOrig) <= 0.005")} AS BIGINT)
         AS balance_anomaly_flag
FROM txn_feed
"""

CONFORM_VALIDITY_SQL = """
SELECT txn_id, batch_id,
       (step IS NOT NULL AND type IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL
        AND isFraud IS NOT NULL
        AND amount IS NOT NULL AND NOT isnan(amount)
        AND oldbalanceOrg IS NOT NULL AND NOT isnan(oldbalanceOrg)
        AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig)
        AND oldbalanceDest IS NOT NULL AND NOT isnan(oldbalanceDest)
        AND newbalanceDest IS NOT NULL AND NOT isnan(newbalanceDest)) AS valid
FROM txn_feed
"""

BAD_FEED_PAYLOADS_SQL = """
SELECT batch_id, fetched_at,
       CASE WHEN payload IS NULL THEN 'no_payload' ELSE 'malformed' END AS reason,
       CAST(length(payload) AS BIGINT) AS payload_chars
FROM feed_batches
WHERE http_status = 200
  AND (payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'ARRAY')
"""

REFRESH_CLEAN_SQL = f"""
WITH v AS (
  SELECT t.* FROM txn_feed t WHERE (txn_id, batch_id) IN (SELECT (txn_id, batch_id) FROM ({CONFORM_VALIDITY_SQL}) WHERE valid)
)
SELECT CAST(floor((step - 1) / 24.0) + 1 AS BIGINT) AS day, txn_id, step, upper(type) AS type, amount, nameOrig, oldbalanceOrg,
       newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, event_ts, ingested_at, batch_id,
       ingested_at >= TIMESTAMP '2026-03-31 00:00:00' AS added
FROM v QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at, batch_id) = 1
"""
