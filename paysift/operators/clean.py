"""A clean transactions table by day, kept current by adding what arrived since the last run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions import normalize_type
from paysift.operators.enrich import split_valid
from paysift.operators.ledger import dedup_redelivered
from paysift.schema import FEED_COLUMNS
from paysift.session import materialize


def clean_transactions(valid: DataFrame) -> DataFrame:
    """The first delivery of every transaction, with its type upper-cased and its ``day`` (24 hours of ``step``, from 1)."""
    day = (F.floor((F.col("step") - 1) / 24) + 1).cast("bigint")
    return dedup_redelivered(valid).withColumns({"type": normalize_type("type"), "day": day})


def add_to_clean(arrived: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Add the new transactions among ``arrived`` rows to the clean table at ``table``; returns their ``txn_id``.

    Invalid rows go to the quarantine with a reason. ``arrived`` rows must be younger than those in the table, so a transaction
    that is there already keeps its row. New ones are appended to their days in one commit: other days are
    not touched, a failed run leaves the table as it was, and a repeated run adds nothing.
    """
    spark = arrived.sparkSession
    valid, invalid = split_valid(arrived.select(*FEED_COLUMNS))
    invalid.write.mode("append").parquet(quarantine)
    rows = materialize(clean_transactions(valid))
    ids = rows.select("txn_id")
    # Only ids that arrived again are taken from the table, so its other rows stay where they are.
    known = read_clean(spark, table).select("txn_id").join(ids, "txn_id", "left_semi")
    new = materialize(rows.join(known, "txn_id", "left_anti"))
    new.repartition("day").write.mode("append").partitionBy("day").parquet(table)
    return new.select("txn_id")


def read_clean(spark, table: str) -> DataFrame:
    """The clean table, ``day`` first; no rows before its first run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    store = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    schema = (
        "txn_id bigint, step bigint, type string, amount double, nameOrig string, oldbalanceOrg double, newbalanceOrig double,"
        " nameDest string, oldbalanceDest double, newbalanceDest double, isFraud bigint, isFlaggedFraud bigint,"
        " event_ts timestamp, ingested_at timestamp_ntz, batch_id bigint, day bigint"
    )
    rows = spark.read.schema(schema).parquet(table) if store.exists(hadoop_path) else spark.createDataFrame([], schema)
    return rows.select("day", *FEED_COLUMNS)
