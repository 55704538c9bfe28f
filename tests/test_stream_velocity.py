"""The streamed transfer rule equals the batch rule, whatever the order of arrival."""

import os

import pytest
from pyspark.sql import functions as F

from paysift.operators.rules import rolling_transfer_velocity
from paysift.streaming import velocity
from paysift.streaming.jobs import drain
from paysift.streaming.sources import parquet_stream

SCHEMA = "txn_id bigint, batch_id bigint, type string, nameOrig string, event_ts timestamp, amount double"
DRAIN = {"availableNow": True}


def land(df, folder, files):
    """Land rows in arrival order, one file after another."""
    for k in range(files):
        df.where(F.col("part") == k).drop("part").coalesce(1).write.mode("append").parquet(folder)


def run(spark, folder, landing, schema, max_files):
    stream = parquet_stream(spark, landing, schema, max_files=max_files)
    drain(velocity.start_rolling_velocity(stream, f"{folder}/transfers", f"{folder}/counts", f"{folder}/checkpoint", DRAIN))
    return velocity.rolling_velocity_now(spark, f"{folder}/transfers", f"{folder}/counts")


@pytest.mark.parametrize(("seed", "max_files"), [(1, 1), (2, 3)])
def test_any_arrival_order_gives_the_batch_result(spark, sf_small, workdir, seed, max_files):
    raw = spark.read.parquet(f"{sf_small}/txn_feed.parquet").where("nameOrig < 'C1000000950'").select(*[c.split()[0] for c in SCHEMA.split(", ")])
    raw = raw.union(raw.where("txn_id % 5 = 0")).withColumn("type", F.lit("Transfer"))  # copies, and more transfers than usual
    landing = f"{workdir}/landing"
    land(raw.withColumn("part", F.pmod(F.xxhash64("txn_id", F.lit(seed)), F.lit(4))), landing, 4)
    got = run(spark, workdir, landing, raw.schema, max_files)
    expected = rolling_transfer_velocity(raw)
    assert got.columns == expected.columns
    assert expected.count() > 10
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_late_transfer_revises_counts_after_a_restart(spark, workdir):
    def rows(*times):
        return spark.createDataFrame([(i, 1, "TRANSFER", "C1", None, 1.0) for i, _ in times], SCHEMA).drop("event_ts").join(
            spark.createDataFrame(list(times), "txn_id bigint, at string"), "txn_id"
        ).withColumn("event_ts", F.col("at").cast("timestamp")).select(*[c.split()[0] for c in SCHEMA.split(", ")])

    landing = os.path.join(workdir, "landing")
    rows((1, "2026-03-02 10:00:00"), (2, "2026-03-02 10:30:00"), (3, "2026-03-02 11:00:00")).coalesce(1).write.parquet(landing)
    first = run(spark, workdir, landing, SCHEMA, 1)
    assert {(r.txn_id, r.tx_count) for r in first.collect()} == {(3, 3)}
    rows((4, "2026-03-02 09:45:00"), (5, "2026-03-02 12:00:00")).coalesce(1).write.mode("append").parquet(landing)
    second = run(spark, workdir, landing, SCHEMA, 1)
    assert {(r.txn_id, r.tx_count) for r in second.collect()} == {(2, 3), (3, 3)}
