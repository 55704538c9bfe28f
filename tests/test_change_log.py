"""A state's change log is read from its last snapshot on."""

import os

from pyspark.sql import functions as F

from paysift.streaming import jobs
from paysift.streaming.sources import parquet_stream


def test_reading_does_not_grow_with_micro_batches(spark, workdir, monkeypatch):
    monkeypatch.setattr(jobs, "SNAPSHOT_EVERY", 3)
    landing, log = f"{workdir}/landing", f"{workdir}/log"
    files = []
    for k in range(11):
        rows = spark.range(k, k + 5).selectExpr("timestamp_ntz'2026-03-01' + make_dt_interval(0, id % 7) as ingested_at")
        rows.coalesce(1).write.mode("append").parquet(landing)
        # Restarting for every file gives one micro-batch each.
        stream = parquet_stream(spark, landing, rows.schema, max_files=1)
        jobs.drain(jobs.start_ingest_progress(stream, log, f"{workdir}/checkpoint", {"availableNow": True}))
        state = jobs.ingest_progress_now(spark, log)
        expected = spark.read.parquet(landing).groupBy("ingested_at").agg(F.count("*").alias("batch_rows"))
        assert sorted(map(tuple, state.collect())) == sorted(map(tuple, expected.collect()))
        files.append(len({os.path.dirname(f) for f in jobs._latest(spark, log, ["ingested_at"]).inputFiles()}))
    assert max(files) == 2  # a snapshot and the span since
