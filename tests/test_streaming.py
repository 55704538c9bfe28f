import datetime as dt
import os


from paysift.operators import rules, thresholds
from paysift.sources import landing
from paysift.sources.feed import decode_feed_batches
from paysift.streaming import jobs
from paysift.streaming.sources import csv_landing_stream, parquet_stream

DRAIN = {"availableNow": True}

HEADER = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud"


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_landing_stream_matches_batch_and_survives_restart(spark, workdir):
    land = f"{workdir}/landing"
    # Made-up landed files, including a short line, a blank line and a quoted type.
    _write(land, "f1.csv", HEADER + "\n1,TRANSFER,200000,C1,0,0,C2,0,0,1\n1,PAYMENT,5\n\n")
    _write(land, "f2.csv", HEADER + '\n2,"cash_out",10,C3,10,0,C4,0,10,0\n')
    lines = csv_landing_stream(spark, land, max_files=1)
    jobs.drain(jobs.start_csv_landing(lines, f"{workdir}/raw", f"{workdir}/rej", f"{workdir}/ck", DRAIN))
    # More files land while the job is down.
    _write(land, "f3.csv", HEADER + "\n3,DEBIT,7.5,C5,10,2.5,C6,0,0,0\n")
    lines = csv_landing_stream(spark, land, max_files=1)
    jobs.drain(jobs.start_csv_landing(lines, f"{workdir}/raw", f"{workdir}/rej", f"{workdir}/ck", DRAIN))

    got = sorted(
        (os.path.basename(r.file_name), r.line_no, r.type, r.amount)
        for r in spark.read.parquet(f"{workdir}/raw").collect()
    )
    assert got == [("f1.csv", 2, "TRANSFER", 200000.0), ("f2.csv", 2, "CASH_OUT", 10.0), ("f3.csv", 2, "DEBIT", 7.5)]
    rejected = sorted((os.path.basename(r.file_name), r.line_no) for r in spark.read.parquet(f"{workdir}/rej").collect())
    assert rejected == [("f1.csv", 3), ("f1.csv", 4)]
    batch_loaded, _ = landing.parse_landed_lines(landing.read_landed_files(spark, land))
    assert batch_loaded.count() == len(got)


def _txn_rows(spark, rows):
    schema = (
        "txn_id bigint, step bigint, type string, amount double, nameOrig string, oldbalanceOrg double,"
        " newbalanceOrig double, nameDest string, oldbalanceDest double, newbalanceDest double,"
        " isFraud bigint, isFlaggedFraud bigint, event_ts timestamp, ingested_at timestamp_ntz, batch_id bigint"
    )
    return spark.createDataFrame(rows, schema)


def _txn(i, step, name, amount, fraud, day, batch):
    at = dt.datetime(2026, 3, day)
    return (i, step, "transfer", amount, name, 0.0, 0.0, "C9", 0.0, 0.0, fraud, 0, at, at, batch)


def test_stateful_streams_equal_batch_with_late_rows(spark, workdir):
    land = f"{workdir}/landing"
    first = [_txn(i, 5, "C1", 150000.0 + i, i % 2, 1, 1) for i in range(4)] + [_txn(10, 6, "C2", 5.0, 0, 1, 1)]
    late = [_txn(20, 5, "C1", 20.0, 1, 9, 2), _txn(21, 6, "C2", 7.0, None, 9, 2), _txn(22, 6, "C2", 8.0, 0, 9, 2)]
    _txn_rows(spark, first).coalesce(1).write.parquet(land)
    _txn_rows(spark, late).coalesce(1).write.mode("append").parquet(land)
    all_rows = spark.read.parquet(land)

    def stream():
        return parquet_stream(spark, land, all_rows.schema, max_files=1)

    jobs.drain(jobs.start_velocity_state(stream(), f"{workdir}/vel", f"{workdir}/ck1", DRAIN))
    got = {(r.nameOrig, r.step): (r.tx_count, r.total_volume) for r in jobs.velocity_alerts(spark, f"{workdir}/vel").collect()}
    want = {(r.nameOrig, r.step): (r.tx_count, r.total_volume) for r in rules.velocity_groups(all_rows).collect()}
    assert got == want and got[("C1", 5)][0] == 5

    jobs.drain(jobs.start_threshold_counts(stream(), f"{workdir}/thr", f"{workdir}/ck2", DRAIN))
    got = [tuple(r) for r in jobs.threshold_report_from_counts(spark, f"{workdir}/thr").orderBy("position").collect()]
    want = [tuple(r) for r in thresholds.threshold_report(all_rows).orderBy("position").collect()]
    assert got == want

    jobs.drain(jobs.start_zero_balance_alerts(stream(), f"{workdir}/zb", f"{workdir}/ck3", DRAIN))
    assert spark.read.parquet(f"{workdir}/zb").count() == rules.zero_balance_hits(all_rows).count() == 4

    jobs.drain(jobs.start_ingest_progress(stream(), f"{workdir}/prog", f"{workdir}/ck4", DRAIN))
    prog = {r.ingested_at.day: r.batch_rows for r in jobs.ingest_progress_now(spark, f"{workdir}/prog").collect()}
    assert prog == {1: 5, 9: 3}


def test_feed_ingest_stream_splits_valid_invalid_and_bad(spark, workdir):
    # Made-up feed responses.
    rows = [
        (1, dt.datetime(2026, 3, 1, 1), 15, 200,
         '[{"step":1,"type":"transfer","amount":"10.5","nameOrig":"C1","oldbalanceOrg":10.5,"newbalanceOrig":0,'
         '"nameDest":"C2","oldbalanceDest":0,"newbalanceDest":10.5,"isFraud":0},'
         '{"step":1,"type":"PAYMENT","amount":3,"nameOrig":"C1","oldbalanceOrg":1,"newbalanceOrig":0,'
         '"nameDest":"M1","oldbalanceDest":0,"newbalanceDest":0}]'),
        (2, dt.datetime(2026, 3, 1, 2), 15, 200, '[{"step":2,'),
        (3, dt.datetime(2026, 3, 1, 3), 15, 503, '{"detail":"service unavailable"}'),
        (4, dt.datetime(2026, 3, 1, 4), 15, 200, "[]"),
    ]
    feed = spark.createDataFrame(
        rows, "batch_id bigint, fetched_at timestamp_ntz, requested_size bigint, http_status bigint, payload string"
    )
    land = f"{workdir}/landing"
    feed.repartition(4).write.parquet(land)
    stream = parquet_stream(spark, land, feed.schema, max_files=1)
    jobs.drain(jobs.start_feed_ingest(stream, f"{workdir}/raw", f"{workdir}/q", f"{workdir}/bad", f"{workdir}/ck", DRAIN))
    raw = spark.read.parquet(f"{workdir}/raw").collect()
    assert [(r.batch_id, r.position, r.type, r.amount, r.balance_anomaly_flag) for r in raw] == [(1, 1, "TRANSFER", 10.5, 0)]
    assert raw[0].ingested_at is not None
    q = spark.read.parquet(f"{workdir}/q").collect()
    assert [(r.batch_id, r.position) for r in q] == [(1, 2)] and "isFraud" in q[0].reason
    assert [(r.batch_id, r.reason) for r in spark.read.parquet(f"{workdir}/bad").collect()] == [(2, "malformed")]
    assert decode_feed_batches(feed).count() == 2


def test_failed_micro_batch_is_replayed_without_loss_or_repeat(spark, workdir):
    land = f"{workdir}/landing"
    good = [_txn(i, 5, f"C{i}", 200000.0, 0, 1, i) for i in range(6)]
    df = _txn_rows(spark, good)
    df.filter("txn_id < 3").coalesce(1).write.parquet(f"{workdir}/a")
    df.filter("txn_id >= 3").coalesce(1).write.parquet(f"{workdir}/b")
    os.makedirs(land)
    import glob
    import shutil

    first = glob.glob(f"{workdir}/a/*.parquet")[0]
    second = glob.glob(f"{workdir}/b/*.parquet")[0]
    shutil.copy(first, f"{land}/1.parquet")
    # A deliberately corrupt landed file, made up for this test: it fails its micro-batch.
    with open(f"{land}/2.parquet", "wb") as fh:
        fh.write(b"not a parquet file")
    shutil.copy(second, f"{land}/3.parquet")
    for i, name in enumerate(["1.parquet", "2.parquet", "3.parquet"]):
        os.utime(f"{land}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))

    def run():
        stream = parquet_stream(spark, land, df.schema, max_files=1)
        jobs.drain(jobs.start_zero_balance_alerts(stream, f"{workdir}/out", f"{workdir}/ck", DRAIN))

    import pytest

    with pytest.raises(Exception):
        run()
    assert spark.read.parquet(f"{workdir}/out").count() == 3
    spark.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    try:
        run()
    finally:
        spark.conf.unset("spark.sql.files.ignoreCorruptFiles")
    got = sorted(r.nameOrig for r in spark.read.parquet(f"{workdir}/out").collect())
    assert got == [f"C{i}" for i in range(6)]


def test_threshold_report_of_an_empty_stream_is_seven_zero_rows(spark, workdir):
    land = f"{workdir}/landing"
    _txn_rows(spark, []).coalesce(1).write.parquet(land)
    stream = parquet_stream(spark, land, _txn_rows(spark, []).schema, max_files=1)
    jobs.drain(jobs.start_threshold_counts(stream, f"{workdir}/thr", f"{workdir}/ck", DRAIN))
    rows = jobs.threshold_report_from_counts(spark, f"{workdir}/thr").orderBy("position").collect()
    assert [r.threshold for r in rows] == [10000, 50000, 100000, 250000, 500000, 1000000, 2000000]
    assert all((r.tp, r.fp, r.fn, r.false_alarm_pct, r.total_cost) == (0, 0, 0, "0.00%", 0.0) for r in rows)


def test_state_has_no_more_parts_than_cores_or_groups(spark, workdir):
    land = f"{workdir}/landing"
    rows = _txn_rows(spark, [_txn(1, 5, "C1", 150000.0, 1, 1, 1)])
    rows.coalesce(1).write.parquet(land)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        for start, name in ((jobs.start_ingest_progress, "progress"), (jobs.start_threshold_counts, "thresholds")):
            jobs.drain(start(parquet_stream(spark, land, rows.schema), f"{workdir}/{name}", f"{workdir}/ck-{name}", DRAIN))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

    def parts(name):
        return sum(p.isdigit() for p in os.listdir(f"{workdir}/ck-{name}/state/0"))

    assert parts("progress") == min(60, max(8, spark.sparkContext.defaultParallelism))
    assert parts("thresholds") == 1


def test_decoded_records_are_split_in_one_micro_batch_and_keep_their_stamps(spark, workdir):
    # Made-up feed responses.
    record = (
        '{"step":1,"type":"DEBIT","amount":1,"nameOrig":"C1","oldbalanceOrg":1,"newbalanceOrig":0,'
        '"nameDest":"C2","oldbalanceDest":0,"newbalanceDest":1,"isFraud":0}'
    )
    at = dt.datetime(2026, 3, 1)
    schema = "batch_id bigint, fetched_at timestamp_ntz, requested_size bigint, http_status bigint, payload string"
    land = f"{workdir}/landing"
    for i in range(6):
        spark.createDataFrame([(i, at, 15, 200, f"[{record}, {{}}]")], schema).coalesce(1).write.mode("append").parquet(land)
    stream = parquet_stream(spark, land, spark.read.parquet(land).schema, max_files=1)
    jobs.drain(jobs.start_feed_ingest(stream, f"{workdir}/raw", f"{workdir}/q", f"{workdir}/bad", f"{workdir}/ck", DRAIN))
    stamps = [{r.batch_id: r.ingested_at for r in spark.read.parquet(f"{workdir}/{t}").collect()} for t in ("raw", "q")]
    assert stamps[0] == stamps[1] and len(set(stamps[0].values())) == 6
    assert [f for f in os.listdir(f"{workdir}/ck/raw/commits") if f.isdigit()] == ["0"]


def test_many_folders_are_listed_in_one_task_per_core(spark, workdir):
    # Made-up landed files, each in a folder of its own.
    for i in range(40):
        _write(f"{workdir}/landing/file_name=f{i}", "part.txt", HEADER + "\n1,DEBIT,7.5,C5,10,2.5,C6,0,0,0\n")
    tracker, cores = spark.sparkContext.statusTracker(), spark.sparkContext.defaultParallelism
    earlier = set(tracker.getJobIdsForGroup(None))
    lines = csv_landing_stream(spark, f"{workdir}/landing", max_files=40, name_col="file_name")
    listings = set(tracker.getJobIdsForGroup(None)) - earlier
    tasks = [tracker.getStageInfo(s).numTasks for j in listings for s in tracker.getJobInfo(j).stageIds]
    assert tasks and max(tasks) <= cores
    jobs.drain(jobs.start_csv_landing(lines, f"{workdir}/raw", f"{workdir}/rej", f"{workdir}/ck", DRAIN))
    assert spark.read.parquet(f"{workdir}/raw").count() == 40
