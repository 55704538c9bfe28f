"""Loading landed files and feed responses: byte ranges, exact numbers, and what is written where."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paysift.operators import clean, rules
from paysift.plans import ingestion
from paysift.schema import TRANSACTION_FIELDS
from paysift.sources import landing
from paysift.sources.tables import read_feed_batches, read_landed_lines
from tests.compare import assert_matches_duckdb

HEADER = ",".join(TRANSACTION_FIELDS)


@pytest.fixture()
def small_ranges(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    spark.conf.set("spark.sql.files.openCostInBytes", "100")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.usefixtures("small_ranges")
def test_one_file_is_read_by_several_tasks(spark, workdir):
    # Made-up lines of varying length, one blank, with carriage returns and letters of several bytes.
    files = {
        "long.csv": [HEADER] + [f"{i},TYPÉ{'x' * (i % 90)},1.5,C1,0,0,C2,0,0,0" + "\r" * (i % 2) for i in range(2000)],
        "other.csv": [HEADER.replace("step,type", "type,step")] + [f"PAYMENT,{i},2,C1,0,0,C2,0,0,1" for i in range(300)] + [""],
        "short.csv": [HEADER],
        "empty.csv": [],
    }
    for name, lines in files.items():
        with open(os.path.join(workdir, name), "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    read = landing.read_landed_files(spark, workdir)
    assert spark.read.text(workdir, lineSep="\n").rdd.getNumPartitions() > 10
    got = {(os.path.basename(r.file_name), r.line_no): (r.line, r.header) for r in read.collect()}
    expected = {(name, i): (line, lines[0].split(",")) for name, lines in files.items() for i, line in enumerate(lines, 1) if i > 1}
    assert got == expected


def test_large_whole_numbers_stay_exact(spark):
    steps = ["9007199254740993", "9007199254740993.0", "+12.", "-9223372036854775808", "1e3", "9223372036854775808", "1.5", "."]
    lines = [("f", 1, HEADER)] + [("f", i, f"{s},P,1,C1,0,0,C2,0,0,0") for i, s in enumerate(steps, 2)]
    table = landing.attach_headers(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    got = {r.line_no: r.step for r in landing.check_landed_lines(table).collect()}
    assert [got[i] for i in range(2, 10)] == [9007199254740993, 9007199254740993, 12, -(2**63), 1000, None, None, None]


def test_valid_and_invalid_rows_go_to_their_tables(spark, odd_dir, workdir):
    raw = spark.read.parquet(f"{odd_dir}/txn_feed.parquet")
    ingestion.conform_into(raw, f"{workdir}/valid", f"{workdir}/quarantine")
    valid, quarantine = spark.read.parquet(f"{workdir}/valid"), spark.read.parquet(f"{workdir}/quarantine")
    assert valid.columns == raw.columns and quarantine.columns == [*raw.columns, "reason"]
    assert quarantine.where("reason is null").isEmpty() and not quarantine.isEmpty()
    together = valid.union(quarantine.drop("reason"))
    assert together.exceptAll(raw).isEmpty() and raw.exceptAll(together).isEmpty()

    lines = landing.attach_headers(read_landed_lines(spark, odd_dir))
    for _ in range(2):  # a second load appends
        n = ingestion.load_csv_into(lines, f"{workdir}/raw", f"{workdir}/rejected")
    assert spark.read.parquet(f"{workdir}/raw").count() == 2 * n > 0
    assert spark.read.parquet(f"{workdir}/rejected").count() == 2 * (lines.count() - n)


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
def test_both_sources_load_in_one_commit(spark, data, request, workdir):
    d = request.getfixturevalue(data)
    lines, responses = landing.attach_headers(read_landed_lines(spark, d)), read_feed_batches(spark, d)
    broken = lines.withColumn("line", F.when(F.rand() < 2, F.raise_error(F.lit("made to fail")).cast("string")))
    with pytest.raises(Exception, match="made to fail"):
        ingestion.load_sources(broken, responses, f"{workdir}/loaded")
    ingestion.load_sources(lines, responses, f"{workdir}/loaded")
    counts = Counter((r.outcome, r.source) for r in spark.read.parquet(f"{workdir}/loaded").select("outcome", "source").collect())
    assert counts["valid", "file"] == ingestion.load_csv_transactions(spark, d).count()
    assert counts["rejected", "file"] == ingestion.reject_csv_lines(spark, d).count()
    assert counts["undecodable", "feed"] == ingestion.bad_feed_payloads(spark, d).count()
    assert counts["valid", "feed"] + counts["rejected", "feed"] == ingestion.decode_feed_batches(spark, d).count()
    assert ingestion.loaded(spark, f"{workdir}/loaded", "rejected").where("reason is null").isEmpty()


def test_alerts_span_both_sources(spark, sf_small, workdir):
    got = ingestion.load_sources_and_alert(spark, sf_small).collect()
    assert len({r[:4] for r in map(tuple, got)}) == len(got) > 0
    raw = [r.asDict() for r in ingestion.load_csv_transactions(spark, sf_small).collect()]
    feed = ingestion.enrich.split_valid(ingestion.decode_feed_batches(spark, sf_small))[0].collect()
    rows = [("file", r["file_name"], r["line_no"], r["step"], r["nameOrig"]) for r in raw]
    rows += [("feed", str(r.batch_id), r.position, r.step, r.nameOrig) for r in feed]
    busy = Counter((r[4], r[3]) for r in rows)
    expected = {r[:3] for r in rows if busy[r[4], r[3]] >= rules.VELOCITY_MIN_COUNT}
    assert {(r.source, r.origin, r.position) for r in got if r.rule == "velocity"} == expected


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
def test_clean_table_equals_one_built_at_once(spark, data, request):
    d = request.getfixturevalue(data)
    assert_matches_duckdb(ingestion.refresh_clean_transactions(spark, d), d, ingestion.REFRESH_CLEAN_SQL)


def test_refresh_touches_only_days_that_gain_rows(spark, sf_small, workdir):
    def files():
        return {os.path.join(folder, f) for folder, _, names in os.walk(f"{workdir}/clean") for f in names if f.endswith(".parquet")}

    raw = spark.read.parquet(f"{sf_small}/txn_feed.parquet")
    clean.add_to_clean(raw.where("step <= 480"), f"{workdir}/clean", f"{workdir}/quarantine")
    before = files()
    late = raw.where("step between 481 and 504")
    added = clean.add_to_clean(raw.where("step <= 504"), f"{workdir}/clean", f"{workdir}/quarantine").count()
    assert 0 < added <= late.count()
    assert before < files() and all("day=21/" in f for f in files() - before)
    assert clean.add_to_clean(late, f"{workdir}/clean", f"{workdir}/quarantine").isEmpty()
    broken = late.withColumns({"txn_id": -F.col("txn_id"), "nameDest": F.raise_error(F.lit("made to fail")).cast("string")})
    after = files()
    with pytest.raises(Exception, match="made to fail"):
        clean.add_to_clean(broken, f"{workdir}/clean", f"{workdir}/quarantine")
    assert files() == after
