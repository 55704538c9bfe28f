import csv
import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from paysift.operators import ledger
from paysift.plans import ingestion
from paysift.sources import feed, landing
from tests.compare import assert_matches_duckdb, duck_rows


@pytest.mark.parametrize("data", ["sf_small", "sf_mid", "odd_dir"])
def test_ingestion_queries_match_sql(spark, data, request):
    d = request.getfixturevalue(data)
    assert_matches_duckdb(ingestion.enrich_transactions(spark, d), d, ingestion.ENRICH_TRANSACTIONS_SQL)
    assert_matches_duckdb(
        ingestion.balance_mismatch_tolerant(spark, d), d, ingestion.BALANCE_MISMATCH_TOLERANT_SQL
    )
    assert_matches_duckdb(
        ingestion.conform_transactions(spark, d).drop("reason"), d, ingestion.CONFORM_VALIDITY_SQL
    )
    assert_matches_duckdb(ingestion.dedup_redelivered(spark, d), d, ledger.DEDUP_REDELIVERED_SQL)
    assert_matches_duckdb(ingestion.ingest_progress(spark, d), d, ledger.INGEST_PROGRESS_SQL)
    assert_matches_duckdb(ingestion.feed_page(spark, d), d, ledger.FEED_PAGE_SQL)
    assert_matches_duckdb(ingestion.bad_feed_payloads(spark, d), d, ingestion.BAD_FEED_PAYLOADS_SQL)
    from paysift.sources.feed import DECODE_FEED_BATCHES_SQL

    assert_matches_duckdb(ingestion.decode_feed_batches(spark, d), d, DECODE_FEED_BATCHES_SQL)


def test_conform_reason_only_for_invalid(spark, odd_dir):
    rows = ingestion.conform_transactions(spark, odd_dir).collect()
    assert all((r.reason is None) == r.valid for r in rows)
    assert any(not r.valid for r in rows)


def test_feed_page_deep_and_short(spark, sf_small):
    raw = spark.read.parquet(os.path.join(sf_small, "txn_feed.parquet"))
    n = raw.count()
    tail = ledger.feed_page(raw, n - 4, 15).collect()
    assert [r.position for r in tail] == list(range(n - 3, n + 1))
    assert ledger.feed_page(raw, n, 15).count() == 0


_PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\Z")
FIELDS = ["step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "nameDest",
          "oldbalanceDest", "newbalanceDest", "isFraud"]


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _decode_expected(data_dir):
    _, rows = duck_rows(data_dir, "SELECT batch_id, http_status, payload FROM feed_batches")
    out = []
    for batch_id, status, payload in rows:
        if status != 200 or payload is None:
            continue
        try:
            body = json.loads(payload)
        except ValueError:
            continue
        if not isinstance(body, list):
            continue
        for i, o in enumerate(body):
            if not isinstance(o, dict):
                continue
            rec = [batch_id, i + 1]
            for f in FIELDS:
                v = o.get(f)
                if f in ("type", "nameOrig", "nameDest"):
                    rec.append(v if isinstance(v, str) else None)
                elif f in ("step", "isFraud"):
                    rec.append(int(v) if _num(v) and float(v).is_integer() else None)
                elif _num(v):
                    rec.append(float(v))
                elif f == "amount" and isinstance(v, str) and _PLAIN.match(v):
                    rec.append(float(v))
                else:
                    rec.append(None)
            out.append(tuple(rec))
    return out


@pytest.mark.parametrize("data", ["sf_small", "sf_mid", "odd_dir"])
def test_decode_matches_python_json(spark, data, request):
    d = request.getfixturevalue(data)
    got = sorted(tuple(r) for r in ingestion.decode_feed_batches(spark, d).collect())
    want = sorted(_decode_expected(d))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a == b


def test_decode_kinds(spark):
    # Made-up feed responses covering each value kind.
    payloads = [
        (1, 200, '[{"step": 3, "type": " transfer", "amount": "12.50", "nameOrig": "C1", '
                 '"oldbalanceOrg": 5, "newbalanceOrig": 0.0, "nameDest": "C2", "oldbalanceDest": null, '
                 '"newbalanceDest": 1e3, "isFraud": 1, "extra": true}, 7, {"step": 2.5, "amount": "9 USD", '
                 '"isFraud": "1", "type": 5}]'),
        (2, 200, '[{"step": 1'),
        (3, 503, '{"detail": "service unavailable"}'),
        (4, 200, "[]"),
        (5, None, None),
        (6, 200, None),
    ]
    feed = spark.createDataFrame(payloads, "batch_id bigint, http_status bigint, payload string").withColumn(
        "fetched_at", F.lit(None).cast("timestamp_ntz")
    )
    from paysift.sources.feed import bad_feed_payloads, decode_feed_batches

    rows = decode_feed_batches(feed).orderBy("batch_id", "position").collect()
    assert [(r.batch_id, r.position) for r in rows] == [(1, 1), (1, 3)]
    a, b = rows
    assert (a.step, a.type, a.amount, a.oldbalanceOrg, a.oldbalanceDest, a.newbalanceDest, a.isFraud) == (
        3, " transfer", 12.5, 5.0, None, 1000.0, 1)
    assert (b.step, b.amount, b.isFraud, b.type) == (None, None, None, None)
    bad = {r.batch_id: (r.reason, r.payload_chars) for r in bad_feed_payloads(feed).collect()}
    assert bad == {2: ("malformed", 11), 6: ("no_payload", None)}


_NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")


def _csv_expected(data_dir):
    _, rows = duck_rows(data_dir, "SELECT file_name, line_no, line FROM source_lines ORDER BY 1, 2")
    files = {}
    for f, n, line in rows:
        files.setdefault(f, {})[n] = line
    loaded, rejected = {}, set()
    for f, lines in files.items():
        header = next(csv.reader([lines[1].rstrip("\r").lstrip("﻿")]))
        for n, line in lines.items():
            if n == 1:
                continue
            text = line[:-1] if line.endswith("\r") else line
            fields = next(csv.reader([text])) if text else [""]
            ok = len(fields) == len(header) and all(c in header for c in FIELDS)
            rec = {}
            if ok:
                for c in FIELDS:
                    v = fields[header.index(c)]
                    if c in ("type", "nameOrig", "nameDest"):
                        ok &= v != ""
                        rec[c] = v
                    else:
                        good = bool(_NUM.match(v)) and math.isfinite(float(v))
                        if c in ("step", "isFraud"):
                            good = good and float(v).is_integer()
                            rec[c] = int(float(v)) if good else None
                        else:
                            rec[c] = float(v) if good else None
                        ok &= good
            if ok:
                loaded[(f, n)] = rec
            else:
                rejected.add((f, n))
    return loaded, rejected


@pytest.mark.parametrize("data", ["sf_small", "sf_mid", "odd_dir"])
def test_csv_load_matches_python_csv(spark, data, request):
    d = request.getfixturevalue(data)
    loaded, rejected = _csv_expected(d)
    got = {(r.file_name, r.line_no): r for r in ingestion.load_csv_transactions(spark, d).collect()}
    bad = {(r.file_name, r.line_no) for r in ingestion.reject_csv_lines(spark, d).collect()}
    assert set(got) == set(loaded)
    assert bad == rejected
    for k, rec in loaded.items():
        r = got[k]
        for c in FIELDS:
            want = rec[c].upper() if c == "type" else rec[c]
            assert getattr(r, c) == want, (k, c)
        flag = 0 if r.oldbalanceOrg - r.amount == r.newbalanceOrig else 1
        assert r.balance_anomaly_flag == flag


def test_csv_files_on_disk_bind_by_header(spark, workdir):
    # Made-up landed files: a reordered header with an extra column, and a bad amount.
    a = "﻿amount,step,type,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,channel\n" \
        '10.5,3,"Cash_Out",C1,20.5,10.0,C2,0,10.5,0,web\r\n' \
        "n/a,3,PAYMENT,C1,1,1,M1,0,0,0,app\n"
    b = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud\n" \
        '4.0,TRANSFER,"1,000.00",C3,0,0,C4,0,0,1,0\n' \
        "4,TRANSFER,2e5,C3,0,0,C4,0,0,1,0\n\n"
    for name, text in (("a.csv", a), ("b.csv", b)):
        with open(os.path.join(workdir, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    lines = landing.read_landed_files(spark, workdir)
    loaded, rejected = landing.parse_landed_lines(lines)
    got = sorted((os.path.basename(r.file_name), r.line_no, r.type, r.amount, r.step) for r in loaded.collect())
    assert got == [("a.csv", 2, "CASH_OUT", 10.5, 3), ("b.csv", 3, "TRANSFER", 200000.0, 4)]
    bad = sorted((os.path.basename(r.file_name), r.line_no) for r in rejected.collect())
    assert bad == [("a.csv", 3), ("b.csv", 2), ("b.csv", 4)]


def test_feed_page_with_many_copies_of_one_row(spark):
    import datetime as dt

    stamp = dt.datetime(2026, 3, 1)
    # Made-up rows: one transaction delivered 50 times in one batch, around two others.
    rows = [(1, 1, stamp)] + [(2, 1, stamp)] * 50 + [(3, 2, stamp)]
    df = spark.createDataFrame(rows, "txn_id bigint, batch_id bigint, ingested_at timestamp_ntz")
    page = ledger.feed_page(df, 40, 15, columns=("txn_id", "batch_id", "ingested_at")).orderBy("position").collect()
    assert [r.position for r in page] == list(range(41, 53))
    assert [r.txn_id for r in page] == [2] * 11 + [3]


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
def test_one_pass_decode_matches_separate_outputs(spark, data, request):
    from paysift.sources import feed as feed_source

    d = request.getfixturevalue(data)
    batches = spark.read.parquet(f"{d}/feed_batches.parquet")
    both = feed_source.decode_responses(batches)
    records = both.filter("kind = 'record'").select("batch_id", "position", *FIELDS)
    bad = both.filter("kind = 'bad'").select("batch_id", "fetched_at", "reason", "payload_chars")
    assert sorted(map(tuple, records.collect()), key=repr) == sorted(
        map(tuple, feed_source.decode_feed_batches(batches).collect()), key=repr
    )
    assert sorted(map(tuple, bad.collect()), key=repr) == sorted(
        map(tuple, feed_source.bad_feed_payloads(batches).collect()), key=repr
    )


from hypothesis import given, settings
from hypothesis import strategies as st

_plain = st.text(alphabet=st.characters(blacklist_characters=',"\r\n', blacklist_categories=("Cs",)), max_size=6)
_quoted = st.text(alphabet=st.characters(blacklist_characters="\r\n", blacklist_categories=("Cs",)), max_size=6)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.one_of(_plain.map(lambda t: (t, t)), _quoted.map(lambda t: (t, '"' + t.replace('"', '""') + '"'))), min_size=1, max_size=6), min_size=1, max_size=8))
def test_csv_split_matches_python_csv(spark, table):
    lines = [",".join(enc for _, enc in row) for row in table]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [list(r.f) for r in df.select(landing.csv_fields(F.col("line")).alias("f")).collect()]
    want = [next(csv.reader([line])) if line else [""] for line in lines]
    assert got == want


_json_value = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**62), 2**62),
    st.floats(-1e12, 1e12, allow_nan=False),
    st.sampled_from(["12.50", "-3", ".5", "7.", "1e3", "9 USD", "", "TRANSFER", " transfer"]),
    st.text(max_size=5),
)
_record = st.dictionaries(st.sampled_from(FIELDS + ["isFlaggedFraud", "extra"]), _json_value, max_size=12)
_element = st.one_of(_record, _json_value)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(_element, max_size=4), min_size=1, max_size=5))
def test_decode_matches_python_on_generated_payloads(spark, bodies):
    from paysift.sources.feed import decode_feed_batches

    # Made-up feed responses generated for this test.
    rows = [(i, 200, json.dumps(body)) for i, body in enumerate(bodies)]
    feed = spark.createDataFrame(rows, "batch_id bigint, http_status bigint, payload string")
    got = sorted((tuple(r) for r in decode_feed_batches(feed).collect()), key=repr)
    want = []
    for batch_id, _, payload in rows:
        for i, o in enumerate(json.loads(payload)):
            if not isinstance(o, dict):
                continue
            rec = [batch_id, i + 1]
            for f in FIELDS:
                v = o.get(f)
                if f in ("type", "nameOrig", "nameDest"):
                    rec.append(v if isinstance(v, str) else None)
                elif f in ("step", "isFraud"):
                    rec.append(int(v) if _num(v) and float(v).is_integer() else None)
                elif _num(v):
                    rec.append(float(v))
                elif f == "amount" and isinstance(v, str) and _PLAIN.match(v):
                    rec.append(float(v))
                else:
                    rec.append(None)
            want.append(tuple(rec))
    assert got == sorted(want, key=repr)


_page_rows = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 3), st.integers(0, 4)), min_size=0, max_size=40
)


@settings(max_examples=12, deadline=None)
@given(_page_rows, st.integers(0, 45), st.integers(1, 20))
def test_feed_page_matches_sorted_slice(spark, rows, offset, limit):
    import datetime as dt

    base = dt.datetime(2026, 3, 1)
    data = [(txn, batch, base + dt.timedelta(hours=hour)) for hour, batch, txn in rows]
    df = spark.createDataFrame(data, "txn_id bigint, batch_id bigint, ingested_at timestamp_ntz")
    cols = ("txn_id", "batch_id", "ingested_at")
    got = [(r.position, r.txn_id, r.batch_id, r.ingested_at) for r in ledger.feed_page(df, offset, limit, columns=cols).orderBy("position").collect()]
    ordered = sorted(data, key=lambda r: (r[2], r[1], r[0]))
    want = [(i + 1, *r) for i, r in enumerate(ordered)][offset : offset + limit]
    assert got == want


def test_long_and_malformed_quoted_fields(spark):
    # Made-up lines, most of them damaged on purpose.
    long = "x" * 100_000
    cases = {
        f'1,"{long}",2': ["1", long, "2"],
        '"' + '""' * 50_000 + '"': ['"' * 50_000],
        '"1000"00,"C1"x': ['"1000"00', '"C1"x'],
        '"a,b",': ["a,b", ""],
    }
    df = spark.createDataFrame([(line,) for line in cases], "line string")
    got = [r.f for r in df.select(landing.csv_fields(F.col("line")).alias("f")).collect()]
    assert got == list(cases.values())


def test_stray_carriage_returns_and_text_after_quotes_are_rejected(spark):
    # Made-up landed lines; only the first and the last are sound.
    header = ",".join(FIELDS)
    good = ["1", "TRANSFER", "1000", "C1", "5", "5", "C2", "0", "0", "0"]
    assert len(good) == len(FIELDS)
    values = dict(zip(["step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud"], good))

    def line(**change):
        return ",".join({**values, **change}[f] for f in FIELDS)

    lines = [header, line(), line(amount='"1000"00'), line(amount="1000\r"), line() + "\r\r", line() + "\r"]
    table = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no bigint, line string")
    loaded, rejected = landing.parse_landed_lines(landing.attach_headers(table))
    assert sorted((r.line_no, r.amount) for r in loaded.collect()) == [(2, 1000.0), (6, 1000.0)]
    assert sorted(r.line_no for r in rejected.collect()) == [3, 4, 5]


def test_payload_must_be_one_array_and_keeps_repeated_keys(spark):
    from paysift.sources.feed import bad_feed_payloads, decode_feed_batches

    # Made-up feed responses, most of them damaged on purpose.
    bodies = [
        '[{"step": 1}]', '[{"step": 1}] oops', '[{"step": 1}][{"step": 2}]', '[{"step": 1}], [2]', '[] } {',
        '[{"step": 1, "x": 1, "x": 2}]', '[{"amount": "5.5\\n"}]', " [ ] ", "null", "",
    ]
    feed = spark.createDataFrame(
        [(i, 200, b, None) for i, b in enumerate(bodies)],
        "batch_id bigint, http_status bigint, payload string, fetched_at timestamp_ntz",
    )
    got = sorted((r.batch_id, r.step, r.amount) for r in decode_feed_batches(feed).select("batch_id", "step", "amount").collect())
    assert got == [(0, 1, None), (5, 1, None), (6, None, None)]
    assert sorted(r.batch_id for r in bad_feed_payloads(feed).collect()) == [1, 2, 3, 4, 8, 9]


def _left_behind(df, array):
    """Positions of the columns that are not copied onto each element when ``array`` is dealt out."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return re.search(rf"posexplode\({array}#\d+\), \[([\d, ]*)\]", plan).group(1)


def test_lines_do_not_carry_their_file(spark):
    files = spark.range(1).selectExpr("'a.csv' as file_name", "concat('step,type\\n', id, ',DEBIT') as value")
    assert _left_behind(landing.lines_of_files(files), "_lines")


def test_records_do_not_carry_their_payload(spark, sf_small):
    decoded = feed.decode_responses(spark.read.parquet(f"{sf_small}/feed_batches.parquet"))
    assert _left_behind(decoded, "_objs")
