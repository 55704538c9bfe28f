from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from paysift.functions import half_even_percent_label
from paysift.operators import thresholds
from paysift.plans import thresholds as plans
from tests.compare import assert_matches_duckdb


@pytest.mark.parametrize("data", ["sf_small", "sf_mid", "odd_dir"])
def test_threshold_reports_match_sql(spark, data, request):
    d = request.getfixturevalue(data)
    assert_matches_duckdb(plans.threshold_report(spark, d), d, thresholds.THRESHOLD_REPORT_SQL, ordered=True)
    assert_matches_duckdb(plans.best_threshold(spark, d), d, thresholds.BEST_THRESHOLD_SQL)
    assert_matches_duckdb(plans.confusion_at_threshold(spark, d), d, thresholds.CONFUSION_AT_500K_SQL)
    assert_matches_duckdb(
        plans.best_threshold_exhaustive(spark, d), d, thresholds.BEST_THRESHOLD_EXHAUSTIVE_SQL
    )


def _frame(spark, rows):
    return spark.createDataFrame(rows, "amount double, isFraud bigint")


def test_boundary_sweep(spark):
    df = _frame(
        spark,
        [(10000.0, 1), (10000.01, 1), (60000.0, 0), (5.0, 0), (None, 1), (70000.0, 2)],
    )
    got = {r.threshold: (r.tp, r.fp, r.fn, r.total_cost) for r in thresholds.threshold_report(df).collect()}
    assert got[10000] == (1, 1, 1, 520.0)
    assert got[50000] == (0, 1, 2, 1020.0)
    for t in (100000, 250000, 500000, 1000000, 2000000):
        assert got[t] == (0, 0, 2, 1000.0)


def test_empty_table_gives_seven_zero_rows(spark):
    df = _frame(spark, [])
    report = thresholds.threshold_report(df).orderBy("position").collect()
    assert len(report) == 7
    assert all(r.tp == r.fp == r.fn == 0 and r.false_alarm_pct == "0.00%" for r in report)
    best = thresholds.best_threshold(thresholds.threshold_report(df)).first()
    assert best.threshold == 10000
    assert thresholds.best_threshold_exhaustive(df).count() == 0


def _exact_label(fp, tp):
    if fp + tp == 0:
        return "0.00%"
    q = Fraction(fp * 10000, fp + tp)
    whole, rem = divmod(q.numerator, q.denominator)
    if 2 * rem > q.denominator or (2 * rem == q.denominator and whole % 2 == 1):
        whole += 1
    return f"{whole // 100}.{whole % 100:02d}%"


def test_percent_label_exact_halves(spark):
    pairs = [(fp, tp) for fp in range(0, 70) for tp in range(0, 70)] + [(1, 31), (223, 19777)]
    df = spark.createDataFrame(pairs, "fp bigint, tp bigint")
    got = df.select("fp", "tp", half_even_percent_label(F.col("fp"), F.col("fp") + F.col("tp")).alias("l"))
    for r in got.collect():
        assert r.l == _exact_label(r.fp, r.tp), (r.fp, r.tp, r.l)
    assert _exact_label(1, 31) == "3.12%"


def test_exhaustive_is_brute_force_minimum(spark):
    rows = [(float(a), f) for a, f in [(5, 0), (5, 1), (7, 0), (9, 1), (12, 0), (12, 0), (30, 1), (31, 0)]]
    rows += [(float("nan"), 1), (None, 0), (8.0, 2)]
    df = _frame(spark, rows)
    best = thresholds.best_threshold_exhaustive(df).first()
    cands = sorted({a for a, _ in rows if a is not None and a == a})
    labelled = [(a, f) for a, f in rows if a is not None and a == a and f in (0, 1)]

    def cost(t):
        tp = sum(1 for a, f in labelled if a > t and f == 1)
        fp = sum(1 for a, f in labelled if a > t and f == 0)
        fn = sum(1 for a, f in labelled if a <= t and f == 1)
        return 20 * fp + 500 * fn, tp, fp, fn

    want = min(cands, key=lambda t: (cost(t)[0], t))
    assert best.threshold == want
    assert (best.total_cost, best.tp, best.fp, best.fn) == cost(want)


def test_running_totals_across_many_ranges(spark):
    from paysift.operators.prefix import running_totals

    df = spark.range(0, 5000).select(F.col("id").cast("double").alias("k"), (F.col("id") % 7).alias("v"))
    out = running_totals(df, "k", ["v"], rows_per_range=300).orderBy("k").collect()
    acc = 0
    for r in out:
        acc += r.v
        assert r.cum_v == acc
