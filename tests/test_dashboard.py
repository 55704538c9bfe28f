import math

import pytest

from paysift.operators import dashboard
from paysift.plans import dashboard as plans
from tests.compare import assert_matches_duckdb, duck_rows


@pytest.mark.parametrize("data", ["sf_small", "sf_mid", "odd_dir"])
def test_dashboard_reports_match_sql(spark, data, request):
    d = request.getfixturevalue(data)
    assert_matches_duckdb(plans.risk_histogram(spark, d), d, dashboard.RISK_HISTOGRAM_SQL)
    assert_matches_duckdb(plans.risk_histogram_by_type(spark, d), d, dashboard.RISK_HISTOGRAM_BY_TYPE_SQL)
    assert_matches_duckdb(plans.fraud_watchlist(spark, d), d, dashboard.FRAUD_WATCHLIST_SQL)
    assert_matches_duckdb(plans.account_watchlist(spark, d), d, dashboard.ACCOUNT_WATCHLIST_SQL)


def test_histogram_edges(spark):
    df = spark.createDataFrame(
        [(0.0,), (9.99,), (10.0,), (99.99,), (100.0,), (None,), (float("nan"),), (-1.0,), (100.5,)],
        "ml_risk_score double",
    )
    got = {r.bin: r.tx_count for r in dashboard.risk_histogram(df).collect()}
    assert got == {1: 2, 2: 1, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0, 9: 0, 10: 2}


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir"])
def test_quantiles_within_rank_error(spark, data, request):
    d = request.getfixturevalue(data)
    _, rows = duck_rows(d, "SELECT ml_risk_score FROM risk_scores WHERE ml_risk_score IS NOT NULL")
    vals = sorted(r[0] for r in rows)
    n = len(vals)
    out = plans.risk_quantiles_approx(spark, d).orderBy("quantile").collect()
    assert [r.quantile for r in out] == [round(0.1 * i, 1) for i in range(1, 10)]
    prev = -math.inf
    for r in out:
        lo = sum(1 for v in vals if v < r.risk) + 1
        hi = sum(1 for v in vals if v <= r.risk)
        assert lo <= hi, "value must occur in the data"
        target = r.quantile * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
        assert r.risk >= prev
        prev = r.risk


def _multiset(rows):
    def norm(v):
        if isinstance(v, float) and math.isnan(v):
            return "nan"
        return v
    out = {}
    for r in rows:
        k = tuple(norm(v) for v in r)
        out[k] = out.get(k, 0) + 1
    return out


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
def test_csv_exports_round_trip(spark, data, request, workdir):
    import struct

    d = request.getfixturevalue(data)
    for name, fn in (("txn_feed", plans.export_dashboard_csv), ("risk_scores", plans.export_scores_csv)):
        back = fn(spark, d, workdir + "/" + name)
        orig = spark.read.parquet(f"{d}/{name}.parquet")
        assert back.schema == orig.schema
        assert _multiset(back.collect()) == _multiset(orig.collect())
        # Doubles survive to the bit, including the sign of zero.
        bits = lambda rows: sorted(
            struct.pack(">d", v) for r in rows for v in r if isinstance(v, float) and v == v
        )
        assert bits(back.collect()) == bits(orig.collect())
        import glob

        first = sorted(glob.glob(workdir + "/" + name + "/part-*.csv"))[0]
        with open(first, encoding="utf-8") as fh:
            assert fh.readline().strip() == ",".join(orig.columns)
