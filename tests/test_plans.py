"""The physical plans have the intended shape."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysift.operators import thresholds
from paysift.plans import dashboard, ingestion, rules
from paysift.plans import thresholds as threshold_plans

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sweep_is_one_scan_of_two_columns(spark, sf_small):
    p = plan(threshold_plans.threshold_report(spark, sf_small))
    assert p.count("FileScan parquet") == 1
    assert "ReadSchema: struct<amount:double,isFraud:bigint>" in p


def formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_zero_balance_filters_reach_the_scan(spark, sf_small):
    p = formatted(rules.rule_zero_balance(spark, sf_small))
    assert "GreaterThan(amount,100000.0)" in p
    assert "EqualTo(oldbalanceOrg,0.0)" in p
    assert "TakeOrderedAndProject" in p


def test_rolling_window_reads_once(spark, sf_small):
    p = plan(rules.rolling_transfer_velocity(spark, sf_small))
    assert p.count("FileScan parquet") == 1
    assert "hashpartitioning(nameOrig" in p and "_slot" in p


def test_velocity_aggregates_before_the_shuffle(spark, sf_small):
    p = plan(rules.sender_step_velocity(spark, sf_small))
    assert "partial_count" in p


@pytest.mark.parametrize(
    "fn",
    [
        rules.run_fraud_rules,
        rules.combined_alerts,
        rules.rule_three_sigma_all,
        threshold_plans.best_threshold_exhaustive,
        ingestion.load_csv_transactions,
        ingestion.decode_feed_batches,
        ingestion.dedup_redelivered,
        dashboard.account_watchlist,
    ],
)
def test_no_python_outside_the_forest(spark, sf_small, fn):
    p = plan(fn(spark, sf_small))
    assert not any(n in p for n in PYTHON_NODES)


rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.just(float("nan")), st.floats(0, 3e6, allow_nan=False)),
        st.one_of(st.none(), st.integers(0, 2)),
    ),
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_sweep_laws(spark, data):
    df = spark.createDataFrame(data, "amount double, isFraud bigint")
    report = thresholds.threshold_report(df).orderBy("position").collect()
    assert len(report) == 7
    assert len({r.tp + r.fn for r in report}) == 1
    fps = [r.fp for r in report]
    assert all(a >= b for a, b in zip(fps, fps[1:]))
    for r in report:
        assert r.total_cost == 20 * r.fp + 500 * r.fn
