import pytest

from paysift.operators import rules
from paysift.plans import rules as rule_plans
from tests.compare import assert_matches_duckdb


@pytest.mark.parametrize("data", ["sf_small", "sf_mid", "odd_dir"])
def test_rules_match_sql(spark, data, request):
    d = request.getfixturevalue(data)
    assert_matches_duckdb(rule_plans.rule_zero_balance_all(spark, d), d, rules.ZERO_BALANCE_ALL_SQL)
    assert_matches_duckdb(
        rule_plans.rule_zero_balance(spark, d), d, rules.ZERO_BALANCE_TOP5_SQL, ordered=True
    )
    assert_matches_duckdb(
        rule_plans.rule_zero_balance_both_sides(spark, d), d, rules.ZERO_BALANCE_BOTH_SIDES_SQL
    )
    assert_matches_duckdb(rule_plans.sender_step_velocity(spark, d), d, rules.SENDER_STEP_VELOCITY_SQL)
    assert_matches_duckdb(rule_plans.rule_velocity_all(spark, d), d, rules.VELOCITY_ALL_SQL)
    assert_matches_duckdb(rule_plans.rule_velocity(spark, d), d, rules.VELOCITY_TOP5_SQL, ordered=True)
    assert_matches_duckdb(rule_plans.type_amount_stats(spark, d), d, rules.TYPE_AMOUNT_STATS_SQL)
    assert_matches_duckdb(rule_plans.rule_three_sigma_all(spark, d), d, rules.THREE_SIGMA_ALL_SQL)
    assert_matches_duckdb(
        rule_plans.rule_three_sigma(spark, d), d, rules.THREE_SIGMA_TOP5_SQL, ordered=True
    )
    assert_matches_duckdb(rule_plans.rule_three_sigma_global(spark, d), d, rules.THREE_SIGMA_GLOBAL_SQL)
    assert_matches_duckdb(
        rule_plans.rolling_transfer_velocity(spark, d), d, rules.ROLLING_TRANSFER_VELOCITY_SQL
    )
    assert_matches_duckdb(rule_plans.combined_alerts(spark, d), d, rules.COMBINED_ALERTS_SQL)
    assert_matches_duckdb(rule_plans.volume_guard(spark, d), d, rule_plans.VOLUME_GUARD_SQL)
    assert_matches_duckdb(rule_plans.run_fraud_rules(spark, d), d, rule_plans.RUN_FRAUD_RULES_SQL)


def _rows(spark, rows):
    schema = (
        "txn_id bigint, batch_id bigint, step bigint, type string, amount double, nameOrig string,"
        " oldbalanceOrg double, newbalanceOrig double, nameDest string, oldbalanceDest double,"
        " newbalanceDest double, isFraud bigint, ingested_at timestamp_ntz, event_ts timestamp"
    )
    return spark.createDataFrame(rows, schema)


def _txn(i, step, type_, amount, org=0.0, new=0.0, name="C1", ts=None):
    import datetime as dt

    return (
        i, 1, step, type_, amount, name, org, new, "C9", 0.0, 0.0, 0,
        dt.datetime(2026, 3, 1), ts,
    )


def test_zero_balance_boundaries(spark):
    df = _rows(
        spark,
        [
            _txn(1, 1, "TRANSFER", 100000.0),
            _txn(2, 1, "transfer", 100000.01),
            _txn(3, 1, " transfer", 200000.0),
            _txn(4, 1, "TRANSFER", float("nan")),
            _txn(5, 1, "TRANSFER", 300000.0, org=float("nan")),
        ],
    )
    got = rules.rule_zero_balance(df, limit=None).collect()
    assert [r.amount for r in got] == [100000.01]
    assert got[0].type == "TRANSFER"


def test_velocity_boundaries(spark):
    same_step = _rows(spark, [_txn(i, 1, t, 1.0) for i, t in enumerate(["A", "B", "A"])])
    assert [(r.tx_count) for r in rules.velocity_groups(same_step).collect()] == [3]
    split = _rows(spark, [_txn(1, 1, "A", 1.0), _txn(2, 1, "A", 1.0), _txn(3, 2, "A", 1.0)])
    assert rules.velocity_groups(split).count() == 0


def test_three_sigma_boundaries(spark):
    one_hit = _rows(spark, [_txn(i, 1, "CASH_IN", 10.0) for i in range(10)] + [_txn(99, 1, "CASH_IN", 1000.0)])
    got = rules.rule_three_sigma(one_hit, limit=None).collect()
    assert len(got) == 1 and float(got[0].avg_for_this_type) == 100.0
    nine = _rows(spark, [_txn(i, 1, "CASH_IN", 10.0) for i in range(9)] + [_txn(99, 1, "CASH_IN", 1000.0)])
    assert rules.rule_three_sigma(nine, limit=None).count() == 0
    single = _rows(spark, [_txn(1, 1, "CASH_IN", 10.0)])
    assert rules.rule_three_sigma(single, limit=None).count() == 0


def test_rolling_window_counts_copies_and_both_ends(spark):
    import datetime as dt

    base = dt.datetime(2026, 3, 1, 10, 0, 0)
    rows = [
        _txn(1, 1, "TRANSFER", 1.0, ts=base),
        _txn(2, 1, "TRANSFER", 1.0, ts=base + dt.timedelta(minutes=30)),
        _txn(3, 2, "TRANSFER", 1.0, ts=base + dt.timedelta(hours=1)),  # exactly one hour after the first
        _txn(4, 3, "TRANSFER", 1.0, ts=base + dt.timedelta(hours=2, seconds=1)),
        _txn(5, 3, "PAYMENT", 1.0, ts=base + dt.timedelta(hours=2, seconds=2)),
    ]
    got = {r.txn_id: r.tx_count for r in rules.rolling_transfer_velocity(_rows(spark, rows)).collect()}
    assert got == {3: 3}


def test_three_sigma_join_is_broadcast(spark, sf_mid):
    df = rule_plans.rule_three_sigma_all(spark, sf_mid)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("k", [2, 7])
def test_rolling_window_with_finer_slots_is_unchanged(spark, sf_mid, k):
    raw = spark.read.parquet(f"{sf_mid}/txn_feed.parquet")
    base = sorted(tuple(r) for r in rules.rolling_transfer_velocity(raw).collect())
    finer = sorted(tuple(r) for r in rules.rolling_transfer_velocity(raw, slices_per_span=k).collect())
    assert finer == base and len(base) > 0


def test_rules_job_warns_on_small_tables_and_still_runs(spark, caplog):
    import logging

    small = _rows(spark, [_txn(i, 1, "TRANSFER", 200000.0 + i) for i in range(3)])
    with caplog.at_level(logging.WARNING, logger="paysift.plans.rules"):
        run = rule_plans.run_rules(spark, small)
    assert run.total_rows == 3 and not run.enough
    assert any("only 3 transactions" in m for m in caplog.messages)
    hits = {r.rule: r.hits for r in run.summary.collect()}
    assert hits == {"zero_balance": 3, "velocity": 1, "three_sigma": 0}
    assert [r.amount for r in run.zero_balance.collect()] == [200002.0, 200001.0, 200000.0]

    empty = _rows(spark, [])
    summary = rule_plans.run_rules(spark, empty).summary.collect()
    assert sorted((r.rule, r.hits, r.total_rows, r.enough) for r in summary) == [
        ("three_sigma", 0, 0, False),
        ("velocity", 0, 0, False),
        ("zero_balance", 0, 0, False),
    ]


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["C1", "C2"]), st.integers(0, 8)), max_size=25),
    st.integers(1, 4),
)
def test_rolling_window_matches_brute_force(spark, events, k):
    import datetime as dt

    base = dt.datetime(2026, 3, 1, 0, 0, 0)
    # Quarter-hour steps, so one-hour boundaries land exactly on other events.
    rows = [
        _txn(i, 1, "TRANSFER", 1.0, name=name, ts=base + dt.timedelta(minutes=15 * q))
        for i, (name, q) in enumerate(events)
    ]
    got = sorted((r.txn_id, r.tx_count) for r in rules.rolling_transfer_velocity(_rows(spark, rows), slices_per_span=k).collect())
    want = []
    for i, (name, q) in enumerate(events):
        n = sum(1 for other, q2 in events if other == name and q - 4 <= q2 <= q)
        if n >= 3:
            want.append((i, n))
    assert got == sorted(want)
