"""Reports over alerts, the threshold backtest and account networks."""

import random

import pytest

from paysift.operators import alerts, drift, ledger, networks, thresholds, trail
from paysift.plans import model, rules
from paysift.plans import thresholds as threshold_plans
from tests.compare import assert_matches_duckdb

LINKS = "type string, isFraud bigint, nameOrig string, nameDest string"


@pytest.mark.parametrize("data", ["sf_small", "sf_mid", "odd_dir"])
def test_reports_match_sql(spark, data, request):
    d = request.getfixturevalue(data)
    assert_matches_duckdb(rules.alert_precision_by_rule(spark, d), d, alerts.ALERT_PRECISION_SQL)
    assert_matches_duckdb(rules.alert_changes(spark, d), d, alerts.ALERT_CHANGES_SQL)
    assert_matches_duckdb(rules.rule_mix_costs(spark, d), d, alerts.RULE_MIX_COSTS_SQL)
    assert_matches_duckdb(rules.alert_cases(spark, d), d, alerts.ALERT_CASES_SQL, places=2)
    assert_matches_duckdb(model.feature_drift(spark, d), d, drift.FEATURE_DRIFT_SQL)
    assert_matches_duckdb(threshold_plans.threshold_backtest(spark, d), d, thresholds.THRESHOLD_BACKTEST_SQL)


def test_backtest_chooses_from_earlier_days_only(spark):
    # Day 1: a small fraud, so the lowest threshold is best. Day 3: many large legitimate payments.
    rows = [(1, 20_000.0, 1), (24, 5.0, 0)] + [(49, 60_000.0, 0)] * 3 + [(73, 1.0, 0), (73, None, 1), (73, 9.0, 2)]
    df = spark.createDataFrame(rows, "step bigint, amount double, isFraud bigint")
    got = [tuple(r) for r in thresholds.threshold_backtest(df).orderBy("day").collect()]
    assert got == [(3, 10000, 0, 3, 0, 60.0, 0.0), (4, 10000, 0, 0, 0, 0.0, 0.0)]


def plain_networks(rows):
    links = {(a, b) for t, f, a, b in rows if t and t.upper() == "TRANSFER" and f == 1}
    low = {x: x for link in links for x in link}

    def root(x):
        while low[x] != x:
            low[x] = low[low[x]]
            x = low[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        low[max(a, b)] = min(a, b)
    of = {x: root(x) for x in low}
    return {(x, n, sum(m == n for m in of.values()), len({a for a, b in links if b == x})) for x, n in of.items()}


def test_networks_match_plain_search(spark):
    draw = random.Random(1)
    names = [f"C{i}" for i in range(60)] + ["c1", " C1", "É", "Z"]
    rows = [(draw.choice(["TRANSFER", "transfer", "PAYMENT", None]), draw.choice([0, 1, None]), draw.choice(names), draw.choice(names)) for _ in range(140)]
    rows += [("TRANSFER", 1, "self", "self"), ("TRANSFER", 1, "self", "self")]
    got = [tuple(r) for r in networks.mule_networks(spark.createDataFrame(rows, LINKS)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_networks(rows)


def test_long_chain_and_hub_are_one_network(spark):
    chain = [f"A{i:04}" for i in range(1000)]
    random.Random(2).shuffle(chain)
    rows = [("TRANSFER", 1, a, b) for a, b in zip(chain, chain[1:])]
    rows += [("TRANSFER", 1, f"V{i}", "mule") for i in range(3000)] + [("TRANSFER", 1, "mule", chain[500])]
    got = {r.account: r for r in networks.mule_networks(spark.createDataFrame(rows, LINKS)).collect()}
    assert len(got) == 4001
    assert {(r.network, r.network_accounts) for r in got.values()} == {("A0000", 4001)}
    assert got["mule"].senders == 3000


def test_no_fraudulent_transfers(spark):
    assert networks.mule_networks(spark.createDataFrame([], LINKS)).collect() == []


def test_trail_matches_plain_search(spark, sf_mid):
    raw = spark.read.parquet(f"{sf_mid}/txn_feed.parquet")
    rows = [r for r in ledger.dedup_redelivered(raw).collect() if r.event_ts and (r.type or "").upper() in ("TRANSFER", "CASH_OUT")]
    leaving = {}
    for r in rows:
        leaving.setdefault(r.nameOrig, []).append(r)
    hops = {r.txn_id: 0 for r in rows if r.type.upper() == "TRANSFER" and r.isFraud == 1}
    latest = [r for r in rows if r.txn_id in hops]
    while latest:
        following = []
        for a in latest:
            for b in leaving.get(a.nameDest, []) if a.type.upper() == "TRANSFER" else []:
                if b.txn_id not in hops and 0 < (b.event_ts - a.event_ts).total_seconds() <= 86_400:
                    hops[b.txn_id] = hops[a.txn_id] + 1
                    following.append(b)
        latest = following
    got = trail.stolen_money_trail(raw)
    assert got.columns == list(trail.TRAIL_COLUMNS)
    got = [(r.txn_id, r.hop) for r in got.collect()]
    assert len(got) == len(hops) and dict(got) == hops
    assert max(hops.values()) > 0
