import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paysift.functions import round_half_even
from paysift.operators import features, forest, scoring
from paysift.plans import model
from tests.compare import assert_matches_duckdb


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
def test_feature_tables_match_sql(spark, data, request):
    d = request.getfixturevalue(data)
    assert_matches_duckdb(model.type_values(spark, d), d, features.TYPE_VALUES_SQL)
    assert_matches_duckdb(model.feature_moments(spark, d), d, features.FEATURE_MOMENTS_SQL, places=6)
    assert_matches_duckdb(model.one_hot_type(spark, d), d, features.ONE_HOT_TYPE_SQL)


def test_one_hot_boundaries(spark):
    df = spark.createDataFrame(
        [(1, 1, "TRANSFER"), (2, 1, "CASH_IN"), (3, 1, None), (4, 1, "debit")],
        "txn_id bigint, batch_id bigint, type string",
    )
    out = {r.txn_id: (r.type, list(r.type_vector)) for r in features.one_hot_type(df).collect()}
    assert features.categories(df) == ["DEBIT", "TRANSFER"]
    assert out[1] == ("TRANSFER", [0.0, 1.0])
    assert out[2] == ("CASH_IN", [0.0, 0.0])
    assert out[3] == (None, [0.0, 0.0])
    assert out[4] == ("DEBIT", [1.0, 0.0])


def _scoring_frame(spark, values, types=None):
    rows = []
    for i, (amount, old, new) in enumerate(values):
        t = types[i] if types else "PAYMENT"
        rows.append((i, 1, 1, t, float(amount), "C1", float(old), float(new), "M1", 0.0, 0.0, 0))
    schema = (
        "txn_id bigint, batch_id bigint, step bigint, type string, amount double, nameOrig string,"
        " oldbalanceOrg double, newbalanceOrig double, nameDest string, oldbalanceDest double,"
        " newbalanceDest double, isFraud bigint"
    )
    return spark.createDataFrame(rows, schema).withColumn(
        "ingested_at", F.lit("2026-03-01 00:00:00").cast("timestamp_ntz")
    )


def test_standardize_population_deviation(spark):
    df = _scoring_frame(spark, [(1, 5, 4), (2, 5, 3), (3, 5, 2)])
    space, rows = scoring.featurize(df)
    vecs = {r.txn_id: r.features for r in rows.collect()}
    assert [round(vecs[i][0], 6) for i in range(3)] == [-1.224745, 0.0, 1.224745]
    assert [vecs[i][1] for i in range(3)] == [0.0, 0.0, 0.0]  # constant column


def test_standardized_columns_have_zero_mean(spark, sf_small):
    rows = model.standardized_features(spark, sf_small).collect()
    x = np.array([r.features for r in rows])
    assert np.allclose(x.mean(axis=0), 0.0, atol=1e-9)


def test_round_half_even_and_risk(spark):
    df = spark.createDataFrame([(0.125,), (1.015,)], "x double")
    assert [r.y for r in df.select(round_half_even("x", 2).alias("y")).collect()] == [0.12, 1.01]
    d = spark.createDataFrame([(0.2,), (0.1,), (-0.2,)], "decision double")
    got = [r.r for r in d.select(scoring.risk_from_decision("decision", -0.2, 0.2).alias("r")).collect()]
    assert got == [0.0, 25.0, 100.0]
    assert d.select(scoring.risk_from_decision("decision", 0.1, 0.1).alias("r")).first().r is None


def test_average_path_length():
    assert forest.average_path_length(1) == 0.0
    assert forest.average_path_length(2) == 1.0
    n = 256
    assert abs(forest.average_path_length(n) - (2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n)) < 1e-9


def test_planted_outliers_rank_first(spark):
    rng = np.random.default_rng(7)
    values = [(float(a), float(a) + 1000.0, 1000.0) for a in rng.normal(5000, 50, 995)]
    values += [(5e7 + i * 1e6, 6e7, 1e7) for i in range(5)]
    df = _scoring_frame(spark, values)
    run = scoring.score_transactions(df)
    rows = run.scored.collect()
    n = len(rows)
    flagged = [r for r in rows if r.ml_fraud_flag == 1]
    assert len(flagged) <= math.ceil(0.01 * (n - 1))
    top5 = sorted(rows, key=lambda r: -r.ml_risk_score)[:5]
    assert sorted(r.txn_id for r in top5) == list(range(995, 1000))
    risks = [r.ml_risk_score for r in rows]
    assert min(risks) == 0.0 and max(risks) == 100.0
    assert min(r.ml_risk_score for r in flagged) >= max(r.ml_risk_score for r in rows if r.ml_fraud_flag == 0)


def test_scoring_stops_below_minimum(spark, workdir):
    df = _scoring_frame(spark, [(i, i, 0) for i in range(1, 500)])
    out = workdir + "/scored"
    prior = spark.createDataFrame([(1,)], "x int")
    prior.write.parquet(out)
    with pytest.raises(scoring.NotEnoughRows):
        scoring.run_scoring_job(df, out)
    assert spark.read.parquet(out).count() == 1
    df500 = _scoring_frame(spark, [(i, i, 0) for i in range(1, 501)])
    scoring.run_scoring_job(df500, out)
    assert spark.read.parquet(out).count() == 500


def test_equal_features_equal_scores_and_partitioning(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/txn_feed.parquet")
    a = {(r.txn_id, r.batch_id): r.ml_risk_score for r in scoring.score_transactions(raw).scored.collect()}
    b = {(r.txn_id, r.batch_id): r.ml_risk_score for r in scoring.score_transactions(raw.repartition(7)).scored.collect()}
    assert a == b


def test_exact_quantile_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(size=5000), 3)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    for q in (0.01, 0.5, 0.99):
        got = forest.quantile_interpolated(df, "v", q, len(vals))
        assert abs(got - float(np.percentile(vals, q * 100))) < 1e-12
    got = forest.order_statistics(df, "v", 49, len(vals), direct_rows=500)
    srt = np.sort(vals)
    assert got == (srt[49], srt[50])


def test_decisions_match_a_plain_python_walk(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/txn_feed.parquet")
    space, rows = scoring.featurize(raw)
    model = forest.fit_isolation_forest(rows, n_rows=space.rows, n_trees=20)
    scored, offset = forest.decision_scores(rows.select("txn_id", "batch_id", "features"), model, count=space.rows)
    feats = [((r.txn_id, r.batch_id), r.features) for r in rows.select("txn_id", "batch_id", "features").collect()]
    nodes = {(int(t), int(n)): r for t, n, r in zip(model.nodes.tree_id, model.nodes.node, model.nodes.itertuples())}

    def path(tree, x):
        node, depth = 1, 0
        while True:
            r = nodes[(tree, node)]
            if r.leaf:
                return depth + forest.average_path_length(r.size)
            node = 2 * node + (1 if x[r.feature] > r.threshold else 0)
            depth += 1

    norm = forest.average_path_length(model.sample_size)
    want = {}
    all_scores = []
    for key, x in feats:
        mean = sum(path(t, x) for t in range(model.n_trees)) / model.n_trees
        score = -(2.0 ** (-mean / norm))
        want[key] = score
        all_scores.append(score)
    # The offset is NumPy's interpolated percentile over every row, copies included.
    assert abs(offset - float(np.percentile(all_scores, 1.0))) < 1e-12
    got = {(r.txn_id, r.batch_id): r.decision for r in scored.collect()}
    assert len(got) == len(want)
    for key, d in got.items():
        assert abs(d - (want[key] - offset)) < 1e-12


def test_order_statistics_with_few_distinct_values(spark):
    vals = [1.0] * 3000 + [2.0] * 1500 + [5.0] * 500
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    srt = sorted(vals)
    for k in (0, 2999, 3000, 4499, 4500, 4998):
        assert forest.order_statistics(df, "v", k, len(vals), direct_rows=100) == (srt[k], srt[k + 1])
    assert forest._value_at_rank(df.select("v"), 4999) == 5.0


def test_copies_are_sampled_in_proportion(spark):
    own = spark.range(40_000).selectExpr("id as txn_id", "0L as batch_id", "array(double(id)) as features")
    copies = spark.range(20_000).selectExpr("-1L as txn_id", "0L as batch_id", "array(-1d) as features")
    pool = forest._sample_pool(own.union(copies), 60_000, 25_600, seed=1)
    assert pool.count() == 25_600
    assert 8_000 < pool.where("txn_id = -1").count() < 9_100


def test_two_thousand_types_are_scored(spark):
    types = [f"T{i % 2000:04}" for i in range(4000)]
    df = _scoring_frame(spark, [(i % 50, i % 50 + 3, 3) for i in range(4000)], types)
    run = scoring.score_transactions(df)
    assert len(run.space.names) == 4 + 1999
    assert run.scored.count() == 4000
    vector = features.one_hot_type(df.where("txn_id = 7"), run.space.categories).first().type_vector
    assert sum(vector) == vector[6] == 1.0


def test_rows_that_share_a_key_are_sampled_with_their_own_features(spark):
    rows = spark.range(1000).selectExpr("id % 10 as txn_id", "0L as batch_id", "array(double(id % 20)) as features")
    pool = forest._sample_pool(rows, 1000, 1000, seed=1)
    assert sorted(r.features[0] for r in pool.collect()) == sorted(float(i % 20) for i in range(1000))


def test_compact_features_give_the_same_forest_and_decisions(spark, sf_mid):
    raw = spark.read.parquet(f"{sf_mid}/txn_feed.parquet")
    found = []
    for compact in (False, True):
        space, rows = scoring.featurize(raw, compact)
        known = features.indicator_values(space) if compact else None
        model = forest.fit_isolation_forest(rows, n_rows=space.rows, indicators=known)
        scored, offset = forest.decision_scores(rows, model, count=space.rows, indicators=known)
        nodes = sorted(model.nodes.itertuples(index=False, name=None))
        found.append((nodes, model.n_features, offset, sorted(scored.select("txn_id", "batch_id", "decision").collect())))
    assert found[0] == found[1]


def test_scored_rows_do_not_widen_with_the_types(spark):
    types = [f"T{i % 700:04}" for i in range(1400)]
    _, rows = scoring.featurize(_scoring_frame(spark, [(i, i + 3, 3) for i in range(1400)], types), compact=True)
    assert rows.selectExpr("max(size(features)) as n").first().n == len(features.BASE_FEATURES) + 1


def test_indicator_arrays_are_equal_whether_made_ahead_or_not(spark, sf_small, monkeypatch):
    found = []
    for entries in (features.READY_ENTRIES, 200, 0):
        monkeypatch.setattr(features, "READY_ENTRIES", entries)
        tables = model.one_hot_type(spark, sf_small), model.standardized_features(spark, sf_small)
        found.append([sorted(map(repr, t.collect())) for t in tables])
    assert found[0] == found[1] == found[2]


def test_scoring_a_batch_needs_little_memory(spark):
    rows = spark.range(2000).selectExpr("id as txn_id", "0L as batch_id", "array(double(id), double(id % 7)) as features")
    score = forest.anomaly_score_udf(forest.fit_isolation_forest(rows, n_rows=2000), spark).func
    batch = pd.Series([np.array([float(i), float(i % 7)]) for i in range(10_000)])
    score(batch[:10])
    tracemalloc.start()
    try:
        score(batch)
        # A number per row and tree takes 8 MB.
        assert tracemalloc.get_traced_memory()[1] < 20_000_000
    finally:
        tracemalloc.stop()
