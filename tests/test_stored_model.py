"""Stored models score appended rows without a refit, and once."""

import pytest
from pyspark.sql import functions as F

from paysift.operators import features, scoring, stored_model, thresholds
from paysift.plans import model
from paysift.sources.tables import append_rows

LAST_FIT = "2026-03-20 00:00:00"


@pytest.fixture(scope="module")
def fitted(spark, sf_small, tmp_path_factory):
    raw = spark.read.parquet(f"{sf_small}/txn_feed.parquet")
    folder = str(tmp_path_factory.mktemp("model"))
    run = scoring.run_scoring_job(raw.where(F.col("ingested_at") < F.lit(LAST_FIT).cast("timestamp_ntz")), f"{folder}/scored")
    assert stored_model.save_model(spark, run, f"{folder}/models") == 1
    return raw, run, folder


def test_model_survives_storing(spark, fitted):
    _, run, folder = fitted
    loaded = stored_model.load_model(spark, f"{folder}/models")
    assert loaded.space == run.space
    assert (loaded.percentile, loaded.lowest, loaded.highest) == (run.offset, run.lowest, run.highest)
    order = ["tree_id", "node"]
    assert loaded.forest.nodes.sort_values(order).values.tolist() == run.forest.nodes.sort_values(order).values.tolist()
    assert stored_model.save_model(spark, run, f"{folder}/models") == 2
    assert stored_model.latest_version(spark, f"{folder}/models") == 2
    with pytest.raises(LookupError):
        stored_model.load_model(spark, f"{folder}/models", version=7)


def test_stored_model_gives_fitted_rows_their_scores(spark, fitted):
    raw, run, folder = fitted
    rows = features.prepare_scoring_rows(raw.where(F.col("ingested_at") < F.lit(LAST_FIT).cast("timestamp_ntz")))
    again = stored_model.apply_model(rows, stored_model.load_model(spark, f"{folder}/models"))
    assert again.columns == run.scored.columns
    assert again.exceptAll(run.scored).count() == run.scored.exceptAll(again).count() == 0


def test_appended_rows_are_scored_once_without_a_fit(spark, fitted, workdir, monkeypatch):
    raw, run, folder = fitted
    scored = f"{workdir}/scored"
    run.scored.write.parquet(scored)
    loaded = stored_model.load_model(spark, f"{folder}/models")

    def refuse(*args, **kwargs):
        raise AssertionError("the model was fitted again")

    monkeypatch.setattr(scoring, "fit_isolation_forest", refuse)
    monkeypatch.setattr(scoring, "fit_feature_space", refuse)
    new = features.prepare_scoring_rows(raw.where(F.col("ingested_at") >= F.lit(LAST_FIT).cast("timestamp_ntz")))
    expected = new.count()
    assert stored_model.score_appended(raw, loaded, scored) == expected > 0
    assert stored_model.score_appended(raw, loaded, scored, since=LAST_FIT) == 0
    table = spark.read.parquet(scored)
    assert table.count() == run.space.rows + expected
    assert run.scored.exceptAll(table).isEmpty()
    # Another copy of a row and a row of an unknown type come later.
    one = new.orderBy("txn_id").limit(1).select(*raw.columns)
    odd = one.withColumns({"type": F.lit("never seen"), "txn_id": F.lit(-1).cast("bigint"), "amount": F.lit(1e12)})
    more = f"{workdir}/more"
    for part in (raw, one, odd):
        append_rows(part, more)
    assert stored_model.score_appended(spark.read.parquet(more), loaded, scored) == 2
    late = spark.read.parquet(scored).where("txn_id = -1").first()
    assert (late.type, 0 <= late.ml_risk_score <= 100) == ("NEVER SEEN", True)


def test_job_scores_rows_after_the_last_fit(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/txn_feed.parquet")
    since = F.lit(model.LAST_FIT).cast("timestamp_ntz")
    got = model.score_new_transactions(spark, sf_small)
    assert got.columns == list(scoring.SCORED_OUTPUT)
    rows = got.collect()
    assert len(rows) == features.prepare_scoring_rows(raw.where(F.col("ingested_at") >= since)).count()
    flagged, others = ([r.ml_risk_score for r in rows if r.ml_fraud_flag == flag] for flag in (1, 0))
    assert not flagged or min(flagged) >= max(others)
    nothing = model.score_new_transactions(spark, sf_small, last_fit="2026-03-01 00:00:00")
    assert nothing.columns == got.columns and nothing.collect() == []


def test_risk_cutoffs(spark, sf_small):
    got = model.risk_cutoff_costs(spark, sf_small).orderBy("cutoff").collect()
    assert [r.cutoff for r in got] == list(range(10, 100, 10))
    assert len({r.tp + r.fn for r in got}) == 1
    assert [r.cutoff for r in got if r.recommended] == [min((r.total_cost, r.cutoff) for r in got)[1]]
    rows = [(5.0, 0), (15.0, 0), (25.0, 1), (20.0, 1), (None, 1), (90.0, 2)]
    small = thresholds.cutoff_costs(spark.createDataFrame(rows, "risk double, isFraud bigint"), "risk", (20, 10))
    assert sorted(tuple(r) for r in small.collect()) == [(10, 2, 1, 0, 20.0, True), (20, 1, 0, 1, 500.0, False)]
