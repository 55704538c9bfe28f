"""The anomaly-scoring job: refit on the whole raw table and score every row.

Rows whose amount and sender balances are numbers are scored. The job
standardizes their features, fits an isolation forest, flags the most
isolated ``contamination`` share (decision below 0) and maps decisions onto a
0-100 risk score, 100 for the most isolated row. Below ``min_rows`` scoring
rows it stops before producing or writing anything.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions import round_half_even
from paysift.operators.features import (
    FeatureSpace,
    fit_feature_space,
    indicator_values,
    prepare_scoring_rows,
    standardize,
    standardize_compact,
)
from paysift.operators.forest import IsolationForest, decision_scores, fit_isolation_forest
from paysift.schema import (
    FOREST_CONTAMINATION,
    FOREST_SAMPLE_SIZE,
    FOREST_SEED,
    FOREST_TREES,
    SCORING_MIN_ROWS,
)
from paysift.session import materialize, spread
from paysift.sources.tables import read_any, replace_rows

SCORED_OUTPUT = (
    "txn_id",
    "batch_id",
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "balance_anomaly_flag",
    "ingested_at",
    "ml_fraud_flag",
    "ml_risk_score",
)


class NotEnoughRows(RuntimeError):
    """Raised when a table has too few scoring rows for the model."""


@dataclass
class ScoringRun:
    space: FeatureSpace
    forest: IsolationForest
    offset: float
    lowest: float  # decisions of the fitted rows
    highest: float
    scored: DataFrame


def featurize(raw: DataFrame, compact: bool = False) -> tuple[FeatureSpace, DataFrame]:
    """Scoring rows with their standardized ``features``, and the feature space.

    A whole array has an entry for every type, and types grow in number with the table. The forest needs only the
    ``compact`` ones of :func:`standardize_compact`.

    The moments come from two aggregates over the source. The scoring rows
    are then written once to the checkpoint folder, because sampling and
    scoring each read them again; only the plain columns are written, and the
    feature array is rebuilt from them by each reader (cheap generated code,
    where a written array column would be slow to encode).
    """
    rows = prepare_scoring_rows(raw)
    space = fit_feature_space(rows)
    base = materialize(spread(rows))
    return space, (standardize_compact if compact else standardize)(base, space)


def risk_from_decision(decision: str, lo: float, hi: float):
    """100 * (hi - d) / (hi - lo), rounded to two decimals, halves to even; NULL if hi == lo."""
    if hi == lo:
        return F.lit(None).cast("double")
    return round_half_even(F.lit(100.0) * (F.lit(hi) - F.col(decision)) / F.lit(hi - lo), 2)


def scored_columns(lo: float, hi: float) -> list[Column]:
    """The outlier flag and the risk, limited to 0-100, of rows with a ``decision``."""
    risk = risk_from_decision("decision", lo, hi)
    return [
        F.when(F.col("decision") < 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("ml_fraud_flag"),
        F.when(risk.isNotNull(), F.least(F.greatest(risk, F.lit(0.0)), F.lit(100.0))).alias("ml_risk_score"),
    ]


def score_transactions(
    raw: DataFrame,
    contamination: float = FOREST_CONTAMINATION,
    n_trees: int = FOREST_TREES,
    sample_size: int = FOREST_SAMPLE_SIZE,
    seed: int = FOREST_SEED,
    min_rows: int = SCORING_MIN_ROWS,
    also: tuple[str, ...] = (),
) -> ScoringRun:
    """Fit and score; ``scored`` has the columns of :data:`SCORED_OUTPUT` and those of ``raw`` named in ``also``.

    Raises :class:`NotEnoughRows` below ``min_rows`` scoring rows.
    """
    space, rows = featurize(raw, compact=True)
    if space.rows < min_rows:
        raise NotEnoughRows(f"{space.rows} scoring rows; at least {min_rows} are needed")
    forest = fit_isolation_forest(
        rows, n_trees=n_trees, sample_size=sample_size, seed=seed, n_rows=space.rows, indicators=indicator_values(space)
    )
    with_decision, offset = decision_scores(
        rows, forest, contamination=contamination, count=space.rows, indicators=indicator_values(space)
    )
    bounds = with_decision.agg(F.min("decision").alias("lo"), F.max("decision").alias("hi")).first()
    scored = with_decision.select(
        *[c for c in SCORED_OUTPUT if c not in ("ml_fraud_flag", "ml_risk_score")],
        *scored_columns(bounds["lo"], bounds["hi"]),
        *also,
    )
    return ScoringRun(space, forest, offset, bounds["lo"], bounds["hi"], scored)


def run_scoring_job(raw: DataFrame, output_path: str, **params) -> ScoringRun:
    """Score ``raw`` and replace the scored table at ``output_path``.

    The row-count check and the whole computation happen before the output
    is touched, and the new snapshot is complete before it takes the old one's
    place, so a short table, a failed fit or a failed write changes nothing.
    """
    run = score_transactions(raw, **params)
    replace_rows(run.scored, output_path)
    return replace(run, scored=read_any(raw.sparkSession, output_path))
