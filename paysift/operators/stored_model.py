"""Fitted scoring models, kept by version, and scoring of appended rows without a refit.

A model is everything that scoring needs: the forest's nodes, the feature moments and types, the
contamination percentile, and the lowest and highest decision of the fit. All of it is one row of a
Parquet table, so a version is either there as a whole or not at all.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators.features import FeatureSpace, indicator_values, prepare_scoring_rows, standardize_compact
from paysift.operators.forest import NODE_SCHEMA, IsolationForest, anomaly_score_udf
from paysift.operators.scoring import SCORED_OUTPUT, ScoringRun, scored_columns
from paysift.session import materialize, spread
from paysift.sources.tables import append_rows

MODEL_SCHEMA = (
    f"version bigint, nodes array<struct<{NODE_SCHEMA}>>,"
    " forest struct<sample_size int, n_trees int, max_depth int, n_features int>,"
    " space struct<categories array<string>, names array<string>, means array<double>, stddevs array<double>, rows bigint>,"
    " percentile double, lowest double, highest double"
)
ROW_COLUMNS = [c for c in SCORED_OUTPUT if not c.startswith("ml_")]


@dataclass
class ScoringModel:
    """A fitted model: decisions are anomaly scores less ``percentile``, from ``lowest`` to ``highest`` in the fit."""

    space: FeatureSpace
    forest: IsolationForest
    percentile: float
    lowest: float
    highest: float


def save_model(spark: SparkSession, run: ScoringRun, path: str) -> int:
    """Store the model of a scoring run as a new version in the table at ``path``; returns its number."""
    version = 1 + (latest_version(spark, path) or 0)
    forest = {k: v for k, v in asdict(run.forest).items() if k != "nodes"}
    nodes = [tuple(row) for row in run.forest.nodes.itertuples(index=False)]
    row = (version, nodes, forest, asdict(run.space), float(run.offset), float(run.lowest), float(run.highest))
    append_rows(spark.createDataFrame([row], MODEL_SCHEMA).coalesce(1), path)
    return version


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The highest version stored at ``path``, or None if there is none."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(hadoop_path):
        return None
    return spark.read.schema(MODEL_SCHEMA).parquet(path).agg(F.max("version")).first()[0]


def load_model(spark: SparkSession, path: str, version: int | None = None) -> ScoringModel:
    """Read a stored model, the latest one by default."""
    version = latest_version(spark, path) if version is None else version
    row = spark.read.schema(MODEL_SCHEMA).parquet(path).where(F.col("version") == F.lit(version)).first()
    if row is None:
        raise LookupError(f"no model version {version} in {path}")
    columns = [part.split()[0] for part in NODE_SCHEMA.split(", ")]
    nodes = pd.DataFrame([tuple(n) for n in row["nodes"]], columns=columns)
    forest = IsolationForest(nodes=nodes, **row["forest"].asDict())
    return ScoringModel(FeatureSpace(**row["space"].asDict()), forest, row["percentile"], row["lowest"], row["highest"])


def apply_model(rows: DataFrame, model: ScoringModel) -> DataFrame:
    """Score rows with the columns :data:`ROW_COLUMNS`; every row on its own.

    A type that the fit did not see has all indicators 0, and risks are limited to 0-100.
    """
    score = anomaly_score_udf(model.forest, rows.sparkSession, indicator_values(model.space))
    decided = standardize_compact(rows, model.space).withColumn("decision", score("features") - F.lit(model.percentile))
    return decided.select(*ROW_COLUMNS, *scored_columns(model.lowest, model.highest))


def score_appended(raw: DataFrame, model: ScoringModel, scored_path: str, since: str | None = None) -> int:
    """Score the rows of ``raw`` that the scored table lacks and append them; returns their number.

    The table is compared copy by copy, so a repeated row is kept as often as it is stored, and a second run
    or a retry after a failure adds only what is missing. Rows already there stay as they are. With
    ``since``, only rows ingested from that time on are compared, which prunes both tables.
    """
    spark = raw.sparkSession
    rows = prepare_scoring_rows(raw).select(*ROW_COLUMNS)
    known = spark.read.parquet(scored_path).select(*ROW_COLUMNS)
    if since is not None:
        recent = F.col("ingested_at") >= F.lit(since).cast("timestamp_ntz")
        rows, known = rows.where(recent), known.where(recent)
    missing = materialize(rows.exceptAll(known))
    added = missing.count()
    if added:
        append_rows(apply_model(spread(missing), model), scored_path)
    return added
