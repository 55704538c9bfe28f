"""The corpus pipeline: from raw documents to tokens, one stage at a time.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps of
``docs``. ``run`` writes every stage's result to the shared checkpoint folder
and reads it back, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.jaccard import jaccard_components
from paysift.llm.mixing import mix_sources
from paysift.llm.pieces import encode_texts
from paysift.llm.private import mask_private_data
from paysift.llm.quality import fit_quality, keep_quality
from paysift.operators.joins import join_small
from paysift.session import materialize
from paysift.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break the quality rules or look like none of the good ones."""
    return keep_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = materialize(
        jaccard_components(docs).where("doc_id != component_id").select("doc_id").distinct()
    )
    return join_small(docs, copies, "doc_id", "left_anti")


def private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_private_data(docs)


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents as often as the mix of sources does, whole."""
    taken = materialize(
        mix_sources(docs).where("copies > 0").groupBy("doc_id", "source", "text_hash").agg(F.max("copies").alias("copies"))
    )
    whole = docs.select(F.struct("*").alias("row"))
    same = (
        F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
        & F.col("row.source").eqNullSafe(F.col("source"))
        & (F.xxhash64("row.text") == F.col("text_hash"))
    )
    repeated = join_small(whole, taken, same).select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return repeated.select("row.*")


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts with the SentencePiece model in ``TOKENIZER_DIR``."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("decoded")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("personal data", private_data),
    ("source mixture", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
