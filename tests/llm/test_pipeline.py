"""The corpus pipeline stage by stage, on a small folder of invented tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paysift.llm.mixing import mix_sources
from tests.llm.made import as_docs

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def prose(i, n=120):
    return " ".join(f"{'abcdefgh'[k * i % 8]}word{(k * k + i * 37) % 997}" for k in range(n))


@pytest.fixture()
def folder(spark, workdir):
    rows = [(i, prose(i)) for i in range(40)]
    rows += [(100, prose(3) + " end"), (101, prose(3)), (102, "too short"), (103, None), (104, prose(50) + " jane@example.org")]
    own_names = {"key": "_id", "size": "_source", "part": "row", "rank": "copies"}  # names that a stage might use itself
    as_docs(spark, rows).withColumnsRenamed(own_names).write.parquet(f"{workdir}/documents.parquet")
    labels = [(i, 1, 0) for i in range(20)] + [(102, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    return workdir


def test_stages_keep_columns_and_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality rules"](spark, docs, folder)
    assert {r.doc_id for r in good.collect()} == {*range(40), 100, 101, 104}
    single = stages["near duplicates"](spark, good, folder)
    assert {r.doc_id for r in single.collect()} == {*range(40), 104}
    masked = stages["personal data"](spark, single, folder)
    assert [r.text[-8:] for r in masked.where("doc_id = 104").collect()] == [" <email>"]
    mixed = stages["source mixture"](spark, masked, folder)
    assert good.columns == single.columns == masked.columns == mixed.columns == docs.columns
    wanted = {r.source: r.target for r in mix_sources(masked).collect()}
    got = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert got.keys() == wanted.keys()
    assert all(abs(got[s] - wanted[s]) <= 3 * 120 for s in wanted), (got, wanted)  # a document has 120 words


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no tokenizer files")
def test_whole_run_ends_in_tokens(spark, folder):
    got = corpus_pipeline.run(spark, folder).collect()
    assert got and all(r.n_tokens == len(r.ids) > 100 for r in got)
