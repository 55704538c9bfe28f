import uuid

import pytest
from pyspark.sql import functions as F

from paysift.sources import tables


def test_append_and_replace_round_trip(spark, workdir):
    path = workdir + "/raw"
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id bigint, v string")
    tables.append_rows(a, path)
    tables.append_rows(a, path)
    assert tables.read_any(spark, path).count() == 4
    b = spark.createDataFrame([(2.5,)], "w double")
    tables.replace_rows(b, path)
    back = tables.read_any(spark, path)
    assert back.columns == ["w"] and [r.w for r in back.collect()] == [2.5]


def test_failed_replacement_leaves_the_old_rows(spark, workdir):
    path = workdir + "/scored"
    tables.replace_rows(spark.range(10), path)
    broken = spark.range(5).select(F.raise_error(F.lit("made to fail")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        tables.replace_rows(broken, path)
    assert spark.read.parquet(path).count() == 10
    tables.replace_rows(spark.read.parquet(path).where("id < 3"), path)
    assert spark.read.parquet(path).count() == 3


def test_failed_replacement_leaves_the_old_catalog_table(spark):
    name = f"scored_{uuid.uuid4().hex}"
    tables.replace_rows(spark.range(10), name)
    broken = spark.range(5).select(F.raise_error(F.lit("made to fail")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        tables.replace_rows(broken, name)
    assert tables.read_any(spark, name).count() == 10
    tables.replace_rows(spark.table(name).where("id < 3").withColumn("more", F.lit("x")), f"default.{name}")
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(0, "x"), (1, "x"), (2, "x")]
