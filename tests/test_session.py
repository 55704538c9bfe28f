from paysift.operators.joins import join_small
from paysift.session import materialize, spread


def test_join_small_broadcasts_only_within_the_bound(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan(join_small(big, small, "k", max_rows=10))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastExchange" not in plan(join_small(big, small, "k", max_rows=5))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert join_small(big, small, "k").count() == 10


def test_spread_and_materialize(spark):
    one = spark.range(0, 100, numPartitions=1)
    cores = spark.sparkContext.defaultParallelism
    assert spread(one).rdd.getNumPartitions() == max(cores, 1)
    many = spark.range(0, 100, numPartitions=cores)
    assert spread(many) is many
    back = materialize(spark.range(5).selectExpr("id", "id * 2 AS twice"))
    assert sorted(r.twice for r in back.collect()) == [0, 2, 4, 6, 8]
    empty = materialize(spark.range(0).selectExpr("id"))
    assert empty.count() == 0 and empty.columns == ["id"]
