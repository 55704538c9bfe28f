"""Networks of accounts tied together by transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions import normalize_type
from paysift.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the columns ``a, b``; the component is its smallest node.

    Each pass points every node at its smallest neighbour, follows these pointers to their ends by
    doubling, and shrinks the graph to the ends. So both a long chain and an account with very many
    partners take few passes. A node linked only to itself is its own component.
    """
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    links = materialize(links.select("a", "b").where("a != b").distinct())
    labels = materialize(nodes.withColumn("component", F.col("node")))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        ends = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("up")))
        while True:
            above = ends.where("a != up").select(F.col("a").alias("up"), F.col("up").alias("top"))
            followed = materialize(ends.join(above, "up", "left").select("a", "up", "top"))
            ends = followed.select("a", F.coalesce("top", "up").alias("up"))
            if followed.where("top is not null").isEmpty():
                break
        labels = materialize(
            labels.join(ends.withColumnRenamed("a", "component"), "component", "left").select(
                "node", F.coalesce("up", "component").alias("component")
            )
        )
        left, right = ends.select("a", F.col("up").alias("from")), ends.select(F.col("a").alias("b"), F.col("up").alias("to"))
        moved = links.join(left, "a").join(right, "b").where(F.col("from") != F.col("to"))
        links = materialize(moved.select(F.col("from").alias("a"), F.col("to").alias("b")).distinct())
    return labels


def mule_networks(raw: DataFrame) -> DataFrame:
    """Accounts that fraudulent transfers tie together, directly or through others.

    Returns one row per account with such a transfer: ``account, network`` (its smallest account name),
    ``network_accounts`` and ``senders``, the number of different accounts that sent it one. An account that
    collects from many victims stands out by its senders. Copies and redeliveries change nothing.
    """
    transfers = materialize(
        raw.where((normalize_type("type") == "TRANSFER") & (F.col("isFraud") == 1))
        .where("nameOrig is not null and nameDest is not null")
        .select(F.col("nameOrig").alias("a"), F.col("nameDest").alias("b"))
        .distinct()
    )
    members = materialize(connected_components(transfers))
    sizes = members.groupBy("component").agg(F.count("node").alias("network_accounts"))
    senders = transfers.groupBy(F.col("b").alias("node")).agg(F.count("a").alias("senders"))
    return members.join(sizes, "component").join(senders, "node", "left").select(
        F.col("node").alias("account"), F.col("component").alias("network"), "network_accounts",
        F.coalesce("senders", F.lit(0)).cast("bigint").alias("senders"),
    )
