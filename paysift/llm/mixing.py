"""Mix sources to target weights with a low-discrepancy schedule of equal-token blocks.

Each source's documents are shuffled and laid end to end, and that stream of
words is cut into blocks of equal size; a source too small for many such blocks
has smaller ones and more slots instead. A schedule of slots decides which
source comes next: golden-ratio points, mapped through the cumulative targets,
give every stretch of the schedule nearly the target shares. The n-th slot of
a source takes its n-th block and starts over when the blocks run out.

All work is DataFrame operations. The number of slots is a parameter, so the
schedule stays small however large the corpus is; blocks grow instead. Every
source still has at least ``SOURCE_BLOCKS`` blocks, or one per word, so what is
taken of it stays near its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.llm.ranges import ROWS_PER_RANGE, locate
from paysift.operators.joins import join_small
from paysift.operators.prefix import running_totals
from paysift.session import materialize
from paysift.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
SLOTS = 500_000
SOURCE_BLOCKS = 500


def word_count(text: Column) -> Column:
    """Number of words in a text; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, repeat_limit: int = 3) -> DataFrame:
    """Target size of each source, from ``source`` and ``source_size``.

    Sources in code point order (null last) weigh 1, 2, 3, 1, 2, 3, ... and
    share the total size. None gets more than ``repeat_limit`` times its own
    size; what it can't take goes to the others by weight. That solution is
    ``min(cap, level * weight)`` for one common level, found in closed form:
    with the k sources that fill up first at their caps, the rest would stand at
    ``(total - caps) / weights``, and the level is the largest of these.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    filled = by_need.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.withColumn("rank", F.row_number().over(by_name))
        .withColumn("weight", (F.col("rank") - 1) % 3 + 1)
        .withColumn("cap", F.col("source_size") * repeat_limit)
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn(
            "level",
            (F.col("total") - F.coalesce(F.sum("cap").over(filled), F.lit(0)))
            / F.sum("weight").over(rest),
        )
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
        .select("source", "rank", "source_size", "target")
    )


def slot_schedule(
    spark: SparkSession, targets: DataFrame, slots: int, n_sources: int, repeat_limit: int
) -> DataFrame:
    """Which block of which source fills each slot: ``slot, rank, pass, block``.

    ``targets`` has ``rank``, ``blocks`` and ``turns``, the number of slots each source should get.
    """
    upto = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = F.try_divide(F.sum("turns").over(upto), F.sum("turns").over(everything))
    intervals = (
        targets.withColumn("hi", share)
        .withColumn("lo", F.coalesce(F.lag("hi").over(Window.orderBy("rank")), F.lit(0.0)))
        .select("rank", "lo", "hi", "blocks")
    )
    points = spark.range(slots).select(
        F.col("id").alias("slot"), (F.col("id") * GOLDEN % 1.0).alias("point")
    )
    placed = locate(points, "point", intervals, max(1, slots // 8), n_sources)
    turn = F.row_number().over(Window.partitionBy("rank").orderBy("slot")) - 1
    return (
        placed.withColumn("turn", turn)
        .select(
            "slot",
            "rank",
            F.floor(F.col("turn") / F.col("blocks")).alias("pass"),
            (F.col("turn") % F.col("blocks")).alias("block"),
        )
        .where(F.col("pass") < repeat_limit)
    )


def mix_sources(
    docs: DataFrame, repeat_limit: int = 3, slots: int = SLOTS, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """How much of every document the mix takes.

    ``docs`` needs ``doc_id, source, text``; other columns are ignored. One row
    comes back per input row: ``doc_id, source, text_hash, size`` (words),
    ``source_size``, ``target`` (its source's), ``taken`` (words taken, repeats
    counted) and ``copies`` (times the block with its first word is taken, for
    users who take documents whole). The order within a source comes from
    hashes, so reruns agree. Empty and null texts have size 0 and are never
    taken; a null source is a source of its own; an empty table gives no rows.
    """
    spark = docs.sparkSession
    sized = materialize(
        docs.select(
            "doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size")
        )
    )
    targets = materialize(
        source_targets(
            sized.groupBy("source").agg(F.sum("size").alias("source_size")), repeat_limit
        )
    )
    total, n_sources = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.count("rank")).first()
    width = F.least(F.lit(max(1, -(-total // slots))), F.ceil(F.col("source_size") / SOURCE_BLOCKS))
    targets = (
        targets.withColumn("width", F.greatest(width, F.lit(1)))
        .withColumn("blocks", F.ceil(F.col("source_size") / F.col("width")))
        .withColumn("turns", F.coalesce(F.try_divide(F.col("target") * F.col("blocks"), "source_size"), F.lit(0.0)))
    )
    n_slots = round(targets.agg(F.coalesce(F.sum("turns"), F.lit(0.0))).first()[0])

    named = targets.drop("blocks", "turns").withColumnRenamed("source", "_source")
    tagged = join_small(
        sized, named, F.col("source").eqNullSafe(F.col("_source")), small_rows=n_sources
    ).drop("_source")
    order = ["rank", "shuffle", "doc_id", "text_hash"]
    laid = running_totals(
        tagged.withColumn("shuffle", F.xxhash64("doc_id", "text_hash", F.lit("mix"))),
        order,
        ["size"],
        rows_per_range=rows_per_range,
    )
    starts = targets.select(
        "rank",
        F.coalesce(
            F.sum("source_size").over(
                Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("source_start"),
    )
    laid = join_small(laid, starts, "rank", small_rows=n_sources)
    first = F.col("cum_size") - F.col("size") - F.col("source_start")
    pieces = (
        laid.withColumn("first", first)
        .withColumn(
            "block",
            F.explode(
                F.when(
                    F.col("size") > 0,
                    F.sequence(
                        F.floor(F.col("first") / F.col("width")),
                        F.floor((F.col("first") + F.col("size") - 1) / F.col("width")),
                    ),
                ).otherwise(F.array(F.lit(-1).cast("long")))
            ),
        )
        .withColumn(
            "words",
            F.least(F.col("first") + F.col("size"), (F.col("block") + 1) * F.col("width"))
            - F.greatest(F.col("first"), F.col("block") * F.col("width")),
        )
    )
    times = (
        slot_schedule(spark, targets, n_slots, n_sources, repeat_limit)
        .groupBy("rank", "block")
        .agg(F.count("slot").alias("times"))
    )
    taken = pieces.join(times, ["rank", "block"], "left").withColumn(
        "times", F.coalesce("times", F.lit(0))
    )
    row = ["doc_id", "source", "text_hash", "size", "source_size", "target"]
    holds_first = F.col("block") == F.floor(F.col("first") / F.col("width"))
    some = (
        taken.where("size > 0")
        .groupBy(*row, "cum_size")
        .agg(
            F.sum(F.col("words") * F.col("times")).alias("taken"),
            F.max(F.when(holds_first, F.col("times")).otherwise(0)).alias("copies"),
        )
        .drop("cum_size")
    )
    zero = F.lit(0).cast("long")
    none = laid.where("size = 0").select(*row, zero.alias("taken"), zero.alias("copies"))
    return some.unionByName(none)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that a mix of all sources to their target sizes takes."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )
