"""Shards of nearly equal bytes by sampled splitters.

Documents are ordered by a hash of their text, so equal texts are neighbours.
A sample weighted by size gives quantile boundaries that cut this order into
many ranges of similar size. The ranges are then measured exactly; one that is
overfull, because a text has very many copies, is subdivided by a second
hash. Whole ranges go to shards in order, so copies share a shard unless they
are too large for that.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.llm.ranges import locate, number_rows, unit
from paysift.operators.joins import join_small
from paysift.session import materialize
from paysift.sources.tables import read_table

RANGES = 8192
SAMPLES_PER_RANGE = 16


def sampled_splitters(sized: DataFrame, total: int, ranges: int, samples: int) -> DataFrame:
    """Cut [0, 1) into at most ``ranges`` intervals ``range, lo, hi`` holding similar sizes.

    A row is drawn with a probability proportional to its size, at most 1, and
    stands for its size over that probability. About ``samples`` rows are drawn
    however large the table is.
    """
    chance = F.least(F.lit(1.0), F.col("size") * (samples / max(total, 1)))
    drawn = (
        sized.withColumn("chance", chance)
        .where(unit(F.xxhash64("spot", "member", F.lit("draw"))) < F.col("chance"))
        .groupBy("spot")
        .agg(F.sum(F.col("size") / F.col("chance")).alias("weight"))
    )
    upto = Window.orderBy("spot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = (F.sum("weight").over(upto) - F.col("weight") / 2) / F.sum("weight").over(everything)
    cuts = (
        drawn.withColumn("range", F.least(F.floor(share * ranges), F.lit(ranges - 1)))
        .groupBy("range")
        .agg(F.min("spot").alias("lo"))
    )
    along = Window.orderBy("range")
    return cuts.select(
        "range",
        F.when(F.row_number().over(along) == 1, 0.0).otherwise(F.col("lo")).alias("lo"),
        F.coalesce(F.lead("lo").over(along), F.lit(1.0)).alias("hi"),
    )


def shard_by_bytes(
    docs: DataFrame, shards: int = 8, ranges: int = RANGES, samples_per_range: int = SAMPLES_PER_RANGE
) -> DataFrame:
    """Assign every row of ``doc_id, text`` to one of ``shards`` shards of nearly equal bytes.

    Returns ``doc_id, size`` (UTF-8 bytes plus 1; null: 1), ``text_crc32``,
    ``shard`` and ``slot``, the row's place in its shard, gapless from 0. Rows
    that agree in id and text are interchangeable. A null text counts as empty;
    an empty table gives no rows. Assignment uses hashes only and is repeatable.
    """
    text = F.coalesce("text", F.lit(""))
    sized = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            unit(F.xxhash64(text)).alias("spot"),
            unit(F.xxhash64("doc_id", text, F.lit("member"))).alias("member"),
        )
    )
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    splitters = sampled_splitters(sized, total, ranges, ranges * samples_per_range)
    ranged = materialize(locate(sized, "spot", materialize(splitters), ranges, ranges))

    fair = total / ranges
    parts = ranged.groupBy("range").agg(F.ceil(F.sum("size") / F.lit(2 * fair or 1)).alias("parts"))
    # At most `ranges` rows, and sizes sum to the total, so at most 1.5 * `ranges` parts.
    split = join_small(ranged, parts, "range", small_rows=ranges).withColumn(
        "part", F.floor(F.col("member") * F.col("parts"))
    )
    along = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.sum("bytes").over(along) - F.col("bytes") / 2
    places = (
        split.groupBy("range", "part")
        .agg(F.sum("size").alias("bytes"))
        .withColumn("shard", F.floor(middle * shards / max(total, 1)).cast("int"))
        .select("range", "part", "shard")
    )
    placed = join_small(split, places, ["range", "part"], small_rows=math.ceil(1.5 * ranges)).select(
        "doc_id", "size", "text_crc32", "shard", "spot", "member"
    )
    return number_rows(placed, "shard", ["spot", "member", "doc_id"], "slot").drop("spot", "member")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, with their place in the shard."""
    return shard_by_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
