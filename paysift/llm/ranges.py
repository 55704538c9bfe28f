"""Range helpers built from DataFrame operations: locating points in intervals, numbering rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.operators.joins import join_small
from paysift.session import materialize

ROWS_PER_RANGE = 200_000


def unit(hashed: Column) -> Column:
    """Map a 64-bit hash evenly onto [0, 1)."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def locate(points: DataFrame, at: str, intervals: DataFrame, cells: int, max_rows: int) -> DataFrame:
    """Join each point in [0, 1) with the interval ``[lo, hi)`` that holds it.

    Both sides are cut into ``cells`` equal cells, so the join is on equality
    of the cell and every cell compares only what lies in it. ``intervals``
    must not overlap; empty ones match nothing. ``max_rows`` is the known bound
    on their number, which decides whether they are broadcast.
    """
    cut = intervals.where("lo < hi").withColumn(
        "_cell",
        F.explode(
            F.sequence(
                F.floor(F.col("lo") * cells),
                F.least(F.floor(F.col("hi") * cells), F.lit(cells - 1)),
            )
        ),
    )
    celled = points.withColumn("_cell", F.least(F.floor(F.col(at) * cells), F.lit(cells - 1)))
    small = join_small(celled, cut, "_cell", small_rows=max_rows + cells)
    return small.where((F.col(at) >= F.col("lo")) & (F.col(at) < F.col("hi"))).drop(
        "_cell", "lo", "hi"
    )


def number_rows(
    df: DataFrame, group: str, order: list[str], name: str, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in the given order.

    Rows are range-partitioned on group and order, so a group of any size is
    spread over tasks. Only the first and last group of a range can continue
    in another one; their counts become offsets. ``group`` must not be null.
    """
    base = materialize(df)
    ranges = max(1, math.ceil(base.count() / rows_per_range))
    ranged = materialize(
        base.repartitionByRange(ranges, group, *order).withColumn("_range", F.spark_partition_id())
    )
    counts = ranged.groupBy("_range", group).agg(F.count(F.lit(1)).alias("_n"))
    edge = F.struct(group, "_n")
    edges = (
        counts.groupBy("_range")
        .agg(F.array_distinct(F.array(F.min(edge), F.max(edge))).alias("_edges"))
        .select("_range", F.inline("_edges"))
    )
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = edges.select("_range", group, F.sum("_n").over(before).alias("_before"))
    upto = Window.partitionBy("_range", group).orderBy(*order)
    return (
        ranged.withColumn("_at", F.row_number().over(upto) - 1)
        .join(F.broadcast(offsets.where("_before > 0")), ["_range", group], "left")
        .withColumn(name, F.col("_at") + F.coalesce("_before", F.lit(0)))
        .drop("_range", "_at", "_before")
    )
