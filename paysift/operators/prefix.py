"""Distributed running totals over an ordered key.

A window with no partition key moves every row into one task. Here the rows
are range-partitioned on the ordering key (Spark samples the key to place the
boundaries), each range is summed on its own, the range totals become
offsets, and a window per range adds its offset. Every task holds about
``rows_per_range`` rows at most, and all cores take part unless the table is tiny.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.operators.joins import join_small
from paysift.session import materialize

ROWS_PER_RANGE = 2_000_000
SMALLEST_RANGE = 20_000  # below this, more tasks cost more than they save


def running_totals(
    df: DataFrame,
    order_cols: str | list[str],
    value_cols: list[str],
    rows_per_range: int = ROWS_PER_RANGE,
    prefix: str = "cum_",
    materialized: bool = False,
) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows ordered at or before this one.

    ``order_cols`` (one column or several, compared left to right) must be
    distinct across rows; aggregate first. Pass ``materialized=True`` when
    ``df`` is already written out or cached.
    """
    keys = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    base = df if materialized else materialize(df)
    n = base.count()
    cores = base.sparkSession.sparkContext.defaultParallelism
    ranges = max(1, math.ceil(n / rows_per_range), min(cores, n // SMALLEST_RANGE))
    if ranges == 1:
        ranged = base.withColumn("_range", F.lit(0))
    else:
        # Range partitions are numbered in key order; fix the numbering by
        # writing it out, so every later read sees the same ranges.
        ranged = materialize(
            base.repartitionByRange(ranges, *keys).withColumn("_range", F.spark_partition_id())
        )
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in value_cols],
    )
    joined = join_small(ranged, offsets, "_range", small_rows=ranges)
    upto = Window.partitionBy("_range").orderBy(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = joined.withColumns(
        {f"{prefix}{c}": F.sum(c).over(upto) + F.col(f"_o_{c}") for c in value_cols}
    )
    return out.drop("_range", *[f"_o_{c}" for c in value_cols])
