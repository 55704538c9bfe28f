"""Operations on the append-only raw transactions table.

* Deduplicating redelivered records, keeping each transaction's first delivery.
* Serving a page of rows by position in ingestion order, as the feed does.
* Auditing ingestion: rows per batch stamp and the running total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.prefix import running_totals
from paysift.schema import FEED_COLUMNS

def dedup_redelivered(raw: DataFrame, columns=FEED_COLUMNS) -> DataFrame:
    """One row per ``txn_id``: the delivery with the earliest ``ingested_at``, then ``batch_id``.

    Implemented as ``min`` over a struct led by the ordering columns, so the
    choice is an aggregate: a transaction delivered many times is combined
    map-side before the shuffle instead of being sorted as one large group.
    """
    rest = [c for c in columns if c not in ("txn_id", "ingested_at", "batch_id")]
    first = raw.groupBy("txn_id").agg(
        F.min(F.struct("ingested_at", "batch_id", *rest)).alias("_first")
    )
    return first.select("txn_id", "_first.*").select(*columns)


def ingest_progress(raw: DataFrame) -> DataFrame:
    """Rows per distinct ``ingested_at`` and the running total up to each stamp."""
    per_stamp = raw.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("batch_rows"))
    cum = running_totals(per_stamp, "ingested_at", ["batch_rows"])
    return cum.select(
        "ingested_at", "batch_rows", F.col("cum_batch_rows").cast("bigint").alias("rows_so_far")
    )


def feed_page(raw: DataFrame, offset: int, limit: int, columns=FEED_COLUMNS) -> DataFrame:
    """Rows at positions ``offset + 1`` to ``offset + limit`` in (ingested_at, batch_id, txn_id) order.

    Positions are 1-based over the whole table, repeated rows taking separate
    positions. Row counts per ingestion stamp tell which stamps the page touches, and a
    filter on them reaches the scan. Only their rows are placed exactly.
    """
    first, last = offset + 1, offset + limit
    stamps = ingest_progress(raw).select("ingested_at", "rows_so_far", (F.col("rows_so_far") - F.col("batch_rows")).alias("before"))
    touched = stamps.where((F.col("before") < F.lit(last)) & (F.col("rows_so_far") >= F.lit(first)))
    start, end, before = touched.agg(F.min("ingested_at"), F.max("ingested_at"), F.min("before")).first()
    near = raw.where(F.col("ingested_at").between(F.lit(start), F.lit(end)))
    before = before or 0
    page = _page(near, offset - before, limit, columns)
    return page.withColumn("position", F.col("position") + F.lit(before))


def _page(raw: DataFrame, offset: int, limit: int, columns) -> DataFrame:
    """One page of a table. Nothing sorts it: rows are counted per key (copies of a
    row share a key and are identical), a distributed running total places
    each key's block of positions, only the keys overlapping the page are
    fetched, one copy each, and each copy is expanded to its positions. A key
    with a huge number of copies is counted map-side and never sorted.
    """
    keys = ["ingested_at", "batch_id", "txn_id"]
    counts = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    cum = running_totals(counts, keys, ["_n"])
    first, last = offset + 1, offset + limit
    touching = cum.filter(
        (F.col("cum__n") - F.col("_n") < F.lit(last)) & (F.col("cum__n") >= F.lit(first))
    ).select(*keys, (F.col("cum__n") - F.col("_n")).alias("_before"), "_n")
    # At most ``limit`` keys overlap the page, so this side is bounded.
    picked = raw.join(F.broadcast(touching.select(*keys)), keys, "left_semi").dropDuplicates(keys)
    placed = picked.join(F.broadcast(touching), keys).withColumn(
        "position",
        F.explode(
            F.sequence(
                F.greatest(F.col("_before") + 1, F.lit(first)).cast("bigint"),
                F.least(F.col("_before") + F.col("_n"), F.lit(last)).cast("bigint"),
            )
        ),
    )
    return placed.select("position", *columns)


DEDUP_REDELIVERED_SQL = """
SELECT txn_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
       oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, event_ts, ingested_at, batch_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at, batch_id) AS rn
  FROM txn_feed
) WHERE rn = 1
"""

INGEST_PROGRESS_SQL = """
SELECT ingested_at, batch_rows,
       CAST(sum(batch_rows) OVER (ORDER BY ingested_at) AS BIGINT) AS rows_so_far
FROM (SELECT ingested_at, CAST(count(*) AS BIGINT) AS batch_rows FROM txn_feed GROUP BY ingested_at)
"""

FEED_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ingested_at, batch_id, txn_id) AS BIGINT) AS position,
         txn_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
         oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, event_ts, ingested_at, batch_id
  FROM txn_feed
) WHERE position BETWEEN 1001 AND 1015
"""

STREAM_PROGRESS_SQL = """
SELECT ingested_at, CAST(count(*) AS BIGINT) AS batch_rows FROM txn_feed GROUP BY ingested_at
"""
