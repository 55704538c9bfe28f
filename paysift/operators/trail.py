"""Following stolen money from account to account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions import normalize_type
from paysift.operators.ledger import dedup_redelivered
from paysift.session import materialize

TRAIL_COLUMNS = ("txn_id", "hop", "type", "nameOrig", "nameDest", "event_ts", "amount")


def stolen_money_trail(raw: DataFrame, hours: int = 24) -> DataFrame:
    """Fraudulent transfers and all transfers and cash-outs that may have carried their money on.

    A transaction follows a transfer if it leaves the receiving account later, by at most ``hours``. ``hop`` is the length of the
    shortest chain from a fraudulent transfer, which has hop 0 itself. Redeliveries and rows without an event time
    are left out. Returns :data:`TRAIL_COLUMNS`.

    Each pass extends the trail by one hop. It does not pair arrivals with departures: a window over an account's
    events tells whether any money arrived in time. Time is cut into slots of ``hours``, and arrivals also
    go to the next slot, so a busy account is spread over many tasks.
    """
    span = hours * 3_600_000_000
    rows = materialize(
        dedup_redelivered(raw)
        .withColumn("type", normalize_type("type"))
        .where(F.col("type").isin("TRANSFER", "CASH_OUT") & F.col("event_ts").isNotNull())
        .withColumn("at", F.unix_micros(F.col("event_ts").cast("timestamp")))
    )
    theft = (F.col("type") == "TRANSFER") & (F.col("isFraud") == 1)
    rows, reached = rows.where(~F.coalesce(theft, F.lit(False))), rows.where(theft).withColumn("hop", F.lit(0).cast("bigint"))
    columns = [*TRAIL_COLUMNS, "at"]
    reached = latest = materialize(reached.select(*columns))
    slot = F.floor(F.col("at") / F.lit(span)).cast("bigint")
    in_time = Window.partitionBy("nameOrig", "slot").orderBy("at").rangeBetween(-span, -1)
    hop = 0
    while not latest.isEmpty():
        hop += 1
        arrivals = latest.where("type = 'TRANSFER'").select(F.col("nameDest").alias("nameOrig"), "at").distinct()
        left = rows.join(arrivals.select("nameOrig").distinct(), "nameOrig", "left_semi").join(
            reached.select("txn_id"), "txn_id", "left_anti"
        )
        events = left.withColumn("slot", slot).unionByName(
            arrivals.withColumn("slot", F.explode(F.array(slot, slot + 1))).withColumn("arrived", F.lit(True)), allowMissingColumns=True
        )
        followers = events.withColumn("funded", F.max("arrived").over(in_time)).where("arrived is null and funded")
        latest = materialize(followers.withColumn("hop", F.lit(hop).cast("bigint")).select(*columns))
        reached = reached.union(latest)
    return reached.drop("at")
