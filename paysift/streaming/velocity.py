"""The trailing-hour transfer rule on a stream, with late arrivals.

Time is cut into slots as long as the window. Every transfer goes to its account's own slot and, as context, to
the next one, so a slot holds all that its own transfers can see, and a busy account is spread over many
groups. The state of a slot is the instants of its transfers.

A late transfer can only raise counts. So a slot that changes appends its counts to a log, and the highest one for an
instant is its present count, in whatever order and however often the log's rows are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysift.functions import normalize_type
from paysift.schema import VELOCITY_MIN_COUNT
from paysift.session import state_in_parts, state_on_disk
from paysift.streaming.jobs import read_appended

TRANSFER_COLUMNS = ("txn_id", "batch_id", "nameOrig", "event_ts", "amount")
TRANSFERS = "txn_id bigint, batch_id bigint, nameOrig string, event_ts timestamp, amount double"
COUNTS = "nameOrig string, instant bigint, tx_count bigint"
HOUR = 3600


def considered_transfers(raw: DataFrame) -> DataFrame:
    """Transfers with an event time, in the columns that the rule reports."""
    return raw.where((normalize_type("type") == "TRANSFER") & F.col("event_ts").isNotNull()).select(*TRANSFER_COLUMNS)


def start_rolling_velocity(
    stream: DataFrame, transfers: str, counts: str, checkpoint: str, trigger: dict,
    span_seconds: int = HOUR, min_count: int = VELOCITY_MIN_COUNT,
) -> list[StreamingQuery]:
    """Append considered transfers to ``transfers`` and raised counts to the log ``counts``.

    The transfers go to an exactly-once file sink. Counts that a replayed micro-batch reports again change nothing,
    as the highest one holds. Each query has its own folder under ``checkpoint``. No transfer is dropped,
    however late, so the state keeps the instant of every transfer.
    """
    span = span_seconds * 1_000_000
    rows = considered_transfers(stream)
    instant = F.unix_micros(F.col("event_ts").cast("timestamp"))
    own = F.floor(instant / F.lit(span)).cast("bigint")
    slots = (
        rows.select("nameOrig", instant.alias("instant"), F.explode(F.array(own, own + 1)).alias("slot"))
        .groupBy("nameOrig", "slot")
        .agg(F.collect_list("instant").alias("instants"))
    )

    def report(changed: DataFrame, _: int) -> None:
        held = changed.select("nameOrig", "slot", F.explode("instants").alias("instant"))
        held = held.groupBy("nameOrig", "slot", "instant").agg(F.count(F.lit(1)).alias("held"))
        trailing = Window.partitionBy("nameOrig", "slot").orderBy("instant").rangeBetween(-span, 0)
        counted = held.withColumn("tx_count", F.sum("held").over(trailing))
        own_slot = F.floor(F.col("instant") / F.lit(span)) == F.col("slot")
        revised = counted.where(own_slot & (F.col("tx_count") >= min_count))
        revised.select("nameOrig", "instant", "tx_count").write.mode("append").parquet(counts)

    kept = rows.writeStream.format("parquet").outputMode("append").option("path", transfers)
    revised = slots.writeStream.outputMode("update").foreachBatch(report)
    with state_on_disk(stream.sparkSession), state_in_parts(stream.sparkSession):
        return [
            writer.option("checkpointLocation", f"{checkpoint}/{name}").trigger(**trigger).start()
            for writer, name in ((kept, "transfers"), (revised, "slots"))
        ]


def rolling_velocity_now(spark: SparkSession, transfers: str, counts: str) -> DataFrame:
    """Transfers whose trailing window holds enough transfers by now, each with its present count."""
    present = read_appended(spark, counts, COUNTS).groupBy("nameOrig", "instant").agg(F.max("tx_count").alias("tx_count"))
    rows = read_appended(spark, transfers, TRANSFERS).withColumn("instant", F.unix_micros(F.col("event_ts").cast("timestamp")))
    return rows.join(present, ["nameOrig", "instant"]).select(*TRANSFER_COLUMNS, "tx_count")
