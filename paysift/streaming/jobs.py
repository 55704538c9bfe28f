"""Streaming jobs: enrichment, feed and CSV ingestion, alerts and running reports.

Each ``start_*`` function takes a streaming DataFrame and output locations,
starts the query (or queries) and returns them. ``trigger`` is passed to
``DataStreamWriter.trigger``: ``{"processingTime": "1 second"}`` for a
continuous loop, ``{"availableNow": True}`` to drain what has landed and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysift.functions import half_even_percent_label, is_number, valid_label
from paysift.operators import enrich, rules, thresholds
from paysift.schema import THRESHOLD_CANDIDATES, TRANSACTION_FIELDS
from paysift.session import listing_per_core, state_in_parts, state_on_disk
from paysift.sources import feed, landing
from paysift.streaming.sources import parquet_stream

DEFAULT_TRIGGER = {"processingTime": "1 second"}
# Staged files that one micro-batch of an append stage takes. It only splits rows that are ready, so it takes many at once.
STAGED_FILES = 1000
# Micro-batches of changes that are kept between two snapshots of a state.
SNAPSHOT_EVERY = 50

FEED_RECORD_COLUMNS = ("batch_id", "position", *TRANSACTION_FIELDS)


def _append(df: DataFrame, path: str, checkpoint: str, trigger: dict, name: str | None = None) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    if name:
        writer = writer.queryName(name)
    with listing_per_core(df.sparkSession):
        return writer.start()


# ---------------------------------------------------------------- stateless jobs


def start_enrich_stream(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Enrich each micro-batch (type upper-cased, balance flag) and append it to ``target``."""
    return _append(enrich.enrich_transactions(stream), target, checkpoint, trigger)


def start_zero_balance_alerts(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Append a rule 1 alert for every qualifying transaction as it arrives; late rows included."""
    return _append(rules.zero_balance_hits(stream), target, checkpoint, trigger)


def start_feed_ingest(
    stream: DataFrame,
    raw_target: str,
    quarantine_target: str,
    bad_payload_target: str,
    checkpoint_root: str,
    trigger: dict = DEFAULT_TRIGGER,
    staged_files_per_trigger: int = STAGED_FILES,
) -> list[StreamingQuery]:
    """Decode feed responses, append valid records, quarantine invalid ones, report bad bodies.

    A first query parses each payload once and appends records and
    undecodable bodies to a staging table under ``checkpoint_root`` through
    an exactly-once file sink. Three light queries read the staging table as
    a stream (only committed files) and split it: valid records (ten fields
    present, money not NaN) are enriched and go to ``raw_target``, invalid
    records with a reason to ``quarantine_target``, bad bodies to
    ``bad_payload_target``. All records decoded in one micro-batch share one local ingestion stamp. Nothing is
    deduplicated: a resent payload is appended again. With an
    ``availableNow`` trigger the decode is drained before the split starts.
    """
    spark = stream.sparkSession
    staging = f"{checkpoint_root}/decoded"
    decoded = feed.decode_responses(stream).withColumn("ingested_at", F.localtimestamp())
    first = _append(decoded, staging, f"{checkpoint_root}/decode", trigger)
    if trigger.get("availableNow"):
        drain(first)
    staged = parquet_stream(spark, staging, decoded.schema, max_files=staged_files_per_trigger)
    records = staged.filter(F.col("kind") == "record").select(*FEED_RECORD_COLUMNS, "ingested_at")
    checked = enrich.conform_transactions(records)
    valid = enrich.enrich_transactions(checked.filter(F.col("valid"))).select(
        *FEED_RECORD_COLUMNS, "balance_anomaly_flag", "ingested_at"
    )
    invalid = checked.filter(~F.col("valid")).select(*FEED_RECORD_COLUMNS, "reason", "ingested_at")
    bad = staged.filter(F.col("kind") == "bad").select("batch_id", "fetched_at", "reason", "payload_chars")
    return [
        first,
        _append(valid, raw_target, f"{checkpoint_root}/raw", trigger),
        _append(invalid, quarantine_target, f"{checkpoint_root}/quarantine", trigger),
        _append(bad, bad_payload_target, f"{checkpoint_root}/bad_payloads", trigger),
    ]


def start_csv_landing(
    lines: DataFrame,
    raw_target: str,
    quarantine_target: str,
    checkpoint_root: str,
    trigger: dict = DEFAULT_TRIGGER,
    staged_files_per_trigger: int = STAGED_FILES,
) -> list[StreamingQuery]:
    """Bind, validate and enrich landed CSV files; append loaded rows and quarantine the rest.

    ``lines`` comes from :func:`paysift.streaming.sources.csv_landing_stream`,
    which bounds the files per micro-batch. A first query checks every line
    once, stamping each micro-batch, and appends the result to a staging table
    under ``checkpoint_root``; two light queries read its committed files and
    write the loaded rows and the rejected lines. With an ``availableNow``
    trigger the check is drained before the split starts.
    """
    spark = lines.sparkSession
    staging = f"{checkpoint_root}/checked"
    checked = landing.check_landed_lines(lines, ingested_at=F.localtimestamp())
    first = _append(checked, staging, f"{checkpoint_root}/check", trigger)
    if trigger.get("availableNow"):
        drain(first)
    staged = parquet_stream(spark, staging, checked.schema, max_files=staged_files_per_trigger)
    loaded = staged.filter(F.col("reason").isNull()).select(*landing.LOADED_COLUMNS)
    rejected = staged.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return [
        first,
        _append(loaded, raw_target, f"{checkpoint_root}/loaded", trigger),
        _append(rejected, quarantine_target, f"{checkpoint_root}/rejected", trigger),
    ]


# ---------------------------------------------------------------- stateful jobs


def _folders(spark: SparkSession, path: str, name: str) -> dict[int, str]:
    """Folders ``<name>=<number>`` under ``path`` that hold a finished write, by number."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    store = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(root):
        return {}
    found = [f.getPath() for f in store.listStatus(root) if f.getPath().getName().startswith(f"{name}=")]
    done = [p for p in found if store.exists(hadoop.Path(p, "_SUCCESS"))]
    return {int(p.getName().split("=")[1]): p.toString() for p in done}


def _publish_changes(
    stateful: DataFrame, keys: list[str], changelog: str, checkpoint: str, trigger: dict, groups: int | None = None
) -> StreamingQuery:
    """Run a streaming aggregate in update mode, appending changed groups with the batch id.

    The state has one part per core, or one per group if there are only so many ``groups``.

    Changes are kept in spans of ``SNAPSHOT_EVERY`` micro-batches. When a span begins, the state before it is
    written as a snapshot, so a reader never needs more than one snapshot and the changes since.
    Older spans and snapshots are not read any more and may be removed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, span = batch.sparkSession, batch_id // SNAPSHOT_EVERY
        if span and batch_id % SNAPSHOT_EVERY == 0 and span not in _folders(spark, f"{changelog}/snapshots", "before"):
            _latest(spark, changelog, keys, span).write.mode("append").parquet(f"{changelog}/snapshots/before={span}")
        changes = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        changes.write.mode("append").parquet(f"{changelog}/changes/span={span}")

    writer = stateful.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    with state_in_parts(stateful.sparkSession, groups):
        return writer.trigger(**trigger).start()


def _latest(spark: SparkSession, changelog: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The last change of every key, up to the beginning of span ``before`` if given."""
    snapshots = {k: p for k, p in _folders(spark, f"{changelog}/snapshots", "before").items() if before is None or k < before}
    since = max(snapshots, default=0)
    spans = _folders(spark, f"{changelog}/changes", "span")
    parts = [p for k, p in sorted(spans.items()) if k >= since and (before is None or k < before)]
    log = spark.read.parquet(*[snapshots[since]] if snapshots else [], *parts)
    values = [c for c in log.columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return latest.select(*keys, "_v.*")


def current_state(spark: SparkSession, changelog: str, keys: list[str]) -> DataFrame:
    """The latest published values per key of a change log (replays rewrite equal values)."""
    return _latest(spark, changelog, keys).drop("_batch")


def start_velocity_state(
    stream: DataFrame, changelog: str, checkpoint: str, trigger: dict = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Keep per (sender, hour) counts, volumes and latest stamps as streaming state.

    No watermark: a row arriving days after its hour still counts in that
    hour, so state grows with the number of (sender, hour) groups. It is kept on disk.
    """
    with state_on_disk(stream.sparkSession):
        return _publish_changes(rules.sender_step_velocity(stream), ["nameOrig", "step"], changelog, checkpoint, trigger)


def velocity_alerts(spark: SparkSession, changelog: str, min_count: int = rules.VELOCITY_MIN_COUNT) -> DataFrame:
    """The current rule 2 groups from a velocity change log."""
    state = current_state(spark, changelog, ["nameOrig", "step"])
    return state.filter(F.col("tx_count") >= min_count).select(
        "nameOrig", "step", "tx_count", "total_volume", "last_tx_time"
    )


def start_threshold_counts(
    stream: DataFrame, changelog: str, checkpoint: str, trigger: dict = DEFAULT_TRIGGER,
    candidates=THRESHOLD_CANDIDATES,
) -> StreamingQuery:
    """Keep each candidate threshold's confusion counts as one running aggregate."""
    usable = is_number("amount") & valid_label("isFraud")
    fraud = usable & (F.col("isFraud") == 1)
    legit = usable & (F.col("isFraud") == 0)
    aggs = []
    for i, t in enumerate(candidates):
        above = F.col("amount") > F.lit(t)
        aggs += [
            F.count_if(fraud & above).alias(f"tp{i}"),
            F.count_if(legit & above).alias(f"fp{i}"),
            F.count_if(fraud & ~above).alias(f"fn{i}"),
        ]
    counts = stream.groupBy(F.lit(0).alias("_all")).agg(*aggs)
    return _publish_changes(counts, ["_all"], changelog, checkpoint, trigger, groups=1)


def threshold_report_from_counts(
    spark: SparkSession, changelog: str, candidates=THRESHOLD_CANDIDATES
) -> DataFrame:
    """The seven-row cost report from the latest running counts (zeros before any row)."""
    published = current_state(spark, changelog, ["_all"])
    names = [f"{p}{i}" for i in range(len(candidates)) for p in ("tp", "fp", "fn")]
    zeros = spark.range(1).select(F.lit(0).alias("_all"), *[F.lit(0).cast("bigint").alias(n) for n in names])
    # At most one published row; adding a row of zeros makes the report whole when there is none.
    state = published.select("_all", *names).unionByName(zeros).agg(
        *[F.sum(n).cast("bigint").alias(n) for n in names]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(t).cast("bigint").alias("threshold"),
                F.col(f"tp{i}").alias("tp"),
                F.col(f"fp{i}").alias("fp"),
                F.col(f"fn{i}").alias("fn"),
            )
            for i, t in enumerate(candidates)
        ]
    )
    counts = state.select(F.inline(rows))
    return counts.select(
        "position",
        "threshold",
        "tp",
        "fp",
        "fn",
        half_even_percent_label(F.col("fp"), F.col("fp") + F.col("tp")).alias("false_alarm_pct"),
        thresholds.cost(F.col("fp"), F.col("fn")).alias("total_cost"),
    )


def start_ingest_progress(
    stream: DataFrame, changelog: str, checkpoint: str, trigger: dict = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Keep a live row count per ingestion stamp."""
    counts = stream.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("batch_rows"))
    return _publish_changes(counts, ["ingested_at"], changelog, checkpoint, trigger)


def ingest_progress_now(spark: SparkSession, changelog: str) -> DataFrame:
    """Current rows per ingestion stamp from a progress change log."""
    return current_state(spark, changelog, ["ingested_at"])


def read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    """A streaming sink's committed rows, or no rows of ``schema`` before its first batch."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def drain(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for queries started with ``availableNow`` to finish, raising any failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise err

