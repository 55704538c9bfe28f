"""Session helpers: the shared checkpoint folder, scratch paths and materialization.

Jobs that must cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``. A folder of our own is created only
when the setting is absent and Spark runs in local mode, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# A cluster that starts small may grow later, but a state keeps its number of parts.
LEAST_STATE_PARTS = 8


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one only where unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="paysift-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for what is started within."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started within keep their state in RocksDB, so it may outgrow the executors' memory.

    A query that resumes from a checkpoint keeps the kind of state store it began with.
    """
    store = "spark.sql.streaming.stateStore"
    settings = {
        f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{store}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{store}.rocksdb.boundedMemoryUsage": "true",
    }
    with _settings(spark, settings):
        yield


@contextmanager
def state_in_parts(spark: SparkSession, most: int | None = None) -> Iterator[None]:
    """Streaming queries started within keep their state in one part per core, or in at most ``most`` parts.

    Every micro-batch loads and commits each part, however little it holds, so more parts than cores only cost time.
    There are never more than the session's shuffle partitions. A query that resumes from a checkpoint keeps
    the number of parts it began with.
    """
    name = "spark.sql.shuffle.partitions"
    parts = max(LEAST_STATE_PARTS, spark.sparkContext.defaultParallelism) if most is None else most
    with _settings(spark, {name: str(min(parts, int(spark.conf.get(name))))}):
        yield


@contextmanager
def listing_per_core(spark: SparkSession) -> Iterator[None]:
    """File streams loaded or started within list many folders in one task per core, not in one task per folder."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with _settings(spark, {name: str(spark.sparkContext.defaultParallelism)}):
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table under the checkpoint folder and read it back.

    Used where a result feeds several later actions (statistics, sample pools,
    scored rows): the plan runs once, lineage is cut so lost executors re-read
    the written files instead of recomputing from the source, and later reads
    still get column pruning and filter pushdown. (``Dataset.checkpoint``
    would compute the plan twice unless it were cached first.)
    """
    path = scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the input has fewer partitions than that.

    For CPU-heavy row work (decoding, parsing, model scoring) on inputs stored
    as a few large files. Call it on a scan with narrow steps only: counting
    the partitions of a plan with a join or aggregate would run it. Inputs that already have enough partitions are
    returned unchanged, so large tables pay no extra shuffle; so are streams,
    whose micro-batches are sized by the source.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) keep the input as it is.
        return df
    return df.repartition(cores) if parts < cores else df
