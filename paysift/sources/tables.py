"""Reading stored tables.

Tables are Parquet folders or files named ``<name>.parquet`` under a data
folder. Reading through ``spark.read.parquet`` keeps predicate pushdown and
column pruning: each job selects only the columns it needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw transactions table as appended by ingestion."""
    return read_table(spark, data_dir, "txn_feed")


def read_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last scored snapshot the dashboard reads."""
    return read_table(spark, data_dir, "risk_scores")


def read_feed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw responses of the transaction feed, one row per fetch."""
    return read_table(spark, data_dir, "feed_batches")


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV files as (file_name, line_no, line) rows."""
    return read_table(spark, data_dir, "source_lines")


def read_any(spark: SparkSession, name_or_path: str) -> DataFrame:
    """A catalog table by name, or a Parquet folder by path (anything containing '/')."""
    if "/" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def append_rows(df: DataFrame, name_or_path: str) -> None:
    """Append rows to a catalog table or Parquet folder, creating it if absent; no deduplication."""
    writer = df.write.mode("append")
    if "/" in name_or_path:
        writer.parquet(name_or_path)
    else:
        writer.saveAsTable(name_or_path)


def _replace_table(df: DataFrame, name: str, new: str, kept: str) -> None:
    spark = df.sparkSession
    df.write.saveAsTable(new)
    had_rows = spark.catalog.tableExists(name)
    if had_rows:
        spark.sql(f"ALTER TABLE {name} RENAME TO {kept}")
    try:
        spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    except Exception:
        if had_rows:
            spark.sql(f"ALTER TABLE {kept} RENAME TO {name}")
        raise


def replace_rows(df: DataFrame, name_or_path: str) -> None:
    """Replace a catalog table's or Parquet folder's rows and schema with ``df``.

    A folder is written in full under a new name beside the old one, and the two then
    change names, so a failed write leaves the old rows in place and ``df`` may read them.
    The old folder stays as ``<path>-replaced-<id>`` until its owner removes it. Catalog tables are
    replaced in the same way, and the old one stays as ``<name>_replaced_<id>``.
    """
    run = uuid.uuid4().hex
    if "/" not in name_or_path:
        _replace_table(df, name_or_path, f"{name_or_path}_new_{run}", f"{name_or_path}_replaced_{run}")
        return
    target = name_or_path.rstrip("/")
    df.write.parquet(f"{target}-new-{run}")
    spark = df.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    new, old, kept = (hadoop.Path(p) for p in (f"{target}-new-{run}", target, f"{target}-replaced-{run}"))
    store = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    had_rows = store.exists(old)
    if had_rows and not store.rename(old, kept):
        raise OSError(f"cannot set {target} aside; the new rows are in {new}")
    if not store.rename(new, old):
        if had_rows:
            store.rename(kept, old)
        raise OSError(f"cannot put the new rows in place; they are in {new}")
