"""Streaming sources: landing folders read a bounded number of files per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pyspark.sql import functions as F

from paysift.session import listing_per_core
from paysift.sources.landing import lines_of_files


def parquet_stream(spark: SparkSession, path: str, schema: StructType, max_files: int = 1) -> DataFrame:
    """Parquet files landing under ``path``, at most ``max_files`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(path)
    )


def csv_landing_stream(
    spark: SparkSession, path: str, max_files: int = 4, name_col: str | None = None
) -> DataFrame:
    """CSV files landing under ``path`` as data lines with their file's header.

    Each file is read whole, so its header travels with its lines within the
    same micro-batch; at most ``max_files`` files per micro-batch. Lines are
    named by the file's path, or by the partition column ``name_col`` when the
    landing folder is partitioned by the files' logical names.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option(
        "maxFilesPerTrigger", max_files
    )
    if name_col:
        # Declared, so the partition column exists even before any file lands.
        reader = reader.schema(f"value string, `{name_col}` string")
    with listing_per_core(spark):
        files = reader.load(path)
    name = F.col(name_col) if name_col else F.input_file_name()
    return lines_of_files(files.select(name.alias("file_name"), "value"))
