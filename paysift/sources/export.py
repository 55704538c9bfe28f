"""CSV exports for BI tools, and reading them back with the table's own types.

The options make the export lossless: doubles are written in their shortest
round-trip form, timestamps to the microsecond, quotes are doubled (RFC 4180),
leading and trailing spaces are kept, NULL is an empty field and empty text is
a quoted empty field. Reading uses the same options, ``multiLine`` for text
with line breaks, and a NULL marker that never occurs, so that only an empty
unquoted field reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}
_READ_ONLY = {
    "multiLine": "true",
    "mode": "FAILFAST",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    # Unquoted empty fields are NULL before this marker is consulted; quoted
    # empty text stays empty because it never equals the marker.
    "nullValue": "\u0000",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write ``df`` as a CSV folder with one header line per part file and no index column.

    ``single_file`` funnels everything through one task; use it only for
    small tables a tool insists on reading as one file.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**_COMMON).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with an explicit schema."""
    return spark.read.schema(schema).options(**_COMMON, **_READ_ONLY).csv(path)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the folder read back with ``df``'s schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


# A lossless export reads back as exactly the exported table.
EXPORT_DASHBOARD_SQL = "SELECT * FROM txn_feed"
EXPORT_SCORES_SQL = "SELECT * FROM risk_scores"
