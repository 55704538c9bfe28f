"""Enrichment and validation of transaction rows.

Enrichment is what ingestion does to every batch before appending it: stamp
the batch time, flag sender balances that do not reconcile, and upper-case the
type. Validation checks the ten required fields and splits off rows that fail,
with a reason, so no row is silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions import balance_anomaly_flag, is_number, normalize_type
from paysift.schema import MONEY_FIELDS, TRANSACTION_FIELDS


def enrich_transactions(
    df: DataFrame, ingested_at: Column | None = None, tolerance: float = 0.0
) -> DataFrame:
    """Upper-case ``type``, add ``balance_anomaly_flag`` and optionally stamp ``ingested_at``.

    ``ingested_at`` is replaced only when a column is given; pass
    ``F.localtimestamp()`` to stamp the local time of the batch (one value per
    query or streaming micro-batch). All other columns are kept unchanged.
    """
    out = df.withColumns(
        {
            "type": normalize_type("type"),
            "balance_anomaly_flag": balance_anomaly_flag(tolerance=tolerance),
        }
    )
    if ingested_at is not None:
        out = out.withColumn("ingested_at", ingested_at)
    return out


def invalid_reason(fields=TRANSACTION_FIELDS) -> Column:
    """NULL for a valid row, else the name of the first missing or invalid field."""
    expr = None
    for name in reversed(fields):
        c = F.col(name)
        if name in MONEY_FIELDS:
            bad = F.when(c.isNull(), F.lit(f"missing {name}")).when(
                F.isnan(c), F.lit(f"{name} is NaN")
            )
        else:
            bad = F.when(c.isNull(), F.lit(f"missing {name}"))
        expr = bad if expr is None else F.coalesce(bad, expr)
    return expr


def conform_transactions(df: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reason``: valid when all ten fields are present and money is not NaN.

    Negative amounts, unusual labels and unknown types are not errors here;
    those belong to the analyses that read the rows.
    """
    reason = invalid_reason()
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (valid rows, quarantined rows with ``reason``)."""
    checked = conform_transactions(df)
    return (
        checked.filter(F.col("valid")).drop("valid", "reason"),
        checked.filter(~F.col("valid")).drop("valid"),
    )


def scoring_rows(df: DataFrame) -> DataFrame:
    """Rows the model can score: amount and both sender balances are numbers."""
    return df.filter(is_number("amount") & is_number("oldbalanceOrg") & is_number("newbalanceOrig"))
