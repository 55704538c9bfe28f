"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side with at most this many rows is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    small_rows: int | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is proven small.

    ``small`` should be materialized (checkpointed or cached) by the caller when
    it is expensive, because counting it is an action. Above ``max_rows`` the
    join is left to the planner (shuffle join, with adaptive skew handling).
    """
    n = small.count() if small_rows is None else small_rows
    other = F.broadcast(small) if n <= max_rows else small
    return big.join(other, on, how)
