"""Scalar column expressions.

Everything here is built from ``pyspark.sql.functions`` so that it stays inside
whole-stage code generation. Spark compares NaN as equal to NaN and greater
than every number, so every numeric test excludes NaN explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_type(c: Column | str = "type") -> Column:
    """Upper-case a transaction type with full Unicode case mapping; no trimming.

    ``' transfer'`` becomes ``' TRANSFER'``, so a padded type stays distinct.
    """
    return F.upper(_col(c))


def is_number(c: Column | str) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def number_or_null(c: Column | str) -> Column:
    """The value when it is a number, else NULL (NaN becomes NULL)."""
    c = _col(c)
    return F.when(is_number(c), c)


def valid_label(c: Column | str = "isFraud") -> Column:
    """True when the fraud label is exactly 0 or 1."""
    c = _col(c)
    return c.isNotNull() & c.isin(0, 1)


def balance_anomaly_flag(
    old: Column | str = "oldbalanceOrg",
    amount: Column | str = "amount",
    new: Column | str = "newbalanceOrig",
    tolerance: float = 0.0,
) -> Column:
    """1 when the sender's old balance minus the amount is not the new balance.

    With ``tolerance=0`` the comparison is exact double arithmetic, so rounding
    noise and correct deposits are flagged too. A missing or NaN input flags.
    """
    old, amount, new = _col(old), _col(amount), _col(new)
    usable = is_number(old) & is_number(amount) & is_number(new)
    if tolerance == 0:
        matches = (old - amount) == new
    else:
        matches = F.abs((old - amount) - new) <= F.lit(float(tolerance))
    return F.when(usable & matches, F.lit(0)).otherwise(F.lit(1)).cast("bigint")


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves to even on the binary value."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_half_away(c: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals with halves away from zero, as a decimal(38, places)."""
    return F.round(_col(c), places).cast(f"decimal(38,{places})")


def half_even_percent_label(numerator: Column | str, denominator: Column | str) -> Column:
    """Format ``numerator / denominator`` as a percentage like ``'3.12%'``.

    The ratio is rounded to two decimals of a percent exactly, in integer
    arithmetic, with exact halves going to the even digit (1 of 32 is
    ``'3.12%'``). A zero denominator gives ``'0.00%'``.
    """
    num = _col(numerator).cast("bigint")
    den = _col(denominator).cast("bigint")
    scaled = num * F.lit(10000)
    # Integer quotient: start from the double estimate, then correct by one
    # either way so the remainder lands in [0, den).
    q0 = F.floor(scaled / den).cast("bigint")
    r0 = scaled - q0 * den
    q = F.when(r0 < 0, q0 - 1).when(r0 >= den, q0 + 1).otherwise(q0)
    r = scaled - q * den
    twice = r * F.lit(2)
    hundredths = (
        F.when(twice > den, q + 1)
        .when(twice < den, q)
        .otherwise(q + F.pmod(q, F.lit(2)))
    )
    text = F.format_string(
        "%d.%02d%%", F.floor(hundredths / 100).cast("bigint"), F.pmod(hundredths, F.lit(100))
    )
    return F.when(den > 0, text).otherwise(F.lit("0.00%"))
