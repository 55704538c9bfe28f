"""Column expressions used throughout the package; all run inside the JVM."""

from paysift.functions.columns import (
    balance_anomaly_flag,
    half_even_percent_label,
    is_number,
    normalize_type,
    number_or_null,
    round_half_away,
    round_half_even,
    valid_label,
)

__all__ = [
    "balance_anomaly_flag",
    "half_even_percent_label",
    "is_number",
    "normalize_type",
    "number_or_null",
    "round_half_away",
    "round_half_even",
    "valid_label",
]
