"""Column expressions shared by the operators (all JVM-side built-ins)."""

from quayside.functions.columns import (
    as_of_literal,
    count_distinct_with_null,
    database_text,
    exact_mean,
    hours_between,
    mean_as_double,
    pct_change_or_null,
    pct_change_or_zero,
    round_half_up,
    strict_utc_timestamp,
    strip_unicode,
    trailing_window,
)

__all__ = [
    "as_of_literal",
    "count_distinct_with_null",
    "database_text",
    "exact_mean",
    "hours_between",
    "mean_as_double",
    "pct_change_or_null",
    "pct_change_or_zero",
    "round_half_up",
    "strict_utc_timestamp",
    "strip_unicode",
    "trailing_window",
]
