"""Small column builders used across the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

UTC = dt.timezone.utc

# Delivered event times must look exactly like 2024-10-11T20:49:48Z.
STRICT_ISO_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def parse_as_of(value: str | dt.datetime) -> dt.datetime:
    """Turn '2024-10-31T00:00:00Z' (or a datetime) into an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    text = value.strip().replace("Z", "+00:00").replace(" ", "T")
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def as_of_literal(value: str | dt.datetime) -> Column:
    """The run time as a timestamp literal; Catalyst folds every bound built from it."""
    return F.lit(parse_as_of(value)).cast(T.TimestampType())


def trailing_window(ts: Column, as_of: str | dt.datetime, days: int) -> Column:
    """as_of - days <= ts <= as_of, both ends included."""
    end = parse_as_of(as_of)
    start = end - dt.timedelta(days=days)
    return ts.between(F.lit(start).cast(T.TimestampType()), F.lit(end).cast(T.TimestampType()))


def in_period(df, ts: str, start: dt.datetime | None, end: dt.datetime | None, end_inclusive: bool = True):
    """Rows with ``start <= ts <= end`` (either bound optional).

    On a month-partitioned table (a ``month`` column of 'yyyy-MM' values) the
    same bounds also select the month folders, so whole months are skipped
    without opening their files.
    """
    col = F.col(ts)
    if start is not None:
        df = df.filter(col >= F.lit(start).cast(T.TimestampType()))
    if end is not None:
        bound = F.lit(end).cast(T.TimestampType())
        df = df.filter(col <= bound if end_inclusive else col < bound)
    if "month" in df.columns:
        if start is not None:
            df = df.filter(F.col("month") >= F.lit(start.astimezone(UTC).strftime("%Y-%m")))
        if end is not None:
            df = df.filter(F.col("month") <= F.lit(end.astimezone(UTC).strftime("%Y-%m")))
    return df


def strict_utc_timestamp(text: Column) -> Column:
    """Parse only yyyy-MM-ddTHH:mm:ssZ as a UTC instant; anything else is NULL."""
    return F.when(
        text.rlike(STRICT_ISO_SECONDS),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


def hours_between(end: Column, start: Column) -> Column:
    """(end - start) in hours, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)


def round_half_up(value: Column, scale: int = 2, precision: int = 18) -> Column:
    """Round half away from zero and store as decimal(precision, scale)."""
    return F.round(value, scale).cast(T.DecimalType(precision, scale))


def exact_mean(value: Column, scale: int = 2, precision: int = 18) -> Column:
    """Mean of a decimal column from its exact sum and count, rounded once."""
    return round_half_up(F.try_divide(F.sum(value), F.count(value)), scale, precision)


def mean_as_double(value: Column) -> Column:
    """Mean of the non-NULL values as a double, computed from the exact sum."""
    return F.try_divide(F.sum(value), F.count(value)).cast(T.DoubleType())


def count_distinct_with_null(value: Column) -> Column:
    """Distinct values where NULL counts as one more value when present."""
    return F.count_distinct(value) + F.max(F.when(value.isNull(), F.lit(1)).otherwise(F.lit(0)))


def pct_change_or_null(current: Column, previous: Column) -> Column:
    """(current - previous) / previous x 100 as a double; NULL when previous is 0.

    The difference is exact (decimal); only the final division is floating point.
    """
    diff = ((current - previous) * F.lit(100)).cast(T.DoubleType())
    return F.try_divide(diff, previous.cast(T.DoubleType()))


def pct_change_or_zero(current: Column, previous: Column, scale: int = 2) -> Column:
    """(current - previous) / previous x 100, rounded half up; 0 unless previous > 0.

    Inputs are 2-place decimals (sums); they are narrowed to decimal(20,2) so the
    quotient keeps 15 fractional digits before the single rounding step.
    """
    cur = current.cast(T.DecimalType(20, 2))
    prev = previous.cast(T.DecimalType(20, 2))
    change = F.try_divide((cur - prev) * F.lit(100), prev)
    return F.when(previous > 0, round_half_up(change, scale)).otherwise(
        F.lit(0).cast(T.DecimalType(18, scale))
    )


def strip_unicode(text: Column) -> Column:
    """Trim Unicode white space (tabs, no-break spaces ...) from both ends."""
    return F.regexp_replace(text, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")


# The reporting database compares text ignoring case and trailing spaces but not accents.
DATABASE_COLLATION = "UNICODE_CI_RTRIM"


def database_text(text: Column) -> Column:
    """Text compared the way the reporting database compares it (case and trailing spaces ignored)."""
    return F.collate(text, DATABASE_COLLATION)
