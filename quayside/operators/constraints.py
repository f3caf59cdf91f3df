"""Table constraints checked before a load: required columns, text lengths, decimal ranges, unique keys.

``constraint_reasons`` adds a ``reasons`` array to every row (empty when the
row passes); callers keep the passing rows and quarantine the rest with their
reasons.  Key uniqueness is checked with a grouped count (map-side combined),
so a key repeated many times never gathers its rows in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class TableSpec:
    required: list[str] = field(default_factory=list)
    max_lengths: dict[str, int] = field(default_factory=dict)
    decimals: dict[str, tuple[int, int]] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)


def _decimal_overflow(column: str, precision: int, scale: int) -> Column:
    value = F.col(column)
    return value.isNotNull() & value.try_cast(T.DecimalType(precision, scale)).isNull()


def constraint_reasons(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``reasons``: null:<col>, too_long:<col>, decimal_overflow:<col>, duplicate_key."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in spec.required]
    checks += [F.when(F.length(c) > n, F.lit(f"too_long:{c}")) for c, n in spec.max_lengths.items()]
    checks += [F.when(_decimal_overflow(c, p, s), F.lit(f"decimal_overflow:{c}")) for c, (p, s) in spec.decimals.items()]
    flagged = rows.withColumn("reasons", F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>"))
    if not spec.key:
        return flagged
    repeated = (
        rows.groupBy(*spec.key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(*spec.key, F.lit("duplicate_key").alias("_dup"))
    )
    joined = flagged.join(repeated, spec.key, "left")
    reasons = F.when(F.col("_dup").isNull(), F.col("reasons")).otherwise(
        F.concat(F.col("reasons"), F.array(F.col("_dup")))
    )
    return joined.withColumn("reasons", reasons).drop("_dup")


# The export fact's columns as the database declares them.
EXPORT_FACT_SPEC = TableSpec(
    required=["Week", "Category", "Market", "Processing_Date", "Current_Week_Volume", "Current_Week_Price",
              "Previous_Year_Volume", "Previous_Year_Price", "YTD_Current_Volume", "YTD_Current_Price",
              "YTD_Previous_Volume", "YTD_Previous_Price"],
    max_lengths={"Category": 100, "Market": 100},
)
