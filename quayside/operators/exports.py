"""Weekly export statistics: sheet parsing, summaries, dashboard measures and alerts.

A decoded sheet is a set of ``(path, row_idx, cells)`` rows.  The file name
gives the week and the product category; the data section starts at the first
row whose market cell holds ``TOTALT``.  The start row of each sheet is found
with a grouped ``min`` (one small row per sheet) joined back to the rows, so no
sheet has to be gathered and ordered in one task.

Summaries are grouped aggregations; shares divide a group total by the grand
total, which is a one-row aggregate broadcast to every task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.columns import (
    as_of_literal,
    mean_as_double,
    pct_change_or_null,
    pct_change_or_zero,
    round_half_up,
    strip_unicode,
)
from quayside.schemas import EXPORT_BUSINESS_COLUMNS, EXPORT_MEASURES, MONEY, SUM

# Product categories recognised in workbook file names, in the order they are tried.
CATEGORIES = ["laks-og-orret", "hvitfiskprodukter", "sild-og-makrell", "konvensjonelle-produkter"]
TOTAL_MARKER = "TOTALT"
MARKET_CELL = 2
FIRST_MEASURE_CELL = 3
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


# -- parsing ----------------------------------------------------------------------------


def file_metadata(path: Column) -> tuple[Column, Column]:
    """Week (first ``uke-<digits>``) and category from the last path segment; NULL when absent."""
    name = F.substring_index(path, "/", -1)
    digits = F.regexp_extract(name, r"uke-([0-9]+)", 1)
    week = F.when(digits != "", digits.try_cast(T.IntegerType()))
    category = None
    for cat in CATEGORIES:
        label = F.lit(cat.replace("-", "_"))
        category = F.when(name.contains(cat), label) if category is None else category.when(name.contains(cat), label)
    return week, category


def measure(cells: Column, index: int) -> Column:
    """A plain decimal number rounded half up to cents; anything else is 0.

    A number too large for decimal(18,2) becomes NULL (flagged by the export
    constraint check) instead of failing the whole job.
    """
    text = F.get(cells, index)
    value = F.round(text.try_cast(T.DecimalType(38, 18)), 2).try_cast(MONEY)
    return F.when(text.rlike(PLAIN_DECIMAL), value).otherwise(F.lit(0).cast(MONEY))


def growth_percent(current: Column, previous: Column) -> Column:
    """(current - previous) / previous x 100, half-even to cents; NULL when previous is 0."""
    return F.bround(F.try_divide((current - previous) * F.lit(100), previous), 2).try_cast(MONEY)


def parse_export_rows(sheets: DataFrame, as_of) -> DataFrame:
    """Decoded sheets to export fact rows (one per kept sheet row, repeats kept)."""
    week, category = file_metadata(F.col("path"))
    named = sheets.select("path", "row_idx", "cells", week.alias("Week"), category.alias("Category")).filter(
        F.col("Week").isNotNull() & F.col("Category").isNotNull()
    )
    market = F.get(F.col("cells"), MARKET_CELL)
    starts = named.groupBy("path").agg(
        F.min(F.when(market.contains(TOTAL_MARKER), F.col("row_idx"))).alias("_start")
    ).filter(F.col("_start").isNotNull())
    section = named.join(starts, "path").filter(F.col("row_idx") >= F.col("_start"))
    stripped = strip_unicode(market)
    kept = section.filter(market.isNotNull() & (market != TOTAL_MARKER) & ~stripped.isin("", "nan"))
    measures = [measure(F.col("cells"), FIRST_MEASURE_CELL + i).alias(m) for i, m in enumerate(EXPORT_MEASURES)]
    rows = kept.select(
        F.col("path").alias("Source_Path"),
        F.col("row_idx").cast(T.IntegerType()).alias("Source_Row"),
        "Week",
        "Category",
        stripped.alias("Market"),
        *measures,
    )
    return rows.select(
        "*",
        growth_percent(F.col("Current_Week_Volume"), F.col("Previous_Year_Volume")).alias("Volume_Growth_Percent"),
        growth_percent(F.col("Current_Week_Price"), F.col("Previous_Year_Price")).alias("Price_Change_Percent"),
        as_of_literal(as_of).alias("Processing_Date"),
    )


def is_total(market: Column) -> Column:
    """Whether a market cell names a total, whatever its case and spacing."""
    return strip_unicode(market).rlike(r"(?i)^totalt(\p{IsWhite_Space}|$)")


def sheet_reconciliation(sheets: DataFrame, fact: DataFrame) -> DataFrame:
    """Each named sheet's stated total against the sum of its markets, and the total rows that the fact holds as markets."""
    week, category = file_metadata(F.col("path"))
    market = F.get(F.col("cells"), MARKET_CELL)
    stated = sheets.withColumn("Week", week).withColumn("Category", category).filter("Week IS NOT NULL AND Category IS NOT NULL")
    stated = stated.groupBy("path", "Week", "Category").agg(
        F.min_by(F.when(is_total(market), F.struct(measure(F.col("cells"), FIRST_MEASURE_CELL).alias("v"))), F.when(is_total(market), F.col("row_idx"))).alias("total")
    )
    total = is_total(F.col("Market"))
    held = fact.groupBy(F.col("Source_Path").alias("path")).agg(
        F.count_if(total).alias("removed_rows"),
        F.count_if(~total).alias("market_rows"),
        F.sum(F.when(~total, F.col("Current_Week_Volume"))).alias("Market_Volume"),
    )
    zero = lambda name, kind: F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    rows = stated.join(held, "path", "left").select(
        "path", "Week", "Category", F.col("total.v").alias("Stated_Volume"), zero("removed_rows", "long"), zero("market_rows", "long"), zero("Market_Volume", SUM)
    )
    return rows.withColumn("Difference", (F.col("Stated_Volume") - F.col("Market_Volume")).cast(SUM))


def import_outcomes(files: DataFrame, errors: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per file of (file_id, url, missing): what became of it, and the count and volumes of its ``fact`` rows."""
    week, category = file_metadata(F.col("url"))
    held = fact.groupBy("file_id").agg(
        F.count("*").alias("market_rows"), F.sum("Current_Week_Volume").alias("Total_Volume"), F.sum("Previous_Year_Volume").alias("Previous_Year_Volume")
    )
    outcome = F.when(F.col("missing"), "failed").when(F.col("error").isNotNull(), "unreadable")
    outcome = outcome.when(F.col("Week").isNull() | F.col("Category").isNull(), "skipped").otherwise("loaded")
    known = files.withColumn("Week", week).withColumn("Category", category).join(errors, "file_id", "left").join(held, "file_id", "left")
    return known.select(
        "file_id", "url", outcome.alias("outcome"), "Week", "Category", F.coalesce("market_rows", F.lit(0)).cast("long").alias("market_rows"),
        *(F.coalesce(c, F.lit(0)).cast(SUM).alias(c) for c in ("Total_Volume", "Previous_Year_Volume")),
    )


def export_history(sheets: DataFrame, fact: DataFrame) -> DataFrame:
    """One weekly series per category and market, with the year that file names leave out.

    A week belongs to the latest year in which it had begun when its sheet was fetched.  Of several
    sheets for one week the newest counts.  ``Revision`` is what later sheets changed about last year's volume.
    """
    fetched = sheets.groupBy(F.col("path").alias("Source_Path")).agg(F.max("fetched_at").alias("fetched_at"))
    year = F.extract(F.lit("YEAROFWEEK"), F.col("fetched_at")) - F.when(F.col("Week") > F.weekofyear("fetched_at"), 1).otherwise(0)
    rows = fact.filter(~is_total(F.col("Market"))).join(fetched, "Source_Path").withColumn("Year", year.cast("int"))
    week = ["Category", "Year", "Week"]
    newest = rows.groupBy(*week).agg(F.max(F.struct("fetched_at", "Source_Path")).alias("sheet")).select(*week, "sheet.Source_Path")
    series = rows.join(newest, [*week, "Source_Path"]).groupBy(*week, F.lower("Market").alias("Market")).agg(
        F.sum("Current_Week_Volume").cast(SUM).alias("Volume"),
        mean_as_double(F.col("Current_Week_Price")).alias("Price"),
        F.sum("Previous_Year_Volume").cast(SUM).alias("Reported_Last_Year"),
    )
    before = series.select("Category", (F.col("Year") + 1).alias("Year"), "Week", "Market", F.col("Volume").alias("Published_Last_Year"))
    return series.join(before, [*week, "Market"], "left").select(
        *week, "Market", "Volume", "Price", "Reported_Last_Year", "Published_Last_Year", (F.col("Reported_Last_Year") - F.col("Published_Last_Year")).cast(SUM).alias("Revision")
    )


# -- snapshot insights ---------------------------------------------------------------------


def _leaders(exports: DataFrame) -> DataFrame:
    """Market with the greatest summed volume and market with the greatest mean price (ties: least name)."""
    per_market = exports.groupBy("Market").agg(
        F.sum("Current_Week_Volume").alias("vol"),
        F.try_divide(F.sum("Current_Week_Price"), F.count("Current_Week_Price")).alias("price"),
    )
    return per_market.agg(
        F.min_by("Market", F.struct((-F.col("vol")).alias("k"), F.col("Market"))).alias("Top_Market"),
        F.max("vol").cast(MONEY).alias("Top_Market_Volume"),
        F.min_by("Market", F.struct((-F.col("price")).alias("k"), F.col("Market"))).alias("Highest_Price_Market"),
        round_half_up(F.max("price")).alias("Highest_Price"),
    )


def export_insights(exports: DataFrame, as_of) -> DataFrame:
    """One row per run, also for empty input."""
    zero = F.lit(0).cast(MONEY)
    totals = exports.agg(
        F.coalesce(F.sum("Current_Week_Volume"), zero).alias("cur"),
        F.coalesce(F.sum("Previous_Year_Volume"), zero).alias("prev"),
        F.sum("Current_Week_Price").alias("price_sum"),
        F.sum("Previous_Year_Price").alias("prev_price_sum"),
        F.try_divide(F.sum("Current_Week_Price"), F.count("Current_Week_Price")).alias("price"),
        F.try_divide(F.sum("Previous_Year_Price"), F.count("Previous_Year_Price")).alias("prev_price"),
        F.count(F.lit(1)).alias("Total_Records"),
        F.count_distinct("Category").alias("Categories_Count"),
        F.count_distinct("Market").alias("Markets_Count"),
        F.count_distinct("Week").alias("Weeks_Count"),
    )
    return totals.crossJoin(F.broadcast(_leaders(exports))).select(
        as_of_literal(as_of).alias("Processing_Date"),
        F.col("cur").cast(MONEY).alias("Total_Volume"),
        F.col("prev").cast(MONEY).alias("Total_Previous_Volume"),
        pct_change_or_zero(F.col("cur"), F.col("prev")).alias("Volume_Growth_Percent"),
        round_half_up(F.col("price")).alias("Average_Price"),
        round_half_up(F.col("prev_price")).alias("Average_Previous_Price"),
        # Prices are never NULL, so both means share one count: the change of the means
        # equals the change of the sums.
        pct_change_or_zero(F.col("price_sum"), F.col("prev_price_sum")).alias("Price_Change_Percent"),
        "Top_Market",
        "Top_Market_Volume",
        "Highest_Price_Market",
        "Highest_Price",
        "Total_Records",
        "Categories_Count",
        "Markets_Count",
        "Weeks_Count",
    )


def export_run_insights(exports: DataFrame, as_of) -> DataFrame:
    """Floating-point run summary; no row for empty input."""
    d = T.DoubleType()
    totals = exports.agg(
        F.sum(F.col("Current_Week_Volume").cast(d)).alias("total_volume"),
        F.sum(F.col("Previous_Year_Volume").cast(d)).alias("total_previous_volume"),
        F.avg(F.col("Current_Week_Price").cast(d)).alias("avg_price"),
        F.avg(F.col("Previous_Year_Price").cast(d)).alias("avg_previous_price"),
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("Category").alias("categories"),
        F.count_distinct("Market").alias("markets"),
        F.count_distinct("Week").alias("weeks"),
    ).filter(F.col("total_records") > 0)

    def change(cur: str, prev: str) -> Column:
        return F.when(F.col(prev) > 0, (F.col(cur) - F.col(prev)) / F.col(prev) * 100).otherwise(F.lit(0.0))

    return totals.select(
        "total_volume",
        "total_previous_volume",
        change("total_volume", "total_previous_volume").alias("volume_growth_percent"),
        "avg_price",
        "avg_previous_price",
        change("avg_price", "avg_previous_price").alias("price_change_percent"),
        as_of_literal(as_of).alias("processing_date"),
        "total_records",
        "categories",
        "markets",
        "weeks",
    )


def _share_of_total(exports: DataFrame, key: str, extra: list[Column]) -> DataFrame:
    total = exports.agg(F.sum("Current_Week_Volume").alias("_all"))
    groups = exports.groupBy(key).agg(
        F.sum("Current_Week_Volume").alias("_vol"),
        round_half_up(F.try_divide(F.sum("Current_Week_Price"), F.count("Current_Week_Price"))).alias("Average_Price"),
        *extra,
    )
    vol, everything = F.col("_vol").cast(T.DecimalType(20, 2)), F.col("_all").cast(T.DecimalType(20, 2))
    share = F.when(F.col("_all") != 0, round_half_up(F.try_divide(vol * 100, everything)))
    return groups.crossJoin(F.broadcast(total)).select(
        key,
        F.col("_vol").cast(MONEY).alias("Total_Volume"),
        "Average_Price",
        share.alias("Volume_Share_Percent"),
        *[c for c in groups.columns if c not in (key, "_vol", "Average_Price")],
    )


def market_summary(exports: DataFrame) -> DataFrame:
    growth = F.col("Volume_Growth_Percent")
    return _share_of_total(
        exports,
        "Market",
        [round_half_up(F.try_divide(F.sum(growth), F.count(growth))).alias("Growth_Rate_Percent")],
    )


def category_summary(exports: DataFrame) -> DataFrame:
    return _share_of_total(exports, "Category", [])


def weekly_summary(exports: DataFrame) -> DataFrame:
    sums = exports.groupBy("Week").agg(
        F.sum("Current_Week_Volume").alias("cur"),
        F.sum("Previous_Year_Volume").alias("prev"),
        F.sum("Current_Week_Price").alias("price_sum"),
        F.sum("Previous_Year_Price").alias("prev_price_sum"),
        F.try_divide(F.sum("Current_Week_Price"), F.count("Current_Week_Price")).alias("price"),
        F.try_divide(F.sum("Previous_Year_Price"), F.count("Previous_Year_Price")).alias("prev_price"),
    )
    return sums.select(
        "Week",
        F.col("cur").cast(MONEY).alias("Total_Volume"),
        F.col("prev").cast(MONEY).alias("Previous_Year_Volume"),
        pct_change_or_zero(F.col("cur"), F.col("prev")).alias("Volume_Growth_Percent"),
        round_half_up(F.col("price")).alias("Average_Price"),
        round_half_up(F.col("prev_price")).alias("Previous_Year_Price"),
        pct_change_or_zero(F.col("price_sum"), F.col("prev_price_sum")).alias("Price_Change_Percent"),
    )


# -- dashboard measures -------------------------------------------------------------------


def export_measures() -> list[Column]:
    cur, prev = F.sum("Current_Week_Volume"), F.sum("Previous_Year_Volume")
    price = F.try_divide(F.sum("Current_Week_Price"), F.count("Current_Week_Price"))
    return [
        cur.cast(SUM).alias("Total_Volume"),
        prev.cast(SUM).alias("Previous_Year_Volume"),
        pct_change_or_null(cur, prev).alias("Volume_Growth_Percent"),
        price.cast(T.DoubleType()).alias("Average_Price"),
        # Prices are never NULL: the change of the two means equals the change of the sums.
        pct_change_or_null(F.sum("Current_Week_Price"), F.sum("Previous_Year_Price")).alias("Price_Change_Percent"),
    ]


def export_kpis(exports: DataFrame, by: list[str]) -> DataFrame:
    return exports.groupBy(*by).agg(*export_measures())


def export_slicers(
    exports: DataFrame,
    weeks: tuple[int, int] | None = None,
    categories: list[str] | None = None,
    markets: list[str] | None = None,
    volume: tuple[float, float] | None = None,
    price: tuple[float, float] | None = None,
) -> DataFrame:
    """Dashboard slicers, all bounds inclusive."""
    if weeks is not None:
        exports = exports.filter(F.col("Week").between(*weeks))
    if categories is not None:
        exports = exports.filter(F.col("Category").isin(categories))
    if markets is not None:
        exports = exports.filter(F.col("Market").isin(markets))
    if volume is not None:
        lo, hi = (Decimal(str(v)) for v in volume)
        exports = exports.filter(F.col("Current_Week_Volume").between(F.lit(lo), F.lit(hi)))
    if price is not None:
        lo, hi = (Decimal(str(v)) for v in price)
        exports = exports.filter(F.col("Current_Week_Price").between(F.lit(lo), F.lit(hi)))
    return exports


def ytd_growth(exports: DataFrame) -> DataFrame:
    ytd, prev = F.sum("YTD_Current_Volume"), F.sum("YTD_Previous_Volume")
    return exports.groupBy("Category").agg(
        ytd.cast(SUM).alias("YTD_Volume"),
        prev.cast(SUM).alias("YTD_Previous_Volume"),
        pct_change_or_null(ytd, prev).alias("YTD_Growth_Percent"),
    )


def market_share_in_context(exports: DataFrame, weeks: tuple[int, int], first_letters: tuple[str, str]) -> DataFrame:
    """Selected markets' share of their category, where the share ignores only the market filter."""
    in_weeks = exports.filter(F.col("Week").between(*weeks))
    per_market = in_weeks.groupBy("Category", "Market").agg(F.sum("Current_Week_Volume").alias("vol"))
    per_category = per_market.groupBy("Category").agg(F.sum("vol").alias("cat_vol"))
    first = F.substring("Market", 1, 1)
    selected = per_market.filter((first >= first_letters[0]) & (first <= first_letters[1]))
    return selected.join(per_category, "Category").select(
        "Category",
        "Market",
        F.col("vol").cast(SUM).alias("Market_Volume"),
        F.try_divide((F.col("vol") * 100).cast(T.DoubleType()), F.col("cat_vol").cast(T.DoubleType())).alias(
            "Market_Share_Percent"
        ),
    )


def top_markets(exports: DataFrame, k: int = 10) -> DataFrame:
    per_market = exports.groupBy("Market").agg(F.sum("Current_Week_Volume").cast(SUM).alias("Total_Volume"))
    order = [F.col("Total_Volume").desc(), F.col("Market").asc()]
    top = per_market.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()).alias("rank_no"), "Market", "Total_Volume"
    )


def top_market_by_group(exports: DataFrame, by: str = "Category") -> DataFrame:
    per_market = exports.groupBy(by, "Market").agg(F.sum("Current_Week_Volume").alias("vol"))
    return per_market.groupBy(by).agg(
        F.min_by("Market", F.struct((-F.col("vol")).alias("k"), F.col("Market"))).alias("Top_Market"),
        F.max("vol").cast(SUM).alias("Top_Market_Volume"),
    )


def export_quality(exports: DataFrame) -> DataFrame:
    """Rows, NULL cells, whole-row duplicates, volume totals and mean price over the business columns."""
    business = exports.select(*EXPORT_BUSINESS_COLUMNS)
    nulls = sum((F.col(c).isNull().cast(T.LongType()) for c in EXPORT_BUSINESS_COLUMNS), F.lit(0).cast(T.LongType()))
    return business.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.coalesce(F.sum(nulls), F.lit(0).cast(T.LongType())).alias("missing_values"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*EXPORT_BUSINESS_COLUMNS))).alias("duplicate_records"),
        F.sum("Current_Week_Volume").cast(SUM).alias("total_current_volume"),
        F.sum("Previous_Year_Volume").cast(SUM).alias("total_previous_volume"),
        mean_as_double(F.col("Current_Week_Price")).alias("average_price"),
    )


# -- alerts -------------------------------------------------------------------------------------


PRICE_RISE_LIMIT = Decimal("20")
VOLUME_DROP_RATIO = Decimal("0.8")


def price_alerts(exports: DataFrame) -> DataFrame:
    """Lines whose price rose more than 20 percent on the previous year."""
    return exports.filter(F.col("Price_Change_Percent") > F.lit(PRICE_RISE_LIMIT)).select(
        "Source_Path",
        "Source_Row",
        "Week",
        "Category",
        "Market",
        "Price_Change_Percent",
        F.lit("Medium").alias("severity"),
        F.lit("PriceChangeAlert").alias("alert"),
    )


def volume_drop_alerts(exports: DataFrame, by: list[str] = ("Category", "Market")) -> DataFrame:
    """Groups whose current volume is below 80 percent of the previous year's."""
    sums = exports.groupBy(*by).agg(
        F.sum("Current_Week_Volume").alias("cur"), F.sum("Previous_Year_Volume").alias("prev")
    )
    dropped = sums.filter((F.col("prev") != 0) & (F.col("cur") < F.lit(VOLUME_DROP_RATIO) * F.col("prev")))
    return dropped.select(
        *by,
        F.col("cur").cast(SUM).alias("Total_Volume"),
        F.col("prev").cast(SUM).alias("Previous_Year_Volume"),
        F.try_divide(F.col("cur"), F.col("prev")).cast(T.DoubleType()).alias("volume_ratio"),
        F.lit("Medium").alias("severity"),
    )
