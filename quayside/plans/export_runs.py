"""Export statistics jobs over the decoded workbook sheets (``sheet_rows``) of a folder.

``export_batch_load`` is the daily run; the other jobs are the reports and
dashboard measures computed from its export fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import parse_as_of
from quayside.operators import exports as ex
from quayside.operators import signals, workbooks
from quayside.operators.constraints import EXPORT_FACT_SPEC, constraint_reasons
from quayside.plans import defaults as D
from quayside.plans.concurrent import run_together
from quayside.schemas import SHEET_ROWS
from quayside.session import shared_dir, use_utc, warehouse_dir
from quayside.sources import delimited
from quayside.sources.warehouse import Warehouse

EXPORT_CSV_COLUMNS = ["Week", "Category", "Market", "Current_Week_Volume", "Current_Week_Price"]


def _sheets(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(SHEET_ROWS).parquet(f"{folder.rstrip('/')}/sheet_rows.parquet")


def export_fact(spark: SparkSession, folder: str, as_of=D.LOAD_AS_OF) -> DataFrame:
    """The export fact rows parsed from the decoded sheets."""
    return ex.parse_export_rows(_sheets(spark, folder), as_of)


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, warehouse_dir(spark))


def _workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/workbook_files.parquet")


def workbook_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Content or error of every workbook that the index pages link to."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/export_pages.parquet")
    return workbooks.recorded_downloads(workbooks.workbook_links(pages).select("url").distinct(), _workbook_files(spark, folder))


def _decoded_files(files: DataFrame) -> DataFrame:
    """Rows of the first sheet of each file; ``path`` is the file's number and URL, as URLs repeat."""
    return workbooks.decode_workbooks(files.select(F.concat_ws("/", "file_id", "url").alias("path"), "content"))


def workbook_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered rows of cells of every downloaded workbook's first sheet, or the error of an unreadable file."""
    decoded = _decoded_files(_workbook_files(spark, folder))
    file_id = F.substring_index("path", "/", 1)
    return decoded.select(file_id.cast("long").alias("file_id"), F.expr("substr(path, instr(path, '/') + 1)").alias("url"), "row_idx", "cells", "error")


def workbook_import(spark: SparkSession, folder: str, as_of=D.LOAD_AS_OF) -> DataFrame:
    """Outcome and totals of every downloaded workbook; market rows and failures are written to tables."""
    wh = _warehouse(spark)
    use_utc(spark)
    files = _workbook_files(spark, folder)
    shared_dir(spark)  # decoded once, used three times
    decoded = _decoded_files(files).checkpoint(eager=True)
    parsed = ex.parse_export_rows(decoded.filter("error IS NULL").drop("error"), as_of)
    file_id = F.substring_index("Source_Path", "/", 1).cast("long")
    parsed = parsed.withColumn("file_id", file_id).withColumn("Source_Path", F.expr("substr(Source_Path, instr(Source_Path, '/') + 1)"))
    fact = wh.replace_snapshot("imported_workbooks", parsed, as_of)
    errors = decoded.filter("error IS NOT NULL").select(F.substring_index("path", "/", 1).cast("long").alias("file_id"), "error")
    result = ex.import_outcomes(files.select("file_id", "url", F.col("content").isNull().alias("missing")), errors, fact)
    report = result.join(errors, "file_id").select("file_id", "url", "outcome", "error")
    wh.replace_snapshot("reports/workbook_import_failures", report, as_of)
    return result


def sheet_reconciliation(spark: SparkSession, folder: str, as_of=D.LOAD_AS_OF) -> DataFrame:
    """Stated total and summed markets of each sheet; the fact without total rows is written as a snapshot."""
    fact = export_fact(spark, folder, as_of)
    _warehouse(spark).replace_snapshot("export_fact_markets", fact.filter(~ex.is_total(F.col("Market"))), as_of)
    return ex.sheet_reconciliation(_sheets(spark, folder), fact)


def export_history(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly volumes and prices per category and market over the years, written as a table."""
    return _warehouse(spark).overwrite("export_history", ex.export_history(_sheets(spark, folder), export_fact(spark, folder)))


def export_batch_load(
    spark: SparkSession, folder: str, as_of=D.LOAD_AS_OF, transport: workbooks.Transport | None = None
) -> DataFrame:
    """The daily export run; returns the stored export fact snapshot.

    The workbooks that the index pages link to are downloaded and decoded; files that fail are skipped and
    reported.  By default their sheets, from the folder's recorded downloads, are landed for later runs, and the fact comes from the
    sheets landed before.  With a ``transport`` they are downloaded anew and become the fact at once.
    """
    wh = _warehouse(spark)
    pages = spark.read.parquet(f"{folder.rstrip('/')}/export_pages.parquet")
    if transport is None:
        sheets, failures = workbooks.sheets_from_pages(pages, files=_workbook_files(spark, folder))
        wh.replace_snapshot("landed_sheets", sheets, as_of)
        rows = export_fact(spark, folder, as_of)
    else:
        sheets, failures = workbooks.sheets_from_pages(pages, transport=transport)
        rows = ex.parse_export_rows(sheets, as_of)
    wh.replace_snapshot("reports/workbook_failures", failures, as_of)
    # Rows that a database with the declared column sizes would refuse (a measure
    # beyond decimal(18,2), an over-long market name) are reported, and stay in the fact.
    checked = constraint_reasons(rows, EXPORT_FACT_SPEC).checkpoint(eager=True)
    wh.replace_snapshot("reports/export_constraints", checked.filter(F.size("reasons") > 0), as_of)
    fact = wh.replace_snapshot("export_fact", checked.drop("reasons"), as_of)
    stamp = parse_as_of(as_of).strftime("%Y%m%d_%H%M%S")
    run_together(
        lambda: wh.overwrite("reports/workbook_links", workbooks.workbook_links(pages)),
        lambda: wh.replace_snapshot("export_insights", ex.export_insights(fact, as_of), as_of),
        lambda: wh.overwrite("market_summary", ex.market_summary(fact)),
        lambda: wh.overwrite("category_summary", ex.category_summary(fact)),
        lambda: wh.overwrite("weekly_summary", ex.weekly_summary(fact)),
        lambda: delimited.write_single_file(
            ex.export_run_insights(fact, as_of), wh.path(f"insights/seafood_insights_{stamp}.json"), "json"
        ),
        lambda: wh.replace_snapshot("reports/export_quality", ex.export_quality(fact), as_of),
    )
    return fact


def export_insights(spark: SparkSession, folder: str, as_of=D.LOAD_AS_OF) -> DataFrame:
    """One-row export snapshot (totals, growth, prices, leaders, counts); replaces the as_of snapshot."""
    rows = ex.export_insights(export_fact(spark, folder, as_of), as_of)
    return _warehouse(spark).replace_snapshot("export_insights", rows, as_of)


def export_run_insights(spark: SparkSession, folder: str, as_of=D.LOAD_AS_OF) -> DataFrame:
    """Run summary in floating point, also written as a JSON file named by the run time."""
    rows = ex.export_run_insights(export_fact(spark, folder, as_of), as_of)
    stamp = parse_as_of(as_of).strftime("%Y%m%d_%H%M%S")
    delimited.write_single_file(rows, _warehouse(spark).path(f"insights/seafood_insights_{stamp}.json"), "json")
    return rows


def market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per market: volume, mean price, share and mean growth; replaces the whole table."""
    return _warehouse(spark).overwrite("market_summary", ex.market_summary(export_fact(spark, folder)))


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: volume, mean price and share; replaces the whole table."""
    return _warehouse(spark).overwrite("category_summary", ex.category_summary(export_fact(spark, folder)))


def weekly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per week number: volumes, mean prices and their changes; replaces the whole table."""
    return _warehouse(spark).overwrite("weekly_summary", ex.weekly_summary(export_fact(spark, folder)))


def export_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard export measures per category and market."""
    return ex.export_kpis(export_fact(spark, folder), ["Category", "Market"])


def category_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard export measures per category and week number."""
    return ex.export_kpis(export_fact(spark, folder), ["Category", "Week"])


def ytd_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year-to-date volume and growth per category from the stored cumulative columns."""
    return ex.ytd_growth(export_fact(spark, folder))


def market_share_in_context(spark: SparkSession, folder: str) -> DataFrame:
    """Selected markets' share of their category in the first half year."""
    return ex.market_share_in_context(export_fact(spark, folder), D.SHARE_WEEKS, D.SHARE_MARKET_FIRST_LETTERS)


def sliced_export_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Export measures per category under the default dashboard slicers."""
    return ex.export_kpis(ex.export_slicers(export_fact(spark, folder), **D.EXPORT_SLICE), ["Category"])


def top_markets(spark: SparkSession, folder: str) -> DataFrame:
    """The ten markets with the largest current-week volume."""
    return ex.top_markets(export_fact(spark, folder))


def top_market_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """The largest market of each category."""
    return ex.top_market_by_group(export_fact(spark, folder), "Category")


def export_quality(spark: SparkSession, folder: str) -> DataFrame:
    """One-row quality report of the export fact."""
    return ex.export_quality(export_fact(spark, folder))


def price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines whose price rose more than 20 percent on the previous year."""
    return ex.price_alerts(export_fact(spark, folder))


def volume_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Category-market groups below 80 percent of the previous year's volume."""
    return ex.volume_drop_alerts(export_fact(spark, folder), ["Category", "Market"])


def export_csv_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy five mapped columns as delimited text with every text value quoted, then read it back."""
    rows = export_fact(spark, folder).select(*EXPORT_CSV_COLUMNS)
    target = _warehouse(spark).path("exports/seafood_exports.csv")
    delimited.write_delimited(rows, target, quote_all=True)
    return delimited.read_delimited(spark, target, rows.schema)


def workbook_link_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Every workbook link on the downloaded index pages."""
    use_utc(spark)
    pages = spark.read.parquet(f"{folder.rstrip('/')}/export_pages.parquet")
    return workbooks.workbook_links(pages)


def export_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal forecast of the next four weeks' volume per category and market."""
    return signals.export_volume_forecast(export_fact(spark, folder))


def export_growth_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Markets, and whole categories, whose volume grew by a quarter or more on the previous year."""
    fact = export_fact(spark, folder)
    markets = signals.export_growth_alerts(fact, ["Category", "Market"]).withColumn("level", F.lit("market"))
    categories = (
        signals.export_growth_alerts(fact, ["Category"])
        .withColumn("Market", F.lit(None).cast("string"))
        .withColumn("level", F.lit("category"))
    )
    return markets.unionByName(categories).select("level", *markets.columns[:-1])
