"""Sheet parsing edge cases, shares and alerts on small hand-built sheets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quayside.operators import exports as ex
from quayside.schemas import SHEET_ROWS

AS_OF = "2025-01-01T00:00:00Z"
FETCHED = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)


def sheet(spark, path, rows):
    data = [(path, i, [None, None, *cells] + [None] * (9 - len(cells)), FETCHED) for i, cells in enumerate(rows)]
    return spark.createDataFrame(data, SHEET_ROWS)


def test_section_markers_and_cleaning(spark):
    rows = [
        ["Title"],
        ["Marked", "Volum"],
        ["TOTALT", "100", "10"],
        [" Alpha ", "10.5", "20", "5.25", "10"],
        ["nan", "1", "1"],
        ["  ", "1", "1"],
        [None, "1", "1"],
        ["TOTALT ", "1", "1"],     # a total with a trailing space is kept as a market
        ["Beta", "1 234.5", "3,5", "-", ""],
    ]
    df = ex.parse_export_rows(sheet(spark, "raw/exports/2024/01/05/x/ukestat-laks-og-orret-uke-03.xlsx", rows), AS_OF)
    out = {r.Market: r for r in df.collect()}
    assert sorted(out) == ["Alpha", "Beta", "TOTALT"]
    alpha = out["Alpha"]
    assert (alpha.Week, alpha.Category) == (3, "laks_og_orret")
    assert alpha.Current_Week_Volume == Decimal("10.50") and alpha.Previous_Year_Volume == Decimal("5.25")
    assert alpha.Volume_Growth_Percent == Decimal("100.00")
    assert out["Beta"].Current_Week_Volume == Decimal("0.00") and out["Beta"].Current_Week_Price == Decimal("0.00")
    assert out["Beta"].Volume_Growth_Percent is None  # previous year 0


def test_files_without_week_or_known_category_are_skipped(spark):
    rows = [["TOTALT", "1"], ["A", "1", "1"]]
    for name in ["ukestat-laks-og-orret.xlsx", "ukestat-skalldyr-diverse-uke-05.xlsx"]:
        assert ex.parse_export_rows(sheet(spark, f"raw/{name}", rows), AS_OF).count() == 0
    assert ex.parse_export_rows(sheet(spark, "raw/ukestat-sild-og-makrell-uke-7.XLSX", rows), AS_OF).count() == 1


def test_no_marker_gives_no_rows(spark):
    rows = [["Totalt", "1"], ["A", "1", "1"]]
    assert ex.parse_export_rows(sheet(spark, "raw/ukestat-laks-og-orret-uke-01.xlsx", rows), AS_OF).count() == 0


def test_growth_rounds_half_to_even(spark):
    # (1.00125 - 1) / 1 x 100 is not representable here; use 0.08 -> 0.08001 style values:
    # current 1.01, previous 8.00 -> -87.375 -> -87.38 half-even; current 0.09, previous 8.00 -> -98.875 -> -98.88
    rows = [["TOTALT"], ["A", "1.01", "0", "8.00", "0"], ["B", "0.41", "0", "8.00", "0"]]
    df = ex.parse_export_rows(sheet(spark, "raw/ukestat-laks-og-orret-uke-02.xlsx", rows), AS_OF)
    out = {r.Market: r.Volume_Growth_Percent for r in df.collect()}
    assert out["A"] == Decimal("-87.38")   # -87.375 -> even neighbour
    assert out["B"] == Decimal("-94.88")   # -94.875 -> even neighbour


def test_shares_sum_to_hundred(spark, data_dir):
    from quayside.plans.export_runs import export_fact

    fact = export_fact(spark, f"{data_dir}/sf0.01")
    total = sum(r.Volume_Share_Percent for r in ex.category_summary(fact).collect())
    assert abs(total - Decimal("100")) <= Decimal("0.05")


def test_empty_input_still_gives_one_insight_row(spark):
    empty = ex.parse_export_rows(spark.createDataFrame([], SHEET_ROWS), AS_OF)
    rows = ex.export_insights(empty, AS_OF).collect()
    assert len(rows) == 1 and rows[0].Total_Records == 0 and rows[0].Volume_Growth_Percent == Decimal("0.00")
    assert ex.export_run_insights(empty, AS_OF).count() == 0


def test_price_alert_threshold(spark):
    rows = [["TOTALT"], ["A", "0", "12.00", "0", "10.00"], ["B", "0", "12.01", "0", "10.00"]]
    df = ex.parse_export_rows(sheet(spark, "raw/ukestat-laks-og-orret-uke-02.xlsx", rows), AS_OF)
    assert [r.Market for r in ex.price_alerts(df).collect()] == ["B"]


def test_oversized_numbers_are_reported_not_fatal(spark):
    from quayside.operators.constraints import EXPORT_FACT_SPEC, constraint_reasons

    rows = [["TOTALT"], ["A", "12345678901234567890.5", "1"], ["B", "1", "1"], ["C" * 101, "1", "1"]]
    df = ex.parse_export_rows(sheet(spark, "raw/ukestat-laks-og-orret-uke-02.xlsx", rows), AS_OF)
    out = {r.Market[:3]: r.reasons for r in constraint_reasons(df, EXPORT_FACT_SPEC).collect()}
    assert out["A"] == ["null:Current_Week_Volume"]
    assert out["B"] == []
    assert out["CCC"] == ["too_long:Market"]


def test_constraint_reasons_flag_repeated_keys_and_overflow(spark):
    from quayside.operators.constraints import TableSpec, constraint_reasons

    df = spark.createDataFrame([("k1", 1.5), ("k1", 2.0), ("k2", 1e20)], "k string, v double")
    spec = TableSpec(required=["k"], decimals={"v": (18, 2)}, key=["k"])
    out = sorted((r.k, r.v, tuple(r.reasons)) for r in constraint_reasons(df, spec).collect())
    assert out == [("k1", 1.5, ("duplicate_key",)), ("k1", 2.0, ("duplicate_key",)),
                   ("k2", 1e20, ("decimal_overflow:v",))]
