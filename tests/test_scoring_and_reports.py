"""Investment scoring bands, frequency bands, sequencing and multi-date snapshots."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.operators import port_analysis, reports, scoring
from quayside.operators.sequencing import number_within_group
from quayside.sources import tables

AS_OF = "2024-10-31T00:00:00Z"


def ports(spark, rows):
    schema = "PortId string, PortName string, PortCountry string, PortVisitCount bigint, AvgStayHours decimal(18,2), " \
             "TotalTradeHours decimal(18,2), PortVessels bigint"
    return spark.createDataFrame(rows, schema)


def test_band_edges_are_exact(spark):
    # Max hours 100.00, min stay 10.00, max vessels 10, max visits 10.
    rows = [
        ("top", "T", "C", 10, Decimal("10.00"), Decimal("100.00"), 10),
        ("edge80", "E", "C", 8, Decimal("12.00"), Decimal("80.00"), 8),   # exactly 0.8 and 1.2 x
        ("below", "B", "C", 7, Decimal("12.01"), Decimal("79.99"), 8),    # just outside
        ("low", "L", "C", 1, Decimal("31.00"), Decimal("1.00"), 1),
    ]
    out = {r.PortId: r for r in scoring.investment_insights(ports(spark, rows), AS_OF).collect()}
    assert (out["edge80"].TradeVolumeScore, out["edge80"].EfficiencyScore, out["edge80"].GrowthPotentialScore) == (
        Decimal("100.00"), Decimal("100.00"), Decimal("100.00"))
    assert (out["below"].TradeVolumeScore, out["below"].EfficiencyScore) == (Decimal("80.00"), Decimal("80.00"))
    # growth needs both vessels and visits: 8/10 vessels but 7/10 visits -> 80
    assert out["below"].GrowthPotentialScore == Decimal("80.00")
    assert out["low"].OverallScore == Decimal("20.00") and out["low"].InvestmentPriority == "LOW"
    assert out["low"].ExpectedROI == Decimal("4.60")
    assert out["top"].ExpectedROI == Decimal("25.00") and out["top"].InvestmentPriority == "HIGH"


def test_lite_growth_ignores_visits(spark):
    rows = [("a", "A", "C", 10, Decimal("1.00"), Decimal("10.00"), 10),
            ("b", "B", "C", 1, Decimal("1.00"), Decimal("10.00"), 10)]
    lite = {r.PortId: r for r in scoring.investment_insights(ports(spark, rows), AS_OF, lite=True).collect()}
    full = {r.PortId: r for r in scoring.investment_insights(ports(spark, rows), AS_OF).collect()}
    assert lite["b"].GrowthPotentialScore == Decimal("100.00")
    assert full["b"].GrowthPotentialScore == Decimal("20.00")
    assert lite["a"].RecommendedInvestment == scoring.LITE_HIGH_RECOMMENDATION


def test_priority_changes(spark):
    schema = "PortId string, PortName string, InvestmentPriority string, OverallScore decimal(5,2)"
    def rows(items):
        return [(p, n, prio, Decimal(score)) for p, n, prio, score in items]

    prev = spark.createDataFrame(rows([("a", "A", "LOW", 20), ("b", "B", "HIGH", 90), ("c", "C", "MEDIUM", 60),
                                       ("d", "D", "LOW", 20)]), schema)
    cur = spark.createDataFrame(rows([("a", "A", "HIGH", 90), ("b", "B", "MEDIUM", 60), ("c", "C", "MEDIUM", 62),
                                      ("e", "E", "LOW", 20), ("f", "F", "HIGH", 80)]), schema)
    out = {r.PortId: r.change for r in scoring.priority_changes(prev, cur).collect()}
    assert out == {"a": "NEW_HIGH", "b": "DOWN", "e": "NEW", "f": "NEW_HIGH"}


def test_frequency_band_of_exactly_twenty(spark):
    df = spark.createDataFrame([(n,) for n in (1, 2, 5, 6, 20, 21)], "n long")
    out = [r.b for r in df.select(reports.frequency_band(F.col("n")).alias("b")).collect()]
    assert out == ["Single Visit", "Low Frequency (2-5 visits)", "Low Frequency (2-5 visits)",
                   "Medium Frequency (6-20 visits)", "Medium Frequency (6-20 visits)", "High Frequency (20+ visits)"]


def test_sequencing_matches_a_plain_window(spark, data_dir):
    events = tables.event_fact(spark, f"{data_dir}/odd").filter(F.col("EventType") == "port_visit")
    order = [F.col("StartTime").asc(), F.col("EventId").asc()]
    ours = number_within_group(events, "VesselId", order, F.to_date("StartTime")).select("EventId", "seq")
    plain = events.select("EventId", F.row_number().over(Window.partitionBy("VesselId").orderBy(*order)).alias("seq"))
    assert sorted(ours.collect()) == sorted(plain.collect())


def test_backfill_equals_separate_runs(spark, data_dir):
    events = tables.event_fact(spark, f"{data_dir}/sf0.001")
    days = [dt.datetime(2024, 10, d, tzinfo=dt.timezone.utc) for d in (1, 15, 31)]
    together = port_analysis.port_visit_analysis_snapshots(events, days, 30)
    for day in days:
        single = port_analysis.port_visit_analysis(events, day, 30)
        one = together.filter(F.col("ProcessingDate") == F.lit(day)).select(*single.columns)
        assert sorted(one.collect()) == sorted(single.collect())


def test_trailing_window_includes_both_ends(spark):
    edge = [dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 10, 31, tzinfo=dt.timezone.utc),
            dt.datetime(2024, 10, 31, 0, 0, 1, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([("p", "P", "C", "port_visit", "v", t, Decimal("1.00")) for t in edge],
                               "PortId string, PortName string, PortCountry string, EventType string, "
                               "VesselId string, StartTime timestamp, DurationHours decimal(18,2)")
    out = port_analysis.port_visit_analysis(df, AS_OF, 30).first()
    assert out.PortVisitCount == 2


def test_database_collation_merges_case_and_trailing_space_variants(spark):
    df = spark.createDataFrame(
        [("Port", "p1", "v1", Decimal("1.00")), ("PORT ", "p1", "v2", Decimal("3.00")), ("Pórt", "p1", "v3", None)],
        "PortName string, PortId string, VesselId string, DurationHours decimal(18,2)",
    )
    exact = reports.port_visit_stats(df).collect()
    merged = reports.port_visit_stats(df, database_collation=True).collect()
    assert len(exact) == 3
    assert sorted(r.VisitCount for r in merged) == [1, 2]  # accents still differ


def test_most_frequent_port_rules(spark):
    schema = "VesselId string, PortName string"
    visits = spark.createDataFrame([
        ("a", None), ("a", None), ("a", "X"),        # the NULL group wins on count
        ("b", None), ("b", "Y"),                     # a tie goes to the named port
        ("c", "Zed"), ("c", "Alpha"),                # a tie between names goes to the least
    ], schema)
    out = {r.VesselId: r.MostFrequentPort for r in port_analysis.most_frequent_port(visits).collect()}
    assert out == {"a": None, "b": "Y", "c": "Alpha"}


def test_vessel_summary_without_visits_has_no_port(spark):
    schema = "VesselId string, VesselName string, VesselFlag string, VesselClass string, EventType string, " \
             "PortId string, PortName string, StartTime timestamp, DurationHours decimal(18,2)"
    t = dt.datetime(2024, 10, 20, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([
        ("v", "B", "NOR", "x", "fishing", None, None, t, Decimal("2.00")),
        ("v", "A", None, "y", "fishing", None, None, t, None),
    ], schema)
    row = port_analysis.vessel_activity_summary(df, AS_OF).first()
    assert (row.VesselName, row.VesselFlag, row.TotalPortVisits, row.TotalFishingEvents) == ("B", "NOR", 0, 2)
    assert row.MostFrequentPort is None and row.AvgPortStayHours is None
    assert row.TotalActivityHours == Decimal("2.00")


def test_port_name_variants_match_brute_force(spark, data_dir):
    events = tables.event_fact(spark, f"{data_dir}/odd")
    got = {r.PortId: r for r in reports.port_name_variants(events).collect()}
    rows = events.filter("PortId IS NOT NULL AND PortName IS NOT NULL").select("PortId", "PortName").toPandas()
    for port, group in rows.groupby("PortId"):
        counts = group["PortName"].value_counts()
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        tidy = {" ".join(n.split()).lower() for n in counts.index}
        r = got[port]
        assert (r.canonical_name, r.spellings, r.named_events) == (best, len(counts), len(group))
        assert r.variants_ignoring_case_and_spaces == len(tidy)
        assert r.names == sorted(counts.index)
