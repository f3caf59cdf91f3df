"""Port investment scoring over a port_visit_analysis snapshot.

Each port is banded against the snapshot's extremes (greatest trade hours,
vessels and visits; least average stay).  The extremes are one global
aggregate row, broadcast to every task, so scoring is a single map-only pass
over the ports.  All thresholds are decimal literals, so band edges compare
exactly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import as_of_literal
from quayside.schemas import SCORE

# Band multipliers and the score each band earns, first match wins.
AT_LEAST_BANDS = [(Decimal("0.8"), 100), (Decimal("0.6"), 80), (Decimal("0.4"), 60), (Decimal("0.2"), 40)]
AT_MOST_BANDS = [(Decimal("1.2"), 100), (Decimal("1.5"), 80), (Decimal("2.0"), 60), (Decimal("3.0"), 40)]
FLOOR_SCORE = 20

WEIGHT_TRADE = Decimal("0.4")
WEIGHT_EFFICIENCY = Decimal("0.3")
WEIGHT_GROWTH = Decimal("0.3")

# Recommendation sentences per priority.
RECOMMENDATIONS = {
    "HIGH": "Priority investment in port infrastructure, cold chain facilities, and logistics optimization",
    "MEDIUM": "Consider investment in specialized facilities and operational improvements",
    "LOW": "Monitor for future opportunities, focus on cost-effective improvements",
}
# The lite scoring run uses a shorter HIGH sentence.
LITE_HIGH_RECOMMENDATION = "Priority investment in port infrastructure and cold chain facilities"

INSIGHT_COLUMNS = [
    "PortId",
    "PortName",
    "PortCountry",
    "TradeVolumeScore",
    "EfficiencyScore",
    "GrowthPotentialScore",
    "OverallScore",
    "InvestmentPriority",
    "RecommendedInvestment",
    "ExpectedROI",
    "ProcessingDate",
]


def _banded(conditions: list[tuple[Column, int]]) -> Column:
    out = None
    for cond, score in conditions:
        out = F.when(cond, F.lit(score)) if out is None else out.when(cond, F.lit(score))
    return out.otherwise(F.lit(FLOOR_SCORE)).cast(SCORE)


def attach_extremes(ports: DataFrame) -> DataFrame:
    """Give every port the snapshot's extremes (one broadcast row)."""
    extremes = ports.agg(
        F.max("TotalTradeHours").alias("_max_hours"),
        F.min("AvgStayHours").alias("_min_stay"),
        F.max("PortVessels").alias("_max_vessels"),
        F.max("PortVisitCount").alias("_max_visits"),
    )
    return ports.crossJoin(F.broadcast(extremes))


def trade_volume_score() -> Column:
    hours, top = F.col("TotalTradeHours"), F.col("_max_hours")
    return _banded([(hours >= F.lit(m) * top, s) for m, s in AT_LEAST_BANDS])


def efficiency_score() -> Column:
    stay, best = F.col("AvgStayHours"), F.col("_min_stay")
    return _banded([(stay <= F.lit(m) * best, s) for m, s in AT_MOST_BANDS])


def growth_score(use_visits: bool = True) -> Column:
    vessels, visits = F.col("PortVessels"), F.col("PortVisitCount")
    conditions = []
    for m, s in AT_LEAST_BANDS:
        cond = vessels >= F.lit(m) * F.col("_max_vessels")
        if use_visits:
            cond = cond & (visits >= F.lit(m) * F.col("_max_visits"))
        conditions.append((cond, s))
    return _banded(conditions)


def overall_score() -> Column:
    return (
        F.lit(WEIGHT_TRADE) * F.col("TradeVolumeScore")
        + F.lit(WEIGHT_EFFICIENCY) * F.col("EfficiencyScore")
        + F.lit(WEIGHT_GROWTH) * F.col("GrowthPotentialScore")
    ).cast(SCORE)


def investment_priority() -> Column:
    s = F.col("OverallScore")
    return F.when(s >= 80, F.lit("HIGH")).when(s >= 60, F.lit("MEDIUM")).otherwise(F.lit("LOW"))


def recommendation(high_text: str = RECOMMENDATIONS["HIGH"]) -> Column:
    p = F.col("InvestmentPriority")
    return (
        F.when(p == "HIGH", F.lit(high_text))
        .when(p == "MEDIUM", F.lit(RECOMMENDATIONS["MEDIUM"]))
        .otherwise(F.lit(RECOMMENDATIONS["LOW"]))
    )


def expected_roi() -> Column:
    """HIGH 15 + 0.5 (s - 80); MEDIUM 8 + 0.35 (s - 60); LOW 3 + 0.08 s."""
    s, p = F.col("OverallScore"), F.col("InvestmentPriority")
    return (
        F.when(p == "HIGH", F.lit(Decimal("15")) + F.lit(Decimal("0.5")) * (s - F.lit(Decimal("80"))))
        .when(p == "MEDIUM", F.lit(Decimal("8")) + F.lit(Decimal("0.35")) * (s - F.lit(Decimal("60"))))
        .otherwise(F.lit(Decimal("3")) + F.lit(Decimal("0.08")) * s)
        .cast(SCORE)
    )


def investment_insights(ports: DataFrame, as_of, lite: bool = False) -> DataFrame:
    """Score each port of a port_visit_analysis snapshot.

    ``lite`` bands growth on vessels alone and uses the shorter HIGH sentence.
    """
    high_text = LITE_HIGH_RECOMMENDATION if lite else RECOMMENDATIONS["HIGH"]
    return (
        attach_extremes(ports)
        .withColumn("TradeVolumeScore", trade_volume_score())
        .withColumn("EfficiencyScore", efficiency_score())
        .withColumn("GrowthPotentialScore", growth_score(use_visits=not lite))
        .withColumn("OverallScore", overall_score())
        .withColumn("InvestmentPriority", investment_priority())
        .withColumn("RecommendedInvestment", recommendation(high_text))
        .withColumn("ExpectedROI", expected_roi())
        .withColumn("ProcessingDate", as_of_literal(as_of))
        .select(*INSIGHT_COLUMNS)
    )


PRIORITY_LEVEL = {"LOW": 1, "MEDIUM": 2, "HIGH": 3}


def priority_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Ports of the current snapshot whose priority differs from the previous one.

    A port absent before counts as changed.  NEW_HIGH: now HIGH and not HIGH before;
    UP: rose otherwise; NEW: absent before and not HIGH; else DOWN.
    """
    level = F.create_map(*[x for k, v in PRIORITY_LEVEL.items() for x in (F.lit(k), F.lit(v))])
    prev = previous.select(
        "PortId",
        F.col("InvestmentPriority").alias("previous_priority"),
        F.col("OverallScore").alias("previous_score"),
    )
    joined = current.join(prev, "PortId", "left")
    cur_p, prev_p = F.col("InvestmentPriority"), F.col("previous_priority")
    changed = joined.filter(prev_p.isNull() | ~cur_p.eqNullSafe(prev_p))
    change = (
        F.when((cur_p == "HIGH") & (prev_p.isNull() | (prev_p != "HIGH")), F.lit("NEW_HIGH"))
        .when(prev_p.isNull(), F.lit("NEW"))
        .when(F.try_element_at(level, cur_p) > F.try_element_at(level, prev_p), F.lit("UP"))
        .otherwise(F.lit("DOWN"))
    )
    return changed.select(
        "PortId",
        "PortName",
        "previous_priority",
        cur_p.alias("current_priority"),
        "previous_score",
        F.col("OverallScore").alias("current_score"),
        change.alias("change"),
    )
