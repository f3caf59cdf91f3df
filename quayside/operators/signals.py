"""Forward-looking and unusual-pattern signals: volume forecast, visit anomalies, growth alerts.

These outputs come with no prescribed method, so the methods here are
deliberately simple, explainable and fully distributed:

* ``export_volume_forecast``: per (category, market), the market's level (mean
  of all its reported volumes, this year's and the previous year's) times a
  seasonal index for the week number.  The index is pooled over the
  category's markets and shrunk towards 1 by the share of its week-to-week
  spread that exceeds sampling noise, so seasonality moves the forecast only
  as far as the history supports it.  An optional year-on-year trend over the
  last ``trend_weeks`` weeks scales it further.  Forecasts cover the
  ``horizon`` weeks after the category's latest sheet.
* ``port_activity_forecast``: per port and day, the port's recent daily rate,
  drawn towards its longer-run rate as if that were some more days of history,
  times a weekday index pooled over all ports and shrunk towards 1.
* ``port_visit_anomalies``: per port and day, visit counts and mean stays are
  compared with the port's own robust baseline (median and median absolute
  deviation over its days, from mergeable quantile sketches); a day is flagged
  when its robust z-score exceeds ``threshold``.  The deviation has a floor, so
  ports whose days are nearly all alike can be flagged too.  Days without visits
  count, from the port's first visit to the last day that any port has one, so
  a busy port that falls silent is flagged.
* ``export_growth_alerts``: (category, market) groups whose summed volume grew
  by at least ``min_growth_percent`` on the previous year, or that are new;
  below ``min_volume`` the severity is low.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

def weeks_of_year(path: Column, week: Column) -> Column:
    """Weeks in the year of a sheet: the latest year in which its week had begun at the date in its path; 52 without a date."""
    day = F.regexp_extract(path, r"/(\d{4}/\d{2}/\d{2})/", 1)
    fetched = F.try_to_timestamp(day, F.lit("yyyy/MM/dd")).cast("date")
    year = F.extract(F.lit("YEAROFWEEK"), fetched) - F.when(week > F.weekofyear(fetched), 1).otherwise(0)
    return F.coalesce(F.weekofyear(F.make_date(year, F.lit(12), F.lit(28))), F.lit(52))  # 28 December lies in the last week


def export_volume_forecast(exports: DataFrame, horizon: int = 4, trend_weeks: int = 0) -> DataFrame:
    # Every row observes its week number twice: this year's and the previous year's volume.
    observations = exports.select(
        "Category", "Market", "Week", F.col("Current_Week_Volume").cast(T.DoubleType()).alias("v")
    ).unionByName(
        exports.select("Category", "Market", "Week", F.col("Previous_Year_Volume").cast(T.DoubleType()).alias("v"))
    )
    level = observations.groupBy("Category", "Market").agg(F.avg("v").alias("level"))
    ratios = observations.join(level, ["Category", "Market"]).filter(F.col("level") > 0).select(
        "Category", "Week", (F.col("v") / F.col("level")).alias("r")
    )
    # Pooled seasonal index per (category, week number) and the noise of each estimate.
    weekly = ratios.groupBy("Category", "Week").agg(
        F.avg("r").alias("raw"), F.coalesce(F.var_samp("r") / F.count("r"), F.lit(0.0)).alias("noise")
    )
    # Shrink towards 1 by how much of the spread between weeks is more than noise.
    spread = weekly.groupBy("Category").agg(
        F.var_samp("raw").alias("between"), F.avg("noise").alias("within")
    ).select(
        "Category",
        F.when(F.col("between") > 0, F.greatest(F.lit(0.0), 1 - F.col("within") / F.col("between")))
        .otherwise(F.lit(0.0))
        .alias("weight"),
    )
    season = weekly.join(spread, "Category").select(
        "Category", "Week", (1 + F.col("weight") * (F.col("raw") - 1)).alias("season")
    )
    trend = _recent_trend(exports, trend_weeks)

    # Week numbers carry no year: the latest sheet is the one with the newest path.
    last_week = exports.groupBy("Category").agg(F.max_by("Week", "Source_Path").alias("last_week"), F.max("Source_Path").alias("path"))
    weeks = F.greatest(weeks_of_year(F.col("path"), F.col("last_week")), "last_week")
    targets = last_week.select("Category", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "last_week", weeks.alias("weeks"))
    targets = targets.select(
        "Category",
        "step",
        ((F.col("last_week") + F.col("step") - 1) % F.col("weeks") + 1).cast(T.IntegerType()).alias("Week"),
    )
    grid = level.join(targets, "Category").join(season, ["Category", "Week"], "left")
    grid = grid.join(trend, ["Category", "Market"], "left")
    index = F.coalesce(F.col("season"), F.lit(1.0))
    factor = F.coalesce(F.col("trend"), F.lit(1.0))
    return grid.select(
        "Category",
        "Market",
        "step",
        "Week",
        F.col("level").alias("market_level"),
        index.alias("seasonal_index"),
        factor.alias("trend_factor"),
        (F.col("level") * index * factor).alias("forecast_volume"),
    )


def _recent_trend(exports: DataFrame, trend_weeks: int) -> DataFrame:
    """Year-on-year ratio over each market's last ``trend_weeks`` reported weeks (none when 0)."""
    schema = "Category string, Market string, trend double"
    if trend_weeks <= 0:
        return exports.sparkSession.createDataFrame([], schema)
    weekly = exports.groupBy("Category", "Market", "Week").agg(
        F.sum("Current_Week_Volume").alias("cur"), F.sum("Previous_Year_Volume").alias("prev")
    )
    # One market's weeks are at most 53 rows, so this window never holds a large group.
    recent = Window.partitionBy("Category", "Market").orderBy(F.col("Week").desc())
    return (
        weekly.withColumn("_r", F.row_number().over(recent))
        .filter(F.col("_r") <= trend_weeks)
        .groupBy("Category", "Market")
        .agg(F.try_divide(F.sum("cur").cast(T.DoubleType()), F.sum("prev").cast(T.DoubleType())).alias("trend"))
    )


def port_activity_forecast(
    events: DataFrame, as_of: str, horizon: int = 30, recent_days: int = 28, long_days: int = 112, prior_days: float = 14.0
) -> DataFrame:
    """Expected visits per port for each of the ``horizon`` days from ``as_of`` on.

    Only visits that start before ``as_of`` (a date, UTC) count.  Every port with such a
    visit gets all days; one without visits in the last ``long_days`` days gets 0.
    """
    day = F.to_date("StartTime")
    start = F.lit(as_of).cast("date")
    visits = events.filter((F.col("EventType") == "port_visit") & F.col("PortId").isNotNull() & (day < start)).select("PortId", day.alias("day"))
    age = F.datediff(start, "day")  # 1 for the last day before the forecast
    span = F.least(F.max(age), F.lit(long_days))  # a table can be younger than the longer run
    days = visits.agg(span.alias("long"), F.least(span, F.lit(recent_days)).alias("recent"))
    ports = visits.groupBy("PortId").agg(F.count_if(age <= recent_days).alias("recent_visits"), F.count_if(age <= long_days).alias("long_visits"))
    rate = (F.col("recent_visits") + prior_days * F.col("long_visits") / F.col("long")) / (F.col("recent") + prior_days)
    rates = ports.crossJoin(F.broadcast(days)).select("PortId", rate.alias("rate"))

    # Whole weeks only, so that each weekday has had equally many days.
    weekdays = visits.filter(age <= long_days // 7 * 7).groupBy(F.weekday("day").alias("weekday")).agg(F.count("*").alias("n"))
    mean = weekdays.agg(F.avg("n").alias("mean"), F.var_samp("n").alias("spread"))
    # Counts of unrelated visits vary by their mean; only what exceeds that is a weekly pattern.
    weight = F.when(F.col("spread") > F.col("mean"), 1 - F.col("mean") / F.col("spread")).otherwise(0.0)
    index = weekdays.crossJoin(F.broadcast(mean)).select("weekday", (1 + weight * (F.col("n") / F.col("mean") - 1)).alias("index"))

    dates = F.explode(F.sequence(start, F.date_add(start, horizon - 1)))
    grid = rates.select("PortId", "rate", dates.alias("visit_date")).withColumn("weekday", F.weekday("visit_date"))
    return grid.join(F.broadcast(index), "weekday", "left").select(
        "PortId", "visit_date", (F.col("rate") * F.coalesce("index", F.lit(1.0))).alias("predicted_visits")
    )


def port_visit_anomalies(events: DataFrame, threshold: float = 3.5, accuracy: int = 10_000) -> DataFrame:
    visits = events.filter(
        (F.col("EventType") == "port_visit") & F.col("PortId").isNotNull() & (F.col("DurationHours") > 0)
    )
    daily = visits.groupBy("PortId", F.to_date("StartTime").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg(F.col("DurationHours").cast(T.DoubleType())).alias("mean_stay"),
    )
    last = daily.agg(F.max("visit_date").alias("last"))
    opened = daily.groupBy("PortId").agg(F.min("visit_date").alias("first")).crossJoin(F.broadcast(last))
    every_day = opened.select("PortId", F.explode(F.sequence("first", "last")).alias("visit_date"))
    daily = every_day.join(daily, ["PortId", "visit_date"], "left").fillna(0, ["visits"])
    medians = daily.groupBy("PortId").agg(
        F.percentile_approx("visits", 0.5, accuracy).alias("med_visits"),
        F.percentile_approx("mean_stay", 0.5, accuracy).alias("med_stay"),
    )
    spread = (
        daily.join(medians, "PortId")
        .groupBy("PortId")
        .agg(
            F.percentile_approx(F.abs(F.col("visits") - F.col("med_visits")), 0.5, accuracy).alias("mad_visits"),
            F.percentile_approx(F.abs(F.col("mean_stay") - F.col("med_stay")), 0.5, accuracy).alias("mad_stay"),
        )
    )
    # 1.4826 x MAD estimates the standard deviation for normally distributed data.
    scale = 1.4826
    scored = daily.join(medians, "PortId").join(spread, "PortId")
    # Most days of a small port are alike, and a port can have few days: counts then
    # spread by the square root of the median at least, stays by a quarter of it.
    visits_spread = F.greatest(F.col("mad_visits") * scale, F.sqrt(F.greatest("med_visits", F.lit(1))))
    stay_spread = F.greatest(F.col("mad_stay") * scale, F.col("med_stay") / 4)
    z_visits = F.try_divide(F.col("visits") - F.col("med_visits"), visits_spread)
    z_stay = F.try_divide(F.col("mean_stay") - F.col("med_stay"), stay_spread)
    flagged = scored.select(
        "PortId",
        "visit_date",
        "visits",
        "mean_stay",
        F.col("med_visits").cast(T.DoubleType()).alias("usual_visits"),
        F.col("med_stay").alias("usual_stay"),
        z_visits.cast(T.DoubleType()).alias("visits_score"),
        z_stay.cast(T.DoubleType()).alias("stay_score"),
    )
    reason = F.concat_ws(
        ",",
        F.when(F.abs(F.col("visits_score")) > threshold, F.lit("visits")),
        F.when(F.abs(F.col("stay_score")) > threshold, F.lit("stay")),
    )
    return flagged.withColumn("reason", reason).filter(F.col("reason") != "")


def export_growth_alerts(
    exports: DataFrame,
    by: list[str] = ("Category", "Market"),
    min_growth_percent: float = 25.0,
    min_volume: float = 10.0,
) -> DataFrame:
    sums = exports.groupBy(*by).agg(F.sum("Current_Week_Volume").alias("cur"), F.sum("Previous_Year_Volume").alias("prev"))
    growth = F.try_divide(
        ((F.col("cur") - F.col("prev")) * F.lit(100)).cast(T.DoubleType()), F.col("prev").cast(T.DoubleType())
    )
    # Without a previous volume there is no percentage, but the volume is new.
    new = (F.coalesce("prev", F.lit(0)) == 0) & (F.col("cur") > 0)
    fired = sums.filter(new | (growth >= F.lit(min_growth_percent)))
    small = F.col("cur") < F.lit(Decimal(str(min_volume)))
    severity = F.when(small, F.lit("Low")).when(new, F.lit("Medium")).when(growth >= 4 * min_growth_percent, F.lit("High")).when(
        growth >= 2 * min_growth_percent, F.lit("Medium")
    ).otherwise(F.lit("Low"))
    return fired.select(
        *by,
        F.col("cur").cast(T.DecimalType(28, 2)).alias("Total_Volume"),
        F.col("prev").cast(T.DecimalType(28, 2)).alias("Previous_Year_Volume"),
        growth.alias("growth_percent"),
        severity.alias("severity"),
        F.lit("ExportGrowthAlert").alias("alert"),
    )
