"""Monthly visit forecasts per hospital, with ranges as wide as past forecasts were wrong."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.dates import date_from_key
from clinicflow.operators.scalars import with_scalars

#: Share of months that a range is meant to hold, and half its width in deviations while no year is there to learn from.
COVERAGE = 0.8
NORMAL_WIDTH = 1.2816

#: Weights of the same month a year earlier that are tried against the yearly level.
OWN_SEASON = [0.0, 0.25, 0.5, 0.75, 1.0]


def monthly_visits(visits: DataFrame, start: dt.date) -> DataFrame:
    """Visits per hospital and month: ``early`` known a year before ``start``, ``known`` by then, and ``actual``."""
    def loaded_before(day: dt.date):
        return F.count_if(F.col("created_at") < F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)))

    once = visits.select("visit_id", "hospital_id", "visit_date_id", "created_at").distinct()
    day = date_from_key(F.col("visit_date_id"))
    return (once.withColumn("month", F.trunc(day, "month")).where("month is not null and hospital_id is not null")
            .groupBy("hospital_id", "month")
            .agg(loaded_before(start.replace(year=start.year - 1)).alias("early"), loaded_before(start).alias("known"),
                 F.count("*").alias("actual")))


def _days(month: str):
    return F.day(F.last_day(month))


def project(months: DataFrame, known: str, start: dt.date) -> DataFrame:
    """``(hospital_id, month, level, own)`` for the twelve months from ``start``, by the counts in ``known``.

    ``level`` is the hospital's visits a day over the last year, or since its first month if later, times
    the month's days and the season that all hospitals share. ``own`` is its same month a year earlier.
    """
    first = F.lit(start)
    past = months.where((F.col("month") < first) & (F.col(known) > 0)).select("hospital_id", "month", F.col(known).alias("n"))
    # Twelve rows: how much busier a day of each calendar month is than the average one.
    daily = (past.where(F.col("month") >= F.add_months(first, -36)).groupBy("month").agg(F.sum("n").alias("n"))
             .groupBy(F.month("month").alias("of_year")).agg((F.sum("n") / F.sum(_days("month"))).alias("rate")))
    season = with_scalars(daily, daily.agg(F.avg("rate").alias("mean"))).select("of_year", (F.col("rate") / F.col("mean")).alias("season"))
    year_ago = F.add_months(first, -12)
    recent = F.when(F.col("month") >= year_ago, F.col("n"))
    levels = months.where(F.col(known) > 0).select("hospital_id").distinct().join(
        past.groupBy("hospital_id").agg(
            (F.coalesce(F.sum(recent), F.lit(0)) / F.date_diff(first, F.greatest(F.min("month"), year_ago))).alias("rate")),
        "hospital_id", "left")
    ahead = levels.withColumn("month", F.explode(F.sequence(first, F.add_months(first, 11), F.expr("interval 1 month"))))
    before = past.select("hospital_id", F.add_months("month", 12).alias("month"), F.col("n").alias("own"))
    return (ahead.withColumn("of_year", F.month("month")).join(F.broadcast(season), "of_year", "left")
            .join(before, ["hospital_id", "month"], "left")
            .select("hospital_id", "month", F.coalesce("own", F.lit(0)).cast("double").alias("own"),
                    (F.coalesce("rate", F.lit(0.0)) * _days("month") * F.coalesce("season", F.lit(1.0))).alias("level")))


def _blend(weight: float):
    return F.col("level") * (1 - weight) + F.col("own") * weight


def _deviation(forecast):
    """The deviation of a count around its forecast; the half keeps it above zero."""
    return F.sqrt(forecast + 0.5)


def forecast_visits(visits: DataFrame, start: dt.date) -> DataFrame:
    """``(hospital_id, month, forecast, low, high, actual)`` for the twelve months from ``start``, a month's first day.

    Only visits loaded before ``start`` count, except in ``actual``. The year before is forecast in the
    same way from what was known when it began. Its errors choose how far to trust a hospital's own
    season, and how wide a range holds ``COVERAGE`` of the months. Both are single numbers, so a
    hospital with few visits gets a range that many hospitals have tested.
    """
    months = monthly_visits(visits, start).checkpoint()
    known = months.select("hospital_id", "month", "known", "actual")
    tested = (project(months, "early", start.replace(year=start.year - 1))
              .join(known, ["hospital_id", "month"], "left").withColumn("n", F.coalesce("known", F.lit(0))).checkpoint())
    errors = tested.agg(*(F.sum(F.abs(F.col("n") - _blend(w))).alias(str(w)) for w in OWN_SEASON)).first()
    weight = min(OWN_SEASON, key=lambda w: (errors[str(w)] or 0.0, w))
    miss = F.abs(F.col("n") - _blend(weight)) / _deviation(_blend(weight))
    width = tested.agg(F.percentile_approx(miss, COVERAGE, 10_000)).first()[0] or NORMAL_WIDTH
    forecast = F.col("forecast")
    return (project(months, "known", start).withColumn("forecast", _blend(weight))
            .join(known, ["hospital_id", "month"], "left")
            .select("hospital_id", "month", "forecast", F.greatest(F.lit(0.0), forecast - width * _deviation(forecast)).alias("low"),
                    (forecast + width * _deviation(forecast)).alias("high"), F.coalesce("actual", F.lit(0)).alias("actual")))
