"""The date dimension: one row per day with calendar attributes and fixed holidays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.dates import key_from_date

# Fixed-date holidays recognised by the calendar, the same every year: (month, day, name).
HOLIDAYS = [
    (1, 14, "Makar Sankranti"),
    (1, 26, "Republic Day"),
    (3, 8, "Holi"),
    (8, 15, "Independence Day"),
    (10, 2, "Gandhi Jayanti"),
    (10, 22, "Dussehra"),
    (11, 12, "Diwali"),
    (12, 25, "Christmas"),
]

CALENDAR_START = "2020-01-01"
CALENDAR_END = "2024-12-31"

CALENDAR_SCHEMA = ("date_id int, full_date date, day int, month int, year int, quarter int, "
                   "month_name string, day_name string, is_weekend boolean, is_holiday boolean, "
                   "holiday_name string")


def holiday_name(date: Column, holidays=HOLIDAYS) -> Column:
    expr = F.lit(None).cast("string")
    for month, day, name in reversed(holidays):
        expr = F.when((F.month(date) == month) & (F.dayofmonth(date) == day), F.lit(name)).otherwise(expr)
    return expr


def calendar_columns(df: DataFrame, date_col: str = "full_date", holidays=HOLIDAYS) -> DataFrame:
    """Derive every date-dimension column from one date column."""
    d = F.col(date_col)
    name = holiday_name(d, holidays)
    return df.select(
        key_from_date(d).alias("date_id"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        name.isNotNull().alias("is_holiday"),
        name.alias("holiday_name"),
    )


def build_calendar(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
                   holidays=HOLIDAYS) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("full_date"))
    return calendar_columns(days, "full_date", holidays)
