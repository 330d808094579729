"""The calendar dimension: one row per day with 25 descriptive columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = dt.date(1998, 1, 1)
CALENDAR_END = dt.date(2077, 12, 31)
# 1998-01-01 to 2077-12-31, both ends included.
CALENDAR_DAYS = (CALENDAR_END - CALENDAR_START).days + 1

# Names of the four quarters, first to fourth.
QUARTER_NAMES = ("First", "Second", "Third", "Fourth")


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day, column ``d``: ``start`` plus 0 to ``days - 1``."""
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))


def _day_suffix(day: Column) -> Column:
    suffix = (
        F.when(day.isin(1, 21, 31), "st")
        .when(day.isin(2, 22), "nd")
        .when(day.isin(3, 23), "rd")
        .otherwise("th")
    )
    return F.concat(day.cast("string"), suffix)


def calendar_columns(d: Column) -> list[Column]:
    """The 25 calendar columns of a date, in their stored order.

    Weeks start on Monday.  ``week_of_year`` and ``week_of_year_iso`` follow
    ISO 8601, so the label carries the ISO year (``2025-W01`` for
    2024-12-30) while ``year_actual`` is the calendar year.  ``week_of_month``
    counts days 1-7 as week 1 whatever their weekday.
    """
    day = F.dayofmonth(d)
    monday_offset = F.weekday(d)  # 0 = Monday ... 6 = Sunday
    quarter_start = F.trunc(d, "quarter")
    return [
        (F.year(d) * 10000 + F.month(d) * 100 + day).cast("int").alias("date_id"),
        d.alias("date_actual"),
        _day_suffix(day).alias("day_suffix"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        (F.floor((day - 1) / 7) + 1).cast("int").alias("week_of_month"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.format_string("%d-W%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d)).alias("week_of_year_iso"),
        F.month(d).cast("int").alias("month_actual"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_abbreviated"),
        F.quarter(d).cast("int").alias("quarter_actual"),
        F.element_at(F.array(*[F.lit(q) for q in QUARTER_NAMES]), F.quarter(d)).alias("quarter_name"),
        F.year(d).cast("int").alias("year_actual"),
        F.date_sub(d, monday_offset).alias("first_day_of_week"),
        F.date_add(d, 6 - monday_offset).alias("last_day_of_week"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        quarter_start.alias("first_day_of_quarter"),
        F.last_day(F.add_months(quarter_start, 2)).alias("last_day_of_quarter"),
        F.make_date(F.year(d), F.lit(1), F.lit(1)).alias("first_day_of_year"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("last_day_of_year"),
        F.date_format(d, "MMyyyy").alias("mmyyyy"),
        F.date_format(d, "MMddyyyy").alias("mmddyyyy"),
        F.when(monday_offset >= 5, "weekend").otherwise("weekday").alias("weekend_indr"),
    ]


def calendar_of(dates: DataFrame, column: str = "d") -> DataFrame:
    """The calendar rows of caller-supplied dates, one per distinct date, sorted.

    Unlike :func:`dim_date`, the input may repeat a date, so it is
    deduplicated first.
    """
    days = dates.select(F.col(column).cast("date").alias("d")).where(F.col("d").isNotNull()).distinct()
    return days.select(*calendar_columns(F.col("d"))).orderBy("date_id")


def dim_date(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    days: int = CALENDAR_DAYS,
    sort: bool = False,
) -> DataFrame:
    """The calendar dimension, optionally sorted by ``date_id`` for storage.

    The spine is unique by construction, so no distinct is needed.  Its size
    is fixed by ``days`` (29,220 rows by default), so joins may broadcast it,
    and sorting it in a single task costs less than a range shuffle.
    """
    calendar = date_spine(spark, start, days).select(*calendar_columns(F.col("d")))
    return calendar.coalesce(1).sortWithinPartitions("date_id") if sort else calendar
