"""The date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    dayofmonth,
    explode,
    greatest,
    least,
    lit,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

from casemart.functions.kpis import UNKNOWN_DATE
from casemart.functions.timetext import date_key
from casemart.operators.calendar import days_between
from casemart.plans.star.issues import get_issues_with_resolution
from casemart.sources.bronze import read_bronze

_FACT_DATE_COLUMNS = (
    "created_date",
    "occurred_date",
    "identified_date",
    "resolution_date",
)


def build_date_dimension(issues_with_resolution: DataFrame) -> DataFrame:
    """Build one row per day from the earliest to the latest issue date, plus the `UNKNOWN_DATE` sentinel."""
    date_range = days_between(
        F.min(least(*_FACT_DATE_COLUMNS)), F.max(greatest(*_FACT_DATE_COLUMNS))
    )
    days = array_union(
        coalesce(date_range, array()), array(lit(UNKNOWN_DATE).cast("date"))
    )
    day = col("calendar_date")
    return (
        issues_with_resolution.agg(days.alias("days"))
        .select(explode("days").alias("calendar_date"))
        .select(
            date_key(day).alias("date_key"),
            day,
            year(day).alias("year_no"),
            quarter(day).alias("quarter_no"),
            month(day).alias("month_no"),
            dayofmonth(day).alias("day_no"),
            weekofyear(day).alias("iso_week"),
            (weekday(day) + 1).alias("iso_weekday"),
            (weekday(day) >= 5).alias("is_weekend"),
        )
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contiguous calendar covering every date in the issue fact, plus the default date key."""
    return build_date_dimension(
        get_issues_with_resolution(read_bronze(spark, data_dir))
    )
