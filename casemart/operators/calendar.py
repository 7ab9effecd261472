"""Calendar time series, computed from daily totals instead of range joins.

After daily aggregation, a group has at most one row per calendar day regardless of its input
size, so the window partitions here stay small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    last_day,
    lead,
    least,
    lit,
    month,
    sequence,
    transform,
    unix_date,
    when,
    year,
)


def days_between(first: Column | str, last: Column | str) -> Column:
    """Return an array of the dates from `first` to `last` inclusive, or null if there are none."""
    start, end = unix_date(first), unix_date(last)
    return transform(
        when(start <= end, sequence(start, end)), lambda day: date_from_unix_date(day)
    )


def month_ends_between(first: Column | str, last: Column | str) -> Column:
    """Return an array of the month-end dates from `first` to `last` inclusive, or null if there are none."""
    end_exclusive = date_add(last, 1)
    num_months = (
        (year(end_exclusive) - year(first)) * 12 + month(end_exclusive) - month(first)
    )
    offsets = when(num_months > 0, sequence(lit(0), num_months - 1))
    return transform(offsets, lambda offset: last_day(add_months(first, offset)))


def compute_running_totals(
    deltas: DataFrame,
    group_cols: Sequence[str],
    end_date: Column,
    dates_fn: Callable[[str, str], Column] = days_between,
) -> DataFrame:
    """Compute running totals with one row per group and date, from the group's first change to `end_date`.

    `deltas` has one row per group and `day`, with the net `change`. Each row is forward-filled over every
    `calendar_date` from `dates_fn` until the group's next change, with the running total as `level`.
    """
    window = Window.partitionBy(*group_cols).orderBy("day")
    totals = deltas.withColumns(
        {"level": F.sum("change").over(window), "_next": lead("day").over(window)}
    )
    intervals = totals.withColumn("_until", least(date_sub("_next", 1), end_date))
    return intervals.withColumn(
        "calendar_date", explode(dates_fn("day", "_until"))
    ).drop("_next", "_until")


def compute_trailing_sums(
    daily_totals: DataFrame, window_days: int, measures: Sequence[str]
) -> DataFrame:
    """Fill date gaps in a series with one row per `calendar_date`, and add its trailing sums.

    Each measure is 0 on missing dates; `trailing_<measure>` covers the last `window_days` days.
    """
    date_range = daily_totals.agg(
        days_between(F.min("calendar_date"), F.max("calendar_date")).alias("_span")
    )
    date_spine = date_range.select(explode("_span").alias("calendar_date"))
    exploded = daily_totals.withColumn(
        "_age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    sums = exploded.groupBy(
        date_add("calendar_date", "_age").alias("calendar_date")
    ).agg(
        *(F.sum(when(col("_age") == 0, col(name))).alias(name) for name in measures),
        *(F.sum(name).alias(f"trailing_{name}") for name in measures),
    )
    return date_spine.join(sums, "calendar_date", "left").fillna(0)
