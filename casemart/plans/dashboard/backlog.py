"""Volume metrics: backlog over time.

Each issue contributes +1 on the day it enters the backlog and -1 on the day it leaves. Running totals
of these deltas give the daily backlog without joining issues to a calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from casemart.functions.kpis import AGE_BUCKETS, AgeBucket, fill_unknown
from casemart.operators.calendar import month_ends_between, compute_running_totals
from casemart.operators.rows import filter_not_null
from casemart.plans.star.departments import join_departments
from casemart.plans.star.issues import (
    enrich_issues,
    get_issues_with_resolution,
    snapshot_date,
)
from casemart.sources.bronze import read_bronze
from casemart.sources.storage import materialize


def _get_backlog_intervals(issues_with_resolution: DataFrame) -> DataFrame:
    """Return issues that have a creation date, with their backlog exit date in `left` (null while open)."""
    exit_date = when(~col("is_open"), greatest("created_date", "resolution_date"))
    return filter_not_null(issues_with_resolution, "created_date").withColumn(
        "left", exit_date
    )


def _backlog_delta(day: Column, delta: int, **labels: Column) -> Column:
    fields = {"day": day, "change": lit(delta), **labels}
    return struct(*(value.alias(name) for name, value in fields.items()))


def compute_daily_backlog(issues_with_resolution: DataFrame) -> DataFrame:
    """Compute daily opened, closed and backlog counts per type, from the first to the last creation date."""
    deltas = _get_backlog_intervals(issues_with_resolution).select(
        fill_unknown("issue_type"),
        inline(
            array(
                _backlog_delta(col("created_date"), 1), _backlog_delta(col("left"), -1)
            )
        ),
    )
    daily_deltas = materialize(
        deltas.filter(col("day").isNotNull())
        .groupBy("issue_type", "day")
        .agg(
            count_if(col("change") > 0).alias("opened"), F.sum("change").alias("change")
        )
    )
    creation_days = daily_deltas.filter(col("opened") > 0)
    first_day = creation_days.agg(F.min("day")).scalar()
    last_day = creation_days.agg(F.max("day")).scalar()
    # Zero-fill types that first appear later so that every series starts on the first day.
    late_types = (
        daily_deltas.groupBy("issue_type")
        .agg(F.min("day").alias("day"))
        .filter(col("day") > first_day)
    )
    padded_deltas = daily_deltas.union(
        late_types.select("issue_type", first_day, lit(0), lit(0))
    )

    def zero_fill_gaps(count: Column) -> Column:
        return when(col("calendar_date") == col("day"), count).otherwise(0)

    return compute_running_totals(padded_deltas, ["issue_type"], last_day).select(
        "calendar_date",
        "issue_type",
        zero_fill_gaps(col("opened")).alias("opened"),
        zero_fill_gaps(col("opened") - col("change")).alias("closed"),
        col("level").alias("backlog"),
    )


def _bucket_boundaries(buckets: Sequence[AgeBucket]) -> list[Column]:
    """Return the date an issue enters each age bucket, followed by its backlog exit date (null while open)."""
    entry_date = col("created_date")
    exit_date = col("left")
    identified_date = col("identified_date")
    # If the age is unknown, every bounded bucket ends on the entry date, so the issue falls in the last bucket.
    bucket_ends = [
        greatest(date_add(identified_date, bucket.max_days + 1), entry_date)
        for bucket in buckets[:-1]
    ]
    return [entry_date, *(least(day, exit_date) for day in bucket_ends), exit_date]


def compute_month_end_aging(
    issues_with_resolution: DataFrame,
    departments: DataFrame,
    as_of_date: Column,
    buckets: Sequence[AgeBucket] = AGE_BUCKETS,
) -> DataFrame:
    """Compute each department's backlog by age bucket at every month end up to `as_of_date`."""
    boundaries = [
        F.last_day(day).alias(f"border_{index}")
        for index, day in enumerate(_bucket_boundaries(buckets))
    ]
    interval_counts = (
        _get_backlog_intervals(issues_with_resolution)
        .groupBy("issue_id", *boundaries)
        .agg(F.count("*").alias("stays"))
    )
    deltas = [
        _backlog_delta(
            col(f"border_{boundary_index}"), delta, age_bucket=lit(bucket.label)
        )
        for index, bucket in enumerate(buckets)
        for boundary_index, delta in ((index, 1), (index + 1, -1))
    ]
    group_cols = ["department_name", "age_bucket"]
    monthly_deltas = (
        join_departments(interval_counts, departments)
        .select("department_name", "stays", inline(array(*deltas)))
        .filter(col("day").isNotNull())
        .groupBy(*group_cols, "day")
        .agg(F.sum(col("change") * col("stays")).alias("change"))
    )
    return (
        compute_running_totals(
            monthly_deltas, group_cols, as_of_date, month_ends_between
        )
        .filter(col("level") > 0)
        .select(
            col("calendar_date").alias("month_end"),
            *group_cols,
            col("level").alias("backlog"),
        )
    )


def backlog_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opened, closed and backlog counts per calendar day and issue type."""
    return compute_daily_backlog(
        get_issues_with_resolution(read_bronze(spark, data_dir))
    )


def backlog_aging_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of each department's backlog by age bucket."""
    bronze = read_bronze(spark, data_dir)
    return compute_month_end_aging(
        get_issues_with_resolution(bronze),
        bronze.departments,
        snapshot_date(enrich_issues(bronze.issues)),
    )
