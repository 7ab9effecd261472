"""Issue state history reconstructed from the event log.

An issue's trace is its distinct (timestamp, name) entries sorted by those fields, excluding events without
a name or a parseable timestamp. A monitoring account can skew the data so that one trace holds a third
of the log, so traces use `Sequences` and are never collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, stack, when

from casemart.functions.kpis import CLOSED, status_or_default, sum_or_zero
from casemart.functions.timetext import elapsed_days, parse_timestamp, utc_date
from casemart.operators.calendar import compute_running_totals
from casemart.operators.quantiles import (
    exact_percentiles,
    build_histogram,
    weighted_mean,
)
from casemart.operators.sequences import Sequences
from casemart.plans.star.departments import join_departments
from casemart.plans.star.issues import enrich_issues, snapshot_date, with_age
from casemart.plans.star.status import timed_events, with_event_log_summary
from casemart.sources.bronze import read_bronze
from casemart.sources.storage import materialize

LOOK_BACK_DAYS = 180


def build_traces(events: DataFrame) -> Sequences:
    """Build each issue's trace, with the columns `issue_id`, `event_ts` and `event_name`."""
    entries = events.select(
        "issue_id", parse_timestamp("event_timestamp").alias("event_ts"), "event_name"
    )
    return Sequences.of(entries, ["issue_id"], ["event_ts", "event_name"])


def link_trace_entries(events: DataFrame) -> DataFrame:
    """Return all trace entries with `is_first`, `is_last`, `previous_event_ts` and `previous_event_name`."""
    return build_traces(events).rows()


def build_state_periods(events: DataFrame) -> DataFrame:
    """Return one period per run of consecutive entries with the same name; each issue's last is open-ended."""
    periods = build_traces(events).runs("event_name").numbered("event_ts")
    return periods.select(
        "issue_id",
        col("position").alias("period_no"),
        col("event_name").alias("state_name"),
        col("event_ts").alias("valid_from"),
        col("following").alias("valid_to"),
        elapsed_days("event_ts", "following").alias("days_in_state"),
    )


def get_states_as_of(
    enriched_issues: DataFrame, events: DataFrame, as_of_date: Column
) -> DataFrame:
    """Return the state, resolution and age of issues created by `as_of_date`, using events through that day."""
    history = timed_events(events).filter(utc_date("event_ts") <= as_of_date)
    state = status_or_default("last_event_name")
    snapshot = with_event_log_summary(
        enriched_issues.filter(col("created_date") <= as_of_date), history
    ).withColumns(
        {
            "as_of_date": as_of_date,
            "state_name": state,
            "is_open": state != CLOSED,
            "resolution_date": utc_date("resolution_ts"),
        }
    )
    return with_age(snapshot, col("as_of_date")).select(
        "issue_id",
        "as_of_date",
        "state_name",
        "resolution_date",
        "issue_age_days",
        "age_bucket",
    )


def compute_cumulative_flow(events: DataFrame) -> DataFrame:
    """Count the issues in each state at the end of every day.

    Each entry contributes +1 to its state and -1 to the previous state, so states that an
    issue enters and leaves on the same day net to zero.
    """
    deltas = stack(lit(2), "event_name", lit(1), "previous_event_name", lit(-1)).alias(
        "state_name", "change"
    )
    daily_deltas = materialize(
        link_trace_entries(events)
        .select(utc_date("event_ts").alias("day"), deltas)
        .filter(col("state_name").isNotNull())
        .groupBy("state_name", "day")
        .agg(F.sum("change").alias("change"))
    )
    return (
        compute_running_totals(
            daily_deltas, ["state_name"], daily_deltas.agg(F.max("day")).scalar()
        )
        .filter(col("level") > 0)
        .select("calendar_date", "state_name", col("level").alias("issues"))
    )


def compute_waiting_times(periods: DataFrame, departments: DataFrame) -> DataFrame:
    """Compute the mean, exact median and 90th percentile duration of completed periods per department and state."""
    keys = ["department_name", "state_name"]
    duration = col("days_in_state")
    histogram = build_histogram(
        join_departments(periods, departments), keys, "days_in_state"
    )
    totals = histogram.groupBy(keys).agg(
        sum_or_zero(when(duration.isNotNull(), col("frequency"))).alias(
            "ended_periods"
        ),
        sum_or_zero(when(duration.isNull(), col("frequency"))).alias("running_periods"),
        weighted_mean("days_in_state").alias("mean_days"),
    )
    percentiles = exact_percentiles(
        histogram, keys, "days_in_state", {"median_days": 50, "p90_days": 90}
    )
    return totals.join(percentiles.drop("value_count"), keys, "left")


def issue_state_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's history as consecutive state periods without gaps or overlaps."""
    return build_state_periods(read_bronze(spark, data_dir).events)


def issue_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's state, resolution and age as of 180 days before the snapshot date."""
    bronze = read_bronze(spark, data_dir)
    enriched_issues = enrich_issues(bronze.issues)
    return get_states_as_of(
        enriched_issues,
        bronze.events,
        date_sub(snapshot_date(enriched_issues), LOOK_BACK_DAYS),
    )


def daily_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day issue counts per state for a cumulative flow diagram."""
    return compute_cumulative_flow(read_bronze(spark, data_dir).events)


def time_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long issues spend in each state, per department, to identify bottlenecks."""
    bronze = read_bronze(spark, data_dir)
    return compute_waiting_times(build_state_periods(bronze.events), bronze.departments)
