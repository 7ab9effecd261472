"""Audits of the assumptions behind the KPIs: clamping, late entry, status and user identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    trunc,
    when,
)

from casemart.functions.kpis import CLOSED, fill_unknown, sum_or_zero
from casemart.operators.joins import lookup
from casemart.operators.quantiles import exact_percentiles, weighted_mean
from casemart.plans.star.issues import (
    enrich_issues,
    get_issues_with_resolution,
    snapshot_date,
)
from casemart.plans.star.people import extract_bronze_mentions
from casemart.plans.star.status import timed_events, with_event_log_summary
from casemart.sources.bronze import read_bronze
from casemart.sources.storage import materialize


def build_clamping_report(
    issues_with_resolution: DataFrame, as_of_date: Column
) -> DataFrame:
    """Count raw durations by sign and compute means with and without clamping, per issue type and measure."""
    raw_durations = issues_with_resolution.select(
        fill_unknown("issue_type"),
        datediff("identified_date", "occurred_date").alias("days_to_identify"),
        datediff("resolution_date", "identified_date").alias("days_to_resolve"),
        datediff(as_of_date, "identified_date").alias("issue_age_days"),
    )
    days = col("days")
    return (
        raw_durations.unpivot("issue_type", None, "measure_name", "days")
        .groupBy("issue_type", "measure_name")
        .agg(
            count_if(days.isNull()).alias("unknown_rows"),
            count_if(days < 0).alias("negative_rows"),
            count_if(days == 0).alias("zero_rows"),
            count_if(days > 0).alias("positive_rows"),
            F.min(days).alias("lowest_days"),
            avg(greatest(days, lit(0))).alias("mean_reported"),
            avg(when(days >= 0, days)).alias("mean_valid"),
        )
    )


def build_entry_lag_report(issues_with_resolution: DataFrame) -> DataFrame:
    """Summarize the lag in days from issue identification to creation, by creation month."""
    month = trunc("created_date", "month").alias("month_start")
    lags = issues_with_resolution.groupBy(
        month, datediff("created_date", "identified_date").alias("lag")
    ).agg(
        count("*").alias("frequency"),
        count_if(col("created_date") > col("resolution_date")).alias("late"),
    )
    lags = materialize(lags).filter(col("month_start").isNotNull())
    totals = lags.groupBy("month_start").agg(
        F.sum("frequency").alias("issues"),
        sum_or_zero(when(col("lag").isNotNull(), col("frequency"))).alias("lag_rows"),
        weighted_mean("lag").alias("mean_lag_days"),
        F.sum("late").alias("entered_after_resolution"),
    )
    percentiles = {"median_lag_days": 50, "p90_lag_days": 90}
    return totals.join(
        exact_percentiles(lags, ["month_start"], "lag", percentiles),
        "month_start",
        "left",
    ).select(
        "month_start",
        "issues",
        "lag_rows",
        "mean_lag_days",
        *percentiles,
        "entered_after_resolution",
    )


def find_conflicting_statuses(issues: DataFrame, events: DataFrame) -> DataFrame:
    """Find explicit statuses that contradict the event log and classify each conflict."""
    is_source_closed = col("source_status") == CLOSED
    is_log_closed = col("last_event_name") == CLOSED
    conflict_kind = (
        when(is_source_closed & col("resolution_ts").isNull(), "closed_without_event")
        .when(is_source_closed & ~is_log_closed, "closed_but_log_active")
        .when(~is_source_closed & is_log_closed, "open_but_log_closed")
    )
    return (
        with_event_log_summary(
            issues.filter(col("source_status").isNotNull()), timed_events(events)
        )
        .select(
            "issue_id",
            "source_status",
            conflict_kind.alias("conflict_kind"),
            "last_event_name",
            "last_event_ts",
        )
        .filter(col("conflict_kind").isNotNull())
        .distinct()
    )


def find_conflicting_identities(mentions: DataFrame) -> DataFrame:
    """Find user ids with multiple names, multiple emails or an email shared with another id."""
    identities = mentions.groupBy(
        col("source_user_id").alias("user_id"), "person_name", "email"
    ).count()
    identities = materialize(identities)
    emails = identities.groupBy("email").agg(
        (F.min("user_id") != F.max("user_id")).alias("is_shared")
    )
    return (
        lookup(identities, emails.filter("is_shared"), "email")
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("mentions"),
            count_distinct("person_name").alias("name_count"),
            count_distinct("email").alias("email_count"),
            count_distinct(when(col("is_shared"), col("email"))).alias(
                "shared_email_count"
            ),
        )
        .filter(
            (col("name_count") > 1)
            | (col("email_count") > 1)
            | (col("shared_email_count") > 0)
        )
    )


def clamped_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many null or negative durations the fact table clamps to zero, and the effect on the means."""
    bronze = read_bronze(spark, data_dir)
    return build_clamping_report(
        get_issues_with_resolution(bronze), snapshot_date(enrich_issues(bronze.issues))
    )


def entry_lag_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly lag from identification to tracker entry, and count issues entered after resolution."""
    return build_entry_lag_report(
        get_issues_with_resolution(read_bronze(spark, data_dir))
    )


def status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issues whose explicit status and event log disagree on whether they are closed."""
    bronze = read_bronze(spark, data_dir)
    return find_conflicting_statuses(bronze.issues, bronze.events)


def person_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user ids that violate the assumption of one stable identity per id."""
    return find_conflicting_identities(
        extract_bronze_mentions(read_bronze(spark, data_dir))
    )
