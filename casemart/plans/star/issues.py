"""The issue fact table and reusable transformations for reports that need only some of its columns.

Durations are based on the identified date rather than the created date, because issues are often
entered long after they are identified. Ages are relative to the snapshot date (the latest created
date in the data), so report results do not depend on the run date.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    lit,
    md5,
    transform,
)

from casemart.functions import kpis
from casemart.functions.timetext import date_key, parse_date
from casemart.operators.joins import broadcast_stored_if_small, lookup
from casemart.operators.keys import dense_key
from casemart.operators.rows import union_all
from casemart.plans.star.people import person_keys
from casemart.plans.star.status import timed_events, with_event_log_summary
from casemart.session import run_concurrently
from casemart.sources.bronze import Bronze, read_bronze

FACT_COLUMNS = (
    "issue_key",
    "issue_id",
    "modified_by_person_key",
    "created_date",
    "occurred_date",
    "identified_date",
    "resolution_date",
    "created_date_key",
    "title",
    "issue_type",
    "current_status",
    "is_external_issue",
    "impacts_customer",
    "owner_count",
    "days_to_identify",
    "days_to_resolve",
    "issue_age_days",
    "is_open",
    "is_orphaned",
    "age_bucket",
)

# Schema of the upserted fact table. Ages depend on the snapshot date, so they are computed on read.
STORED_FACT_SCHEMA = """
    issue_id string, modified_by_user_id string, created_date date, occurred_date date, identified_date date,
    resolution_date date, title string, issue_type string, current_status string, is_external_issue boolean,
    impacts_customer boolean, owner_count bigint, days_to_identify int, days_to_resolve int, is_open boolean"""

# Issue columns reported by the upsert jobs.
SUMMARY_COLUMNS = (
    "title",
    "issue_type",
    "current_status",
    "created_date",
    "identified_date",
    "resolution_date",
    "owner_count",
    "days_to_identify",
    "days_to_resolve",
    "issue_age_days",
    "is_open",
    "age_bucket",
)

_DATE_SOURCE_COLUMNS = {
    "created_date": "created_at",
    "occurred_date": "date_occurred",
    "identified_date": "date_identified",
}


@dataclass(frozen=True)
class FactOptions:
    """Options that override the standard definitions of the issue fact table.

    snapshot: compute ages as of this date instead of the latest created date.
    unknown_as_zero: report a duration as 0 instead of null when one of its dates is missing.
    status_from_events: fill a missing status from the last event before falling back to the default.
    distinct_owners: count distinct non-null user IDs instead of owner rows.
    epoch_seconds: also parse ten-digit timestamps as epoch seconds.
    """

    snapshot: date | None = None
    unknown_as_zero: bool = True
    status_from_events: bool = False
    distinct_owners: bool = False
    epoch_seconds: bool = False


STANDARD_OPTIONS = FactOptions()
STRICT_OPTIONS = FactOptions(
    unknown_as_zero=False, status_from_events=True, distinct_owners=True
)


def enrich_issues(
    issues: DataFrame, options: FactOptions = STANDARD_OPTIONS
) -> DataFrame:
    """Parse the dates and normalize the title of each bronze issue, and derive its status and `days_to_identify`."""
    dates = {
        name: parse_date(source, epoch_seconds=options.epoch_seconds)
        for name, source in _DATE_SOURCE_COLUMNS.items()
    }
    status = kpis.status_or_default("source_status")
    days_to_identify = kpis.clamped_days(
        "occurred_date", "identified_date", unknown_as_zero=options.unknown_as_zero
    )
    return (
        issues.withColumns(
            {**dates, "current_status": status, "is_open": status != kpis.CLOSED}
        )
        .withColumns(
            {
                "title": kpis.normalize_dashes("title"),
                "days_to_identify": days_to_identify,
            }
        )
        .drop(*_DATE_SOURCE_COLUMNS.values())
    )


def snapshot_date(enriched_issues: DataFrame) -> Column:
    """Return the latest `created_date` as a scalar subquery."""
    return enriched_issues.agg(F.max("created_date")).scalar()


def _with_days_to_resolve(
    df: DataFrame, options: FactOptions = STANDARD_OPTIONS
) -> DataFrame:
    days = kpis.clamped_days(
        "identified_date", "resolution_date", unknown_as_zero=options.unknown_as_zero
    )
    return df.withColumn("days_to_resolve", days)


def with_activity(
    enriched_issues: DataFrame,
    *,
    events: DataFrame | None = None,
    owners: DataFrame | None = None,
    options: FactOptions = STANDARD_OPTIONS,
) -> DataFrame:
    """Add per-issue measures from the given child tables, using a single aggregation and join.

    `events` adds `resolution_date` (the date of the last close event, regardless of current status)
    and `days_to_resolve`. `owners` adds `owner_count` and `is_orphaned`.
    """
    child_dfs, measures = [], []
    if events is not None:
        close_date = parse_date("event_timestamp", epoch_seconds=options.epoch_seconds)
        close_events = events.filter(col("event_name") == kpis.CLOSED)
        child_dfs.append(close_events.select("issue_id", close_date.alias("closed")))
        measures.append(F.max("closed").alias("resolution_date"))
    if owners is not None:
        owner_rows = (
            owners.select("issue_id", "user_id").dropna().distinct()
            if options.distinct_owners
            else owners
        )
        child_dfs.append(owner_rows.select("issue_id", lit(True).alias("owner")))
        measures.append(count("owner").alias("owner_count"))
    df = lookup(
        enriched_issues,
        union_all(child_dfs).groupBy("issue_id").agg(*measures),
        "issue_id",
    )
    if owners is not None:
        owner_count = coalesce("owner_count", lit(0))
        df = df.withColumns(
            {"owner_count": owner_count, "is_orphaned": owner_count == 0}
        )
    return df if events is None else _with_days_to_resolve(df, options)


def with_age(
    enriched_issues: DataFrame,
    snapshot: Column,
    options: FactOptions = STANDARD_OPTIONS,
) -> DataFrame:
    """Add `issue_age_days` and `age_bucket` as of the snapshot date."""
    return enriched_issues.withColumns(
        {
            "issue_age_days": kpis.clamped_days(
                "identified_date", snapshot, unknown_as_zero=options.unknown_as_zero
            ),
            "age_bucket": kpis.age_bucket(
                col("is_open"), datediff(snapshot, "identified_date")
            ),
        }
    )


def with_current_age(enriched_issues: DataFrame) -> DataFrame:
    """Apply `with_age` using the input's latest `created_date` as the snapshot date."""
    return with_age(enriched_issues, snapshot_date(enriched_issues))


def enrich_nested_issues(issues: DataFrame) -> DataFrame:
    """Apply `enrich_issues` and derive the resolution and owner count from the nested `events` and `owners` arrays."""
    close_events = F.filter("events", lambda event: event["event"] == kpis.CLOSED)
    measures = {
        "resolution_date": array_max(
            transform(close_events, lambda event: parse_date(event["timestamp"]))
        ),
        "owner_count": coalesce(array_size("owners"), lit(0)).cast("bigint"),
    }
    return _with_days_to_resolve(
        enrich_issues(issues).withColumns(measures).drop("events", "owners")
    )


def get_issues_with_resolution(bronze: Bronze) -> DataFrame:
    """Return all enriched issues with their resolution columns, for the velocity reports."""
    return with_activity(enrich_issues(bronze.issues), events=bronze.events)


def get_issues_with_age(bronze: Bronze) -> DataFrame:
    """Return all enriched issues with their age columns, for the risk and capacity reports."""
    return with_current_age(enrich_issues(bronze.issues))


def is_resolved() -> Column:
    """Return a predicate on `get_issues_with_resolution` rows: closed, with identified and resolution dates set."""
    return (
        ~col("is_open")
        & col("identified_date").isNotNull()
        & col("resolution_date").isNotNull()
    )


def measured_issues(
    bronze: Bronze, options: FactOptions = STANDARD_OPTIONS
) -> DataFrame:
    """Return one row per bronze issue row, with its `issue_key` and all fact measures."""
    issues = bronze.issues.drop("details", "modified_by_name", "modified_by_email")
    # Break ties between duplicate IDs with a content hash so that surrogate keys are deterministic.
    issues = issues.withColumn("content", md5(concat_ws("|", *issues.columns)))
    if options.status_from_events:
        joined = with_event_log_summary(
            issues, timed_events(bronze.events, epoch_seconds=options.epoch_seconds)
        )
        status = coalesce("source_status", "last_event_name")
        issues = joined.withColumn("source_status", status).select(issues.columns)
    keyed_issues = enrich_issues(
        dense_key(issues, ["issue_id", "content"], "issue_key").drop("content"), options
    )
    issues_with_activity = with_activity(
        keyed_issues, events=bronze.events, owners=bronze.owners, options=options
    )
    snapshot = (
        lit(options.snapshot)
        if options.snapshot
        else snapshot_date(enrich_issues(bronze.issues, options))
    )
    return with_age(issues_with_activity, snapshot, options)


def build_issue_fact(measured: DataFrame, people: DataFrame) -> DataFrame:
    """Add the person and date foreign keys to the output of `measured_issues` and select `FACT_COLUMNS`."""
    modifiers = people.select("source_user_id", "person_key").toDF(
        "modified_by_user_id", "modified_by_person_key"
    )
    return (
        lookup(measured, broadcast_stored_if_small(modifiers), "modified_by_user_id")
        .withColumn(
            "created_date_key",
            coalesce(date_key("created_date"), lit(kpis.UNKNOWN_DATE_KEY)),
        )
        .select(*FACT_COLUMNS)
    )


def fct_issues(
    spark: SparkSession, data_dir: str, options: FactOptions = STANDARD_OPTIONS
) -> DataFrame:
    """Build the issue fact table: UTC dates, resolution from the event log, owner counts, durations and ages."""
    bronze = read_bronze(spark, data_dir)
    actions = {
        "measured": partial(measured_issues, bronze, options),
        "people": partial(person_keys, bronze),
    }
    return build_issue_fact(**run_concurrently(actions))


def fct_issues_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the issue fact table for analysts: null unknown durations, event log status fallback, distinct owners."""
    return fct_issues(spark, data_dir, STRICT_OPTIONS)
