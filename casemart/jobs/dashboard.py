"""Final pipeline stage: build the tables for the operations dashboard."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    lit,
    struct,
    unix_date,
)

from casemart.functions.kpis import CRITICAL_BUCKET
from casemart.operators.joins import lookup
from casemart.plans.dashboard.backlog import compute_daily_backlog
from casemart.plans.dashboard.capacity import (
    get_issue_owner_pairs,
    compute_person_workload,
)
from casemart.plans.dashboard.risk import build_risk_summary
from casemart.plans.dashboard.velocity import compute_velocity_by_type
from casemart.plans.star.dates import build_date_dimension
from casemart.plans.star.issues import (
    STANDARD_OPTIONS,
    FactOptions,
    enrich_issues,
    with_activity,
    with_age,
)
from casemart.plans.star.people import union_owners_and_contributors, person_dimension
from casemart.session import run_concurrently
from casemart.sources.bronze import read_bronze_permissive
from casemart.sources.storage import stage, new_work_folder
from casemart.sources.tables import read_table_as_stored, write_table

HEADLINE_TABLE = "headline"

_UNUSED_COLUMNS = (
    "title",
    "details",
    "source_status",
    "modified_by_user_id",
    "modified_by_name",
    "modified_by_email",
)


def compute_headline_kpis(
    issues_df: DataFrame, owners_df: DataFrame, snapshot_date: Column
) -> DataFrame:
    """Compute one row of risk, velocity and capacity KPIs from issues with activity and age columns."""
    is_open = col("is_open")
    open_ids_df = issues_df.filter(is_open).select("issue_id").distinct()
    workload_df = (
        lookup(get_issue_owner_pairs(owners_df), open_ids_df, "issue_id", "left_semi")
        .groupBy("user_id")
        .count()
    )
    capacity = struct(
        count("*").alias("busy_owners"),
        coalesce(F.max("count"), lit(0)).alias("max_owner_load"),
    )
    kpis_df = issues_df.agg(
        snapshot_date.alias("snapshot_date"),
        count("*").alias("issues"),
        count_if(is_open).alias("open_issues"),
        count_if(col("age_bucket") == CRITICAL_BUCKET).alias("critical_open"),
        count_if(is_open & col("is_orphaned")).alias("orphaned_open"),
        count_if(is_open & col("impacts_customer")).alias("customer_impact_open"),
        avg("days_to_identify").alias("mtti_days"),
        avg("days_to_resolve").alias("mttr_days"),
    )
    return kpis_df.withColumn("capacity", workload_df.agg(capacity).scalar()).select(
        *kpis_df.columns, "capacity.*"
    )


def run_dashboard_refresh(
    spark: SparkSession,
    bronze_dir: str,
    dashboard_dir: str,
    options: FactOptions = STANDARD_OPTIONS,
) -> dict[str, int]:
    """Rebuild the dashboard's date, velocity, volume, risk, capacity and headline tables.

    The issue measures and snapshot date are computed once to keep the tables consistent.
    Returns the row count of each table.
    """
    bronze = read_bronze_permissive(spark, bronze_dir)
    enriched_df = enrich_issues(bronze.issues, options).drop(*_UNUSED_COLUMNS)
    activity_df = stage(
        with_activity(
            enriched_df, events=bronze.events, owners=bronze.owners, options=options
        )
    )
    max_created_day = activity_df.agg(unix_date(F.max("created_date"))).first()[0]
    snapshot_date = (
        lit(options.snapshot)
        if options.snapshot
        else date_from_unix_date(lit(max_created_day))
    )
    issues_df = with_age(activity_df, snapshot_date, options)
    builders = {
        "dim_date": lambda: build_date_dimension(issues_df),
        "mtti_mttr_by_type": lambda: compute_velocity_by_type(issues_df),
        "backlog_trend_daily": lambda: compute_daily_backlog(issues_df),
        "open_risk_summary": lambda: build_risk_summary(issues_df),
        "workload_by_person": lambda: compute_person_workload(
            issues_df, union_owners_and_contributors(bronze), person_dimension(bronze)
        ),
        HEADLINE_TABLE: lambda: compute_headline_kpis(
            issues_df, bronze.owners, snapshot_date
        ),
    }

    def refresh_table(name: str) -> int:
        return write_table(builders[name](), dashboard_dir, name)

    return run_concurrently({name: partial(refresh_table, name) for name in builders})


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard tables and return the headline KPIs."""
    dashboard_dir = new_work_folder(spark, "dashboard")
    run_dashboard_refresh(spark, data_dir, dashboard_dir)
    return read_table_as_stored(spark, dashboard_dir, HEADLINE_TABLE)
