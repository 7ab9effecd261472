"""Capacity metrics: workload per person, workload balance, active people and attachment storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    when,
    xxhash64,
)

from casemart.functions.kpis import CRITICAL_BUCKET, fill_unknown, sum_or_zero
from casemart.functions.timetext import parse_date
from casemart.operators.joins import lookup
from casemart.operators.quantiles import compute_concentration
from casemart.operators.rows import filter_not_null
from casemart.plans.dashboard.risk import ALL
from casemart.plans.star.departments import join_departments
from casemart.plans.star.issues import get_issues_with_age, enrich_issues
from casemart.plans.star.people import union_owners_and_contributors, person_dimension
from casemart.sources.bronze import read_bronze
from casemart.sources.storage import stage

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8 %.
SKETCH_PRECISION = 14


def get_issue_owner_pairs(owners: DataFrame) -> DataFrame:
    """Return the distinct (`issue_id`, `user_id`) pairs with a non-null user ID."""
    return (
        owners.filter(col("user_id").isNotNull())
        .select("issue_id", "user_id")
        .distinct()
    )


def get_issue_open_flags(enriched_issues: DataFrame) -> DataFrame:
    """Return one row per issue ID, with `is_open` true if any of its rows is open."""
    return enriched_issues.groupBy("issue_id").agg(bool_or("is_open").alias("is_open"))


def compute_person_workload(
    issues_with_age: DataFrame, assignments: DataFrame, people: DataFrame
) -> DataFrame:
    """Count total, open and critical issues per person and role.

    An open issue with k people in a role adds 1/k to each person's `shared_load`.
    """
    issue_flags = issues_with_age.groupBy("issue_id").agg(
        bool_or("is_open").alias("is_open"),
        bool_or(col("age_bucket") == CRITICAL_BUCKET).alias("is_critical"),
    )
    has_join_keys = col("issue_id").isNotNull() & col("user_id").isNotNull()
    distinct_assignments = stage(
        assignments.filter(has_join_keys)
        .select("issue_id", "role_type", "user_id")
        .distinct()
    )
    teams = (
        distinct_assignments.groupBy("issue_id", "role_type")
        .agg(count("*").alias("team_size"))
        .join(issue_flags, "issue_id")
    )
    workloads = (
        lookup(distinct_assignments, teams, ["issue_id", "role_type"], "inner")
        .groupBy(col("user_id").alias("source_user_id"), "role_type")
        .agg(
            count("*").alias("issues"),
            count_if("is_open").alias("open_issues"),
            count_if("is_critical").alias("critical_issues"),
            sum_or_zero(when(col("is_open"), 1 / col("team_size"))).alias(
                "shared_load"
            ),
        )
    )
    person_cols = ["person_key", "source_user_id", "person_name"]
    metric_cols = ["issues", "open_issues", "critical_issues", "shared_load"]
    return workloads.join(people, "source_user_id").select(
        *person_cols, "role_type", *metric_cols
    )


def compute_workload_balance(
    enriched_issues: DataFrame, owners: DataFrame, departments: DataFrame
) -> DataFrame:
    """Compute each department's distribution of open issues across its issue owners, including idle owners."""
    owned_issues = lookup(
        get_issue_owner_pairs(owners),
        join_departments(get_issue_open_flags(enriched_issues), departments),
        "issue_id",
        "inner",
    )
    workloads = owned_issues.groupBy("department_name", "user_id").agg(
        count_if("is_open").alias("load")
    )
    return compute_concentration(
        workloads, ["department_name"], "load"
    ).withColumnsRenamed(
        {
            "members": "owners",
            "idle_members": "idle_owners",
            "mean": "mean_load",
            "maximum": "max_load",
        }
    )


def compute_monthly_activity(
    events: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Count events and estimate distinct people and issues per month and carrier, with monthly totals.

    Monthly totals merge the per-carrier sketches, so the events are scanned only once.
    """

    def build_sketch(name: str) -> Column:
        return hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), precision)

    month_start = trunc(parse_date("event_timestamp"), "month")
    dated_events = filter_not_null(
        events.withColumn("month_start", month_start), "month_start"
    )
    sketches = dated_events.groupBy("month_start", fill_unknown("carrier")).agg(
        count("*").alias("event_rows"),
        build_sketch("triggered_by_user_id").alias("people"),
        build_sketch("issue_id").alias("issues"),
    )
    return (
        sketches.withColumn("is_total", explode(lit([False, True])))
        .groupBy(
            "month_start",
            "is_total",
            when(col("is_total"), ALL).otherwise(col("carrier")).alias("carrier"),
        )
        .agg(
            F.sum("event_rows").alias("event_rows"),
            hll_sketch_estimate(hll_union_agg("people")).alias("active_people"),
            hll_sketch_estimate(hll_union_agg("issues")).alias("active_issues"),
        )
    )


def build_storage_report(
    attachments: DataFrame, enriched_issues: DataFrame
) -> DataFrame:
    """Aggregate attachment counts and bytes by file source and issue state."""
    issue_state = (
        when(col("is_open").isNull(), "missing")
        .when(col("is_open"), "open")
        .otherwise("closed")
    )
    valid_size = when(col("file_size") >= 0, col("file_size"))
    storage_per_issue = (
        attachments.distinct()
        .groupBy("issue_id", fill_unknown("file_source"))
        .agg(
            count("*").alias("files"),
            count_if(valid_size.isNull()).alias("unknown"),
            F.sum(valid_size).alias("bytes"),
            F.max(valid_size).alias("largest"),
        )
    )
    return (
        storage_per_issue.join(
            get_issue_open_flags(enriched_issues), "issue_id", "left"
        )
        .groupBy("file_source", issue_state.alias("issue_state"))
        .agg(
            F.sum("files").alias("attachments"),
            count("*").alias("issues"),
            F.sum("unknown").alias("unknown_sizes"),
            sum_or_zero("bytes").alias("total_bytes"),
            coalesce(F.max("largest"), lit(0)).alias("largest_bytes"),
        )
    )


def workload_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, open and critical issue counts per person and role."""
    bronze = read_bronze(spark, data_dir)
    return compute_person_workload(
        get_issues_with_age(bronze),
        union_owners_and_contributors(bronze),
        person_dimension(bronze),
    )


def workload_balance_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly each department's open issues are distributed across its owners."""
    bronze = read_bronze(spark, data_dir)
    return compute_workload_balance(
        enrich_issues(bronze.issues), bronze.owners, bronze.departments
    )


def approx_active_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active people and issues per month and carrier."""
    return compute_monthly_activity(read_bronze(spark, data_dir).events)


def attachment_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attachment storage usage by file source and issue state (open, closed or missing)."""
    bronze = read_bronze(spark, data_dir)
    return build_storage_report(bronze.attachments, enrich_issues(bronze.issues))
