"""Risk metrics: open issues, their age and their impact. Builders take the output of `get_issues_with_age`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    grouping_id,
    lit,
    sort_array,
)

from casemart.functions.kpis import fill_unknown
from casemart.operators.joins import lookup
from casemart.operators.rows import top_n_per_group
from casemart.plans.star.departments import join_departments
from casemart.plans.star.issues import get_issues_with_age, with_activity
from casemart.sources.bronze import read_bronze
from casemart.sources.storage import stage

ALL = "(all)"
ESCALATIONS_PER_DEPARTMENT = 20


def build_risk_summary(issues: DataFrame) -> DataFrame:
    """Roll up open issues by type, status and age bucket. The input must have an `is_orphaned` column."""
    rollup_cols = ["issue_type", "current_status", "age_bucket"]
    flags = {
        "orphaned": "is_orphaned",
        "customer_impacting": "impacts_customer",
        "external_issues": "is_external_issue",
    }
    # Pre-aggregate at the finest grain so that the rollup does not copy every issue once per level.
    aggregated_df = (
        issues.filter("is_open")
        .groupBy(fill_unknown("issue_type"), *rollup_cols[1:])
        .agg(
            F.count("*").alias("open_issues"),
            *(count_if(flag).alias(name) for name, flag in flags.items()),
            F.sum("issue_age_days").alias("age_days"),
            F.max("issue_age_days").alias("max_age_days"),
        )
    )
    rollup_df = aggregated_df.rollup(*rollup_cols).agg(
        (len(rollup_cols) - bit_count(grouping_id())).alias("detail_level"),
        *(F.sum(name).alias(name) for name in ("open_issues", *flags)),
        (F.sum("age_days") / F.sum("open_issues")).alias("mean_age_days"),
        F.max("max_age_days").alias("max_age_days"),
    )
    return rollup_df.fillna(ALL, rollup_cols).select(
        "detail_level",
        *rollup_cols,
        "open_issues",
        *flags,
        "mean_age_days",
        "max_age_days",
    )


def build_escalation_list(
    issues_with_age: DataFrame,
    departments: DataFrame,
    owners: DataFrame,
    count: int = ESCALATIONS_PER_DEPARTMENT,
) -> DataFrame:
    """Return the `count` oldest open issues per department, aggregating owners only for those issues."""
    open_issue_ages = (
        issues_with_age.filter("is_open")
        .groupBy("issue_id")
        .agg(F.max("issue_age_days").alias("issue_age_days"))
    )
    oldest_first = [desc("issue_age_days"), "issue_id"]
    candidates = join_departments(open_issue_ages, departments)
    oldest_issues = stage(
        top_n_per_group(
            candidates, ["department_name"], oldest_first, count, "age_rank"
        )
    )
    owner_lists = (
        lookup(owners, oldest_issues.select("issue_id"), "issue_id", "left_semi")
        .groupBy("issue_id")
        .agg(array_join(sort_array(collect_set("user_id")), ",").alias("owner_ids"))
    )
    return oldest_issues.join(owner_lists, "issue_id", "left").select(
        "department_name",
        "age_rank",
        "issue_id",
        "issue_age_days",
        coalesce("owner_ids", lit("")).alias("owner_ids"),
        col("owner_ids").isNull().alias("is_orphaned"),
    )


def open_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open issues by type, status and age bucket, with subtotals, orphan counts and customer impact."""
    bronze = read_bronze(spark, data_dir)
    return build_risk_summary(
        with_activity(get_issues_with_age(bronze), owners=bronze.owners)
    )


def oldest_open_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the escalation list: the 20 oldest open issues per department, with their owners."""
    bronze = read_bronze(spark, data_dir)
    return build_escalation_list(
        get_issues_with_age(bronze), bronze.departments, bronze.owners
    )
