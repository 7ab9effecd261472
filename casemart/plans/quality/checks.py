"""Data quality checks for bronze and the marts: uniqueness, referential integrity and mandatory fields."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from casemart.functions.timetext import parse_timestamp
from casemart.operators.expectations import (
    check_foreign_keys,
    check_unique,
    deduplicate_with_counts,
    concat_matching_names,
    profile_columns,
)
from casemart.operators.rows import union_all
from casemart.plans.star.people import extract_bronze_mentions
from casemart.sources.bronze import Bronze, read_bronze
from casemart.sources.schemas import BRONZE_SCHEMAS
from casemart.sources.storage import stage

MANDATORY_FIELDS = ("created_at", "title")
VALIDATION_RULES = (
    "duplicate_id",
    "missing_created_at",
    "unreadable_created_at",
    "missing_title",
)


def validate_issues(issues: DataFrame) -> DataFrame:
    """Deduplicate and validate issues, adding `created_ts`, `copies`, `failed_rules` and `destination`.

    Exact duplicates collapse into one row without failing validation. Conflicting rows with the same id
    all fail, because there is no way to determine which is correct.
    """
    failure_conditions = (
        col("is_contested"),
        col("created_at").isNull(),
        col("created_at").isNotNull() & col("created_ts").isNull(),
        col("title").isNull(),
    )
    return (
        deduplicate_with_counts(issues, "issue_id")
        .withColumn("created_ts", parse_timestamp("created_at"))
        .withColumn(
            "failed_rules",
            concat_matching_names(dict(zip(VALIDATION_RULES, failure_conditions))),
        )
        .withColumn(
            "destination",
            when(col("failed_rules") == "", "silver").otherwise("quarantine"),
        )
        .drop("is_contested")
    )


def _combine_parent_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    combined = union_all(
        report.withColumn("parent_table", lit(parent))
        for parent, report in reports.items()
    )
    return combined.select(
        "child_table",
        "parent_table",
        "rows_checked",
        "rows_failing",
        "ids_missing",
        "passed",
    )


def build_integrity_report(bronze: Bronze, people: DataFrame) -> DataFrame:
    """Check `modified_by_user_id` against `people` and each child table's `issue_id` against the issue table."""
    children = {
        name: bronze.table(name).select("issue_id")
        for name in BRONZE_SCHEMAS
        if name != "src_issues"
    }
    person_refs = {"src_issues": bronze.issues.select("modified_by_user_id")}
    return _combine_parent_reports(
        {
            "dim_person": check_foreign_keys(
                people.select("source_user_id"), person_refs
            ),
            "src_issues": check_foreign_keys(
                bronze.issues.select("issue_id"), children
            ),
        }
    )


def build_star_integrity_report(
    marts: Mapping[str, DataFrame], dates: DataFrame
) -> DataFrame:
    """Check the foreign keys between the five marts and from the issue fact to the date dimension."""
    fact = stage(
        marts["fct_issues"].select(
            "issue_id", "modified_by_person_key", "created_date_key"
        )
    )
    bridge = marts["bridge_issue_people"]
    issue_refs = {
        "bridge_issue_people": bridge.select("issue_id"),
        "bridge_issue_departments": marts["bridge_issue_departments"].select(
            "issue_id"
        ),
        "fct_issue_attributes": marts["fct_issue_attributes"].select("issue_id"),
    }
    person_refs = {
        "fct_issues": fact.select("modified_by_person_key"),
        "bridge_issue_people": bridge.select("person_key"),
    }
    date_refs = {"fct_issues": fact.select("created_date_key")}
    return _combine_parent_reports(
        {
            "fct_issues": check_foreign_keys(fact.select("issue_id"), issue_refs),
            "dim_person": check_foreign_keys(
                marts["dim_person"].select("person_key"), person_refs
            ),
            "dim_date": check_foreign_keys(dates.select("date_key"), date_refs),
        }
    )


def build_completeness_report(issues: DataFrame) -> DataFrame:
    """Count nulls and blanks per issue column; only nulls in mandatory columns fail the check."""
    is_mandatory = col("column_name").isin(*MANDATORY_FIELDS)
    check_columns = {
        "is_mandatory": is_mandatory,
        "passed": ~is_mandatory | (col("null_count") == 0),
    }
    return profile_columns(issues, blanks=True).withColumns(check_columns)


def check_issue_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate issue ids and the columns in which their rows differ."""
    return check_unique(read_bronze(spark, data_dir).issues, "issue_id")


def check_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each bronze table that reference a missing person or issue."""
    bronze = read_bronze(spark, data_dir)
    return build_integrity_report(bronze, extract_bronze_mentions(bronze))


def check_mandatory_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check mandatory fields for nulls and profile the completeness of every issue column."""
    return build_completeness_report(read_bronze(spark, data_dir).issues)
