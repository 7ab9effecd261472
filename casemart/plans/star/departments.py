"""The department dimension and the issue-to-department bridge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from casemart.functions.kpis import fill_unknown
from casemart.operators.joins import lookup
from casemart.operators.keys import dense_key
from casemart.sources.bronze import read_bronze


def build_department_bridge(departments: DataFrame) -> DataFrame:
    """Return the deduplicated issue-to-department assignments."""
    return departments.select(
        "issue_id", "department_type_id", "department_name"
    ).distinct()


def build_department_dimension(departments: DataFrame) -> DataFrame:
    """Build one row per department name, with a surrogate key and distinct counts of source ids and issues."""
    counts = departments.groupBy(fill_unknown("department_name")).agg(
        count_distinct("department_type_id").alias("type_ids"),
        count_distinct("issue_id").alias("issues"),
    )
    return dense_key(counts, ["department_name"], "department_key")


def get_department_names(departments: DataFrame) -> DataFrame:
    """Return the distinct (`issue_id`, `department_name`) pairs with a non-null name."""
    return (
        departments.filter(col("department_name").isNotNull())
        .select("issue_id", "department_name")
        .distinct()
    )


def join_departments(df: DataFrame, departments: DataFrame) -> DataFrame:
    """Join each row to every department of its issue, using the unknown placeholder for issues with none.

    This join fans out rows, so pre-aggregate by `issue_id` wherever the report allows it.
    """
    joined = lookup(df, get_department_names(departments), "issue_id")
    return joined.withColumn("department_name", fill_unknown("department_name"))


def bridge_issue_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the many-to-many bridge table between issues and departments."""
    return build_department_bridge(read_bronze(spark, data_dir).departments)


def dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department dimension, keyed by name because the tracker's department ids are not stable."""
    return build_department_dimension(read_bronze(spark, data_dir).departments)
