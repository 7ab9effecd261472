"""Data quality validation between the bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_contains, col, count_if, split

from casemart.plans.quality.checks import VALIDATION_RULES, validate_issues
from casemart.sources.bronze import read_bronze_permissive
from casemart.sources.journal import Journal
from casemart.sources.schemas import BRONZE_SCHEMAS
from casemart.sources.storage import new_work_folder
from casemart.sources.tables import table_path

VALIDATED_TABLE = "validated_issues"

_SCHEMA = f"""
    {BRONZE_SCHEMAS["src_issues"]}, copies bigint, created_ts timestamp, failed_rules string, destination string"""


def write_by_destination(
    rows: DataFrame, silver_dir: str, name: str, *subfolders: str
) -> None:
    """Overwrite a table, partitioned by `destination` and then by the `subfolders` columns."""
    writer = rows.write.option("partitionOverwriteMode", "static").partitionBy(
        "destination", *subfolders
    )
    writer.parquet(table_path(silver_dir, name), "overwrite", compression="zstd")


def run_validation(
    spark: SparkSession, bronze_dir: str, silver_dir: str
) -> dict[str, int]:
    """Route issues to silver or quarantine and return the failure count per rule.

    Both outputs are `destination` partitions of one table, so a single pass writes and counts both
    and a rerun overwrites both. Invalid rows trigger an alert but never fail the job.
    """
    observation = Observation()
    failed_rules = split("failed_rules", ",")
    validated_df = validate_issues(
        read_bronze_permissive(spark, bronze_dir).issues
    ).observe(
        observation,
        count_if(col("destination") == "quarantine").alias("quarantined_issues"),
        *(
            count_if(array_contains(failed_rules, rule)).alias(rule)
            for rule in VALIDATION_RULES
        ),
    )
    write_by_destination(validated_df, silver_dir, VALIDATED_TABLE)
    Journal(spark, silver_dir).alert(
        "quarantined_issues", observation.get["quarantined_issues"]
    )
    return observation.get


def read_validated(
    spark: SparkSession, silver_dir: str, destination: str | None = None
) -> DataFrame:
    """Read the validated issues, optionally filtered by `destination` ('silver' or 'quarantine')."""
    df = spark.read.schema(_SCHEMA).parquet(table_path(silver_dir, VALIDATED_TABLE))
    return df.filter(col("destination") == destination) if destination else df


def silver_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run validation and return the result for each distinct issue row."""
    silver_dir = new_work_folder(spark, "validation")
    run_validation(spark, data_dir, silver_dir)
    return read_validated(spark, silver_dir).select(
        "issue_id",
        "title",
        "created_at",
        "created_ts",
        "copies",
        "failed_rules",
        "destination",
    )
