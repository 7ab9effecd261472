"""Referential integrity checks on the exported star schema that reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart.jobs.marts import MART_SCHEMAS, read_mart, run_marts
from casemart.plans.quality.checks import build_star_integrity_report
from casemart.plans.star.dates import dim_date
from casemart.session import run_concurrently
from casemart.sources.journal import Journal
from casemart.sources.storage import new_work_folder
from casemart.sources.tables import read_table_as_stored, write_table


def check_exported_star(
    spark: SparkSession, mart_dir: str, dashboard_dir: str
) -> DataFrame:
    """Run `build_star_integrity_report` on the CSV marts and the `dim_date` written by the dashboard job."""
    marts = {name: read_mart(spark, mart_dir, name) for name in MART_SCHEMAS}
    return build_star_integrity_report(
        marts, read_table_as_stored(spark, dashboard_dir, "dim_date")
    )


def run_star_check(
    spark: SparkSession, mart_dir: str, dashboard_dir: str
) -> dict[str, int]:
    """Count orphaned rows per foreign key relationship in the exported marts, and alert if there are any."""
    report = check_exported_star(spark, mart_dir, dashboard_dir).collect()
    orphan_counts = {
        f"{row.child_table} -> {row.parent_table}": row.rows_failing for row in report
    }
    Journal(spark, mart_dir).alert("rows_without_parent", sum(orphan_counts.values()))
    return orphan_counts


def check_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema and count orphaned rows per foreign key relationship."""
    export_dir = new_work_folder(spark, "star-check")
    export_tasks = {
        "marts": lambda: run_marts(spark, data_dir, export_dir),
        "dates": lambda: write_table(dim_date(spark, data_dir), export_dir, "dim_date"),
    }
    run_concurrently(export_tasks)
    return check_exported_star(spark, export_dir, export_dir)
