"""End-to-end batch pipeline: load JSON files into bronze, then build the marts if the load succeeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart.jobs.dashboard import run_dashboard_refresh
from casemart.jobs.marts import read_mart, run_marts
from casemart.jobs.unpack import run_unpack
from casemart.plans.star.issues import STANDARD_OPTIONS, FactOptions
from casemart.sources.journal import Journal
from casemart.sources.storage import new_work_folder


def run_full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    single_file: bool = False,
    report_names: bool = False,
    with_dashboard: bool = False,
    options: FactOptions = STANDARD_OPTIONS,
) -> dict[str, int]:
    """Rebuild `bronze`, `marts` and optionally `dashboard` under `output_dir`.

    The run log records each stage; a failure raises an alert and skips downstream stages. Every
    stage fully overwrites its tables, so an interrupted run can be recovered by rerunning it.
    Returns the row count of each table.
    """
    journal = Journal(spark, output_dir)
    bronze_dir = f"{output_dir}/bronze"
    mart_dir = f"{output_dir}/marts"
    with journal.stage("unpack"):
        row_counts = run_unpack(spark, input_dir, bronze_dir)
    with journal.stage("marts"):
        row_counts |= run_marts(
            spark,
            bronze_dir,
            mart_dir,
            single_file=single_file,
            report_names=report_names,
            options=options,
        )
    if with_dashboard:
        with journal.stage("dashboard"):
            row_counts |= run_dashboard_refresh(
                spark, bronze_dir, f"{output_dir}/dashboard", options
            )
    return row_counts


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files, build the marts and return the exported issue fact table."""
    output_dir = new_work_folder(spark, "full-refresh")
    run_full_refresh(spark, data_dir, output_dir)
    return read_mart(spark, f"{output_dir}/marts", "fct_issues")
