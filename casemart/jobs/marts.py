"""The mart job: build the five CSV marts of the star schema from the bronze tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from casemart.operators.expectations import profile_columns
from casemart.operators.rows import union_all
from casemart.plans.star.issues import STANDARD_OPTIONS, FactOptions
from casemart.plans.star.marts import build_marts
from casemart.sources.bronze import read_bronze_permissive
from casemart.sources.csv_files import read_csv, write_csv_tables
from casemart.sources.storage import exists, new_work_folder

MART_SCHEMAS = {
    "dim_person": "person_key bigint, source_user_id string, person_name string, email string, known_roles string",
    "fct_issues": """
        issue_key bigint, issue_id string, modified_by_person_key bigint, created_date date, occurred_date date,
        identified_date date, resolution_date date, created_date_key int, title string, issue_type string,
        current_status string, is_external_issue boolean, impacts_customer boolean, owner_count bigint,
        days_to_identify int, days_to_resolve int, issue_age_days int, is_open boolean, is_orphaned boolean,
        age_bucket string""",
    "bridge_issue_people": "issue_id string, person_key bigint, role_type string",
    "bridge_issue_departments": "issue_id string, department_type_id string, department_name string",
    "fct_issue_attributes": "issue_id string, attribute_key string, attribute_value string",
}

# Report models use PascalCase column names, with these overrides. Their bridges call the natural
# key IssueKey; in the fact that name is used by the surrogate key, so it becomes NaturalKey there.
_REPORT_HEADERS = {"issue_id": "IssueKey", "person_name": "Name", "issue_type": "Type"}
_FACT_REPORT_HEADERS = {**_REPORT_HEADERS, "issue_id": "NaturalKey"}

_LINK_MARTS = {
    "people_links": "bridge_issue_people",
    "department_links": "bridge_issue_departments",
    "attribute_rows": "fct_issue_attributes",
}


def _to_report_name(mart_name: str) -> str:
    prefix, _, entity = mart_name.partition("_")
    return f"{prefix}_{entity.title()}"


def with_report_names(marts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Rename marts and columns to the names report models expect, such as `fct_Issues` and `DaysToResolve`."""
    renamed = {}
    for name, df in marts.items():
        overrides = _FACT_REPORT_HEADERS if name == "fct_issues" else _REPORT_HEADERS
        headers = [
            overrides.get(column, column.title().replace("_", ""))
            for column in df.columns
        ]
        renamed[_to_report_name(name)] = df.toDF(*headers)
    return renamed


def export_marts(
    marts: Mapping[str, DataFrame],
    mart_dir: str,
    *,
    single_file: bool = False,
    report_names: bool = False,
) -> dict[str, int]:
    """Write each mart as a CSV folder, overwriting the previous export. Return the row count per mart."""
    return write_csv_tables(
        with_report_names(marts) if report_names else marts,
        mart_dir,
        single_file=single_file,
    )


def run_marts(
    spark: SparkSession,
    bronze_dir: str,
    mart_dir: str,
    *,
    single_file: bool = False,
    report_names: bool = False,
    options: FactOptions = STANDARD_OPTIONS,
) -> dict[str, int]:
    """Rebuild the marts as one CSV folder each. Return the row count per mart.

    A missing child table is reported by name and treated as empty. `single_file` writes one file per
    mart, for reporting tools that cannot read a folder; `report_names` applies `with_report_names`.
    """
    marts = build_marts(read_bronze_permissive(spark, bronze_dir), options)
    return export_marts(
        marts, mart_dir, single_file=single_file, report_names=report_names
    )


def read_mart(spark: SparkSession, mart_dir: str, name: str) -> DataFrame:
    """Read an exported mart with its canonical schema, even if it was exported with report names."""
    folder = name if exists(spark, f"{mart_dir}/{name}") else _to_report_name(name)
    return read_csv(spark, mart_dir, folder, MART_SCHEMAS[name])


def count_exported_links(
    spark: SparkSession, mart_dir: str, *count_columns: str
) -> DataFrame:
    """Count exported rows per issue id for any of `people_links`, `department_links` and `attribute_rows`."""
    dfs = (
        read_mart(spark, mart_dir, _LINK_MARTS[name]).select(
            "issue_id", lit(1).alias(name)
        )
        for name in count_columns
    )
    return (
        union_all(dfs)
        .groupBy("issue_id")
        .agg(*(count(name).alias(name) for name in count_columns))
    )


def marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mart job and return row, null and character counts for every exported column."""
    mart_dir = new_work_folder(spark, "marts")
    run_marts(spark, data_dir, mart_dir)
    return union_all(
        profile_columns(read_mart(spark, mart_dir, name), characters=True).select(
            lit(name).alias("mart_name"), "*"
        )
        for name in MART_SCHEMAS
    )
