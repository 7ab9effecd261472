"""Refresh the marts through the quality gate to exclude quarantined issues from all reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import bool_or, col, count, when

from casemart.functions.kpis import CLOSED
from casemart.jobs.marts import export_marts, count_exported_links, read_mart
from casemart.jobs.validation import (
    read_validated,
    run_validation,
    write_by_destination,
)
from casemart.operators.expectations import check_foreign_keys
from casemart.operators.joins import broadcast_stored_if_small, lookup
from casemart.operators.rows import union_all
from casemart.plans.star.issues import STANDARD_OPTIONS, FactOptions
from casemart.plans.star.marts import build_marts
from casemart.session import run_concurrently, setting
from casemart.sources.bronze import Bronze, read_bronze_permissive
from casemart.sources.journal import Journal
from casemart.sources.schemas import BRONZE_SCHEMAS
from casemart.sources.storage import scratch, stage, new_work_folder
from casemart.sources.tables import empty_table, table_path

GATED_CHILD_TABLES = (
    "src_owners",
    "src_contributors",
    "src_departments",
    "src_events",
    "src_custom_attributes",
)

# The issue fact needs only closing events. Partitioning on this flag lets its scan prune all other events.
_IS_CLOSING = "is_closing"

# Allow more concurrent writers than output partitions (at most four), so tasks can write without sorting.
_CONCURRENT_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "5")


def read_gated(
    spark: SparkSession, silver_dir: str, name: str, destination: str
) -> DataFrame:
    """Read the child table rows routed to 'silver' or 'quarantine'. Quarantined rows have a `reason`."""
    reader = spark.read.schema(
        f"{BRONZE_SCHEMAS[name]}, reason string, destination string"
    )
    df = reader.parquet(table_path(silver_dir, name)).filter(
        col("destination") == destination
    )
    return df.drop("destination", _IS_CLOSING)


def read_silver(spark: SparkSession, silver_dir: str) -> Bronze:
    """Read the rows that passed the quality gate, exposed through the `Bronze` interface."""

    def load_table(name: str) -> DataFrame:
        read_fn = (
            read_validated if name == "src_issues" else partial(read_gated, name=name)
        )
        return read_fn(spark, silver_dir, destination="silver").select(
            empty_table(spark, BRONZE_SCHEMAS[name]).columns
        )

    return Bronze(load_table)


def _get_quarantined_ids(bronze: Bronze, validated_df: DataFrame) -> DataFrame:
    """Return each `issue_id` not in silver with a `has_issue` flag, using one shuffle with partial aggregation."""
    results_df = validated_df.select(
        "issue_id", (col("destination") == "silver").alias("passed")
    )
    ids_df = union_all(
        [
            results_df,
            *(bronze.table(name).select("issue_id") for name in GATED_CHILD_TABLES),
        ]
    )
    status_df = ids_df.groupBy("issue_id").agg(bool_or("passed").alias("passed"))
    return status_df.filter("passed IS NOT TRUE").select(
        "issue_id", col("passed").isNotNull().alias("has_issue")
    )


def run_quality_gate(spark: SparkSession, bronze_dir: str, silver_dir: str) -> Bronze:
    """Validate issues, route child rows to their parent issue's destination and return the stored silver tables.

    Quarantined child rows have the reason 'issue_quarantined' or 'no_issue'. Child tables are joined
    only to the quarantined IDs, which avoids a shuffle as long as those IDs can be broadcast.
    """
    bronze = read_bronze_permissive(spark, bronze_dir)
    with scratch(spark), setting(spark, *_CONCURRENT_WRITERS_CONF):
        run_validation(spark, bronze_dir, silver_dir)
        quarantined_ids_df = broadcast_stored_if_small(
            stage(_get_quarantined_ids(bronze, read_validated(spark, silver_dir)))
        )
        has_issue = col("has_issue")
        reason = when(has_issue, "issue_quarantined").when(
            ~has_issue | col("issue_id").isNull(), "no_issue"
        )
        destination = when(col("reason").isNull(), "silver").otherwise("quarantine")

        def route_child_rows(name: str) -> int:
            df = lookup(bronze.table(name), quarantined_ids_df, "issue_id").withColumn(
                "reason", reason
            )
            observation = Observation()
            partition_cols = (
                {_IS_CLOSING: col("event_name").eqNullSafe(CLOSED)}
                if name == "src_events"
                else {}
            )
            df = df.withColumns({"destination": destination, **partition_cols}).drop(
                "has_issue"
            )
            write_by_destination(
                df.observe(observation, count("reason").alias("rows")),
                silver_dir,
                name,
                *partition_cols,
            )
            return observation.get["rows"]

        quarantined_counts = run_concurrently(
            {name: partial(route_child_rows, name) for name in GATED_CHILD_TABLES}
        )
    Journal(spark, silver_dir).alert(
        "quarantined_child_rows", sum(quarantined_counts.values())
    )
    return read_silver(spark, silver_dir)


def run_gated_refresh(
    spark: SparkSession,
    bronze_dir: str,
    output_dir: str,
    *,
    single_file: bool = False,
    report_names: bool = False,
    options: FactOptions = STANDARD_OPTIONS,
) -> dict[str, int]:
    """Rebuild `silver` and the `marts` derived from it under `output_dir`; return the row count of each mart.

    The marts are built only if the gate succeeds, and exported only if every `modified_by_user_id` is in the
    person dimension. Each stage fully overwrites its tables, so an interrupted run is safe to rerun.
    """
    journal = Journal(spark, output_dir)
    with journal.stage("gate"):
        silver = run_quality_gate(spark, bronze_dir, f"{output_dir}/silver")
    with journal.stage("marts"):
        marts = build_marts(silver, options, issues_known=True)
        modifier_ids = {"src_issues": silver.issues.select("modified_by_user_id")}
        if (
            missing_count := check_foreign_keys(
                marts["dim_person"].select("source_user_id"), modifier_ids
            )
            .first()
            .ids_missing
        ):
            raise ValueError(
                f"{missing_count} modifiers are missing from the person dimension."
            )
        return export_marts(
            marts,
            f"{output_dir}/marts",
            single_file=single_file,
            report_names=report_names,
        )


def gated_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gated refresh and reconcile every issue ID as 'published', 'quarantined' or 'no_issue'."""
    output_dir = new_work_folder(spark, "gated-refresh")
    silver_dir = f"{output_dir}/silver"
    mart_dir = f"{output_dir}/marts"
    run_gated_refresh(spark, data_dir, output_dir)

    quarantined_dfs = (
        read_gated(spark, silver_dir, name, "quarantine").select("issue_id", "reason")
        for name in GATED_CHILD_TABLES
    )
    when_published = when(bool_or(col("destination") == "silver"), "published")
    outcome = when_published.when(count("destination") > 0, "quarantined").otherwise(
        "no_issue"
    )
    by_issue = union_all(
        [
            read_validated(spark, silver_dir).select("issue_id", "destination"),
            *quarantined_dfs,
        ]
    ).groupBy("issue_id")
    fact_cols = (
        "issue_key",
        "modified_by_person_key",
        "owner_count",
        "days_to_resolve",
        "issue_age_days",
        "age_bucket",
    )
    count_cols = ("people_links", "department_links", "attribute_rows")
    return (
        by_issue.agg(outcome.alias("outcome"), count("reason").alias("child_rows_held"))
        .join(
            read_mart(spark, mart_dir, "fct_issues").select("issue_id", *fact_cols),
            "issue_id",
            "left",
        )
        .join(count_exported_links(spark, mart_dir, *count_cols), "issue_id", "left")
        .fillna(0, count_cols)
    )
