"""Push-based streaming jobs that incrementally update all five marts from new files or feed versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart.jobs.stored_star import (
    StarSchemaStore,
    read_exported_issues,
    run_gold_export,
    validate_changes,
)
from casemart.plans.feed.changes import feed_to_changes, documents_to_changes
from casemart.sources.journal import Journal
from casemart.sources.landing import DeliveryStream
from casemart.sources.storage import new_work_folder
from casemart.sources.tables import FILES_PER_BATCH, stream_table
from casemart.streaming.file_arrival import FileIngestor
from casemart.streaming.runner import for_each_batch


def run_star_arrival(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    state_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> None:
    """Ingest new files from `landing_dir` through the quarantine and bronze stages into the five stored marts.

    Surrogate keys are stable once assigned. Only key assignment depends on file order or batch boundaries.
    """
    store = StarSchemaStore(spark, output_dir)
    delivery_stream = DeliveryStream(spark, landing_dir, state_dir, output_dir)

    def merge_documents(documents_df: DataFrame, journal: Journal) -> None:
        store.merge(documents_to_changes(documents_df), journal)

    ingest = FileIngestor(spark, output_dir, merge_documents).ingest
    for_each_batch(
        delivery_stream.rows(files_per_batch),
        ingest,
        state_dir,
        every,
        delivery_stream.catch_up,
    )


def run_feed_arrival(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    state_dir: str,
    *,
    every: str | None = None,
) -> None:
    """Incrementally merge new feed versions, including late-arriving ones, into the five stored marts."""

    def merge_batch(versions_df: DataFrame, batch_id: int) -> None:
        journal = Journal(spark, output_dir, f"feed-batch-{batch_id}")
        StarSchemaStore(spark, output_dir).merge(
            validate_changes(feed_to_changes(versions_df), journal), journal
        )

    for_each_batch(
        stream_table(spark, feed_dir, "issue_feed"), merge_batch, state_dir, every
    )


def file_arrival_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files into five empty marts, export the marts and return the exported issues."""
    work_dir = new_work_folder(spark, "star-arrival")
    run_star_arrival(spark, data_dir, work_dir, f"{work_dir}/state")
    run_gold_export(spark, work_dir, f"{work_dir}/marts")
    return read_exported_issues(spark, f"{work_dir}/marts").drop(
        "modified_by_person_key"
    )
