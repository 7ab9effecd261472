"""Push-based ingestion: load arriving files into the issue fact table via quarantine, bronze and validation."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from casemart.jobs.bronze_batches import BatchedBronze
from casemart.operators.rows import get_latest_records, filter_newer_records
from casemart.operators.unnest import project_paths
from casemart.plans.bronze.documents import (
    DELIVERY_COLUMNS,
    DOCUMENT_ORDER,
    get_documents,
    parse_documents,
)
from casemart.plans.bronze.unpack import ISSUE_FIELDS
from casemart.plans.feed.changes import with_failed_rules
from casemart.plans.star.issues import (
    STORED_FACT_SCHEMA,
    SUMMARY_COLUMNS,
    enrich_nested_issues,
    with_current_age,
)
from casemart.session import run_concurrently
from casemart.sources.journal import Journal
from casemart.sources.keyed_table import KeyedTable
from casemart.sources.landing import DELIVERY_KEY, DeliveryStream
from casemart.sources.schemas import ACCEPTED_TABLE, DOCUMENT_FIELD_TYPES, TABLE_SCHEMAS
from casemart.sources.storage import stage, new_work_folder
from casemart.sources.tables import FILES_PER_BATCH
from casemart.streaming.runner import for_each_batch

_QUARANTINED_DOCUMENTS_TABLE = "quarantined_documents"
_LINEAGE_SCHEMA = f"{TABLE_SCHEMAS[ACCEPTED_TABLE]}, position int"


class FileIngestor:
    """Shared steps of push-based ingestion: load bronze, validate and pass the valid documents to `publish`."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        publish: Callable[[DataFrame, Journal], object],
    ):
        self.output_dir = output_dir
        self.publish = publish
        self.bronze = BatchedBronze(spark, f"{output_dir}/bronze")
        self.rejected = KeyedTable(
            spark,
            f"{output_dir}/{_QUARANTINED_DOCUMENTS_TABLE}",
            DELIVERY_KEY,
            f"{_LINEAGE_SCHEMA}, failed_rules string, document string",
        )

    def ingest(self, deliveries_df: DataFrame, batch_id: int) -> None:
        """Ingest a batch of deliveries. Every step is an upsert, so replaying a batch is idempotent."""
        journal = Journal(
            deliveries_df.sparkSession, self.output_dir, f"batch-{batch_id}"
        )
        parsed_df = stage(parse_documents(deliveries_df))
        self.bronze.load(parsed_df, journal)
        documents_df = with_failed_rules(get_documents(parsed_df))
        is_valid = col("failed_rules") == ""
        invalid_df = documents_df.filter(~is_valid).withColumn(
            "document", to_json(struct(*DOCUMENT_FIELD_TYPES))
        )
        steps = {
            "reject": lambda: journal.alert(
                _QUARANTINED_DOCUMENTS_TABLE, self.rejected.upsert(invalid_df)
            ),
            "publish": partial(self.publish, documents_df.filter(is_valid), journal),
        }
        run_concurrently(steps)


class IssueFactIngestor(FileIngestor):
    """Push-based ingestor that publishes only the issue fact table, without surrogate keys."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(
            spark, output_dir, lambda documents_df, _: self._upsert_gold(documents_df)
        )
        self.gold = KeyedTable(
            spark,
            f"{output_dir}/fct_issues",
            ["issue_id"],
            f"{STORED_FACT_SCHEMA}, {_LINEAGE_SCHEMA}",
        )

    def read_fact(self) -> DataFrame:
        """Read the issue fact table, with ages computed as of the current snapshot date."""
        return with_current_age(self.gold.read())

    def _upsert_gold(self, documents_df: DataFrame) -> int:
        issues_df = project_paths(
            documents_df,
            ISSUE_FIELDS,
            [*DELIVERY_COLUMNS, "position", "owners", "events"],
        )
        incoming_df = get_latest_records(
            enrich_nested_issues(issues_df).select(self.gold.schema.names),
            ["issue_id"],
            DOCUMENT_ORDER,
        )
        return self.gold.upsert(
            filter_newer_records(
                incoming_df,
                self.gold.read_keys(issues_df),
                ["issue_id"],
                DOCUMENT_ORDER,
            )
        )


def run_file_arrival(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    state_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> None:
    """Ingest new files from `landing_dir` into the issue fact table via quarantine and bronze.

    Each issue's row comes from its latest valid document, regardless of file processing order.
    """
    source = DeliveryStream(spark, landing_dir, state_dir, output_dir)
    ingest = IssueFactIngestor(spark, output_dir).ingest
    for_each_batch(
        source.rows(files_per_batch), ingest, state_dir, every, source.catch_up
    )


def file_arrival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files through push-based ingestion and return the resulting issue fact table."""
    work_dir = new_work_folder(spark, "file-arrival")
    run_file_arrival(spark, data_dir, work_dir, f"{work_dir}/state")
    return (
        IssueFactIngestor(spark, work_dir)
        .read_fact()
        .select("issue_id", "delivery_id", *SUMMARY_COLUMNS)
    )
