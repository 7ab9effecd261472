"""Incremental bronze load in which a redelivered file overwrites only its own rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, struct

from casemart.operators.joins import lookup, materialize_and_measure
from casemart.operators.rows import get_latest_records, filter_newer_records, union_all
from casemart.plans.bronze.documents import (
    get_documents,
    get_malformed_files,
    get_mistyped_documents,
    parse_documents,
    get_valid_files,
)
from casemart.plans.bronze.unpack import bronze_table
from casemart.session import run_concurrently
from casemart.sources.bronze import BATCH_KEY, get_incremental_table
from casemart.sources.journal import Journal
from casemart.sources.keyed_table import KeyedTable
from casemart.sources.landing import DELIVERY_KEY, DELIVERY_ORDER, read_deliveries
from casemart.sources.schemas import (
    ACCEPTED_TABLE,
    BRONZE_SCHEMAS,
    MISTYPED_TABLE,
    QUARANTINE_TABLE,
    TABLE_SCHEMAS,
)
from casemart.sources.storage import scratch, stage, new_work_folder

_ROW_COUNTS = {
    "src_issues": "issue_rows",
    "src_owners": "owner_rows",
    "src_contributors": "contributor_rows",
    "src_departments": "department_rows",
    "src_tags": "tag_rows",
    "src_attachments": "attachment_rows",
    "src_events": "event_rows",
    "src_custom_attributes": "attribute_rows",
}


class BatchedBronze:
    """The eight bronze tables, keyed by batch (the source file path).

    The batch key is a regular column rather than a partition column, because there is one batch per file.
    The latest valid delivery for each path is kept, regardless of load order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = {
            name: get_incremental_table(spark, folder, name) for name in BRONZE_SCHEMAS
        }
        self.accepted, self.quarantined, self.mistyped = (
            KeyedTable(spark, f"{folder}/{name}", DELIVERY_KEY, TABLE_SCHEMAS[name])
            for name in (ACCEPTED_TABLE, QUARANTINE_TABLE, MISTYPED_TABLE)
        )

    def load(self, parsed_df: DataFrame, journal: Journal) -> dict[str, int]:
        """Load staged `parse_documents` output and return the accepted and quarantined file counts.

        A delivery is marked as accepted only after it is written to every table, so an interrupted
        load can be completed by rerunning it.
        """
        valid_df = get_valid_files(parsed_df)
        incoming_df = get_latest_records(valid_df, BATCH_KEY, DELIVERY_ORDER)
        current_df = get_latest_records(
            self.accepted.read_keys(valid_df.select(*BATCH_KEY)),
            BATCH_KEY,
            DELIVERY_ORDER,
        )
        newer_df, is_small = materialize_and_measure(
            filter_newer_records(incoming_df, current_df, BATCH_KEY, DELIVERY_ORDER)
        )
        lookup_df = broadcast(newer_df) if is_small else newer_df
        documents_df = lookup(
            get_documents(parsed_df), lookup_df, DELIVERY_KEY, "left_semi"
        )
        upserts = {
            name: partial(
                table.upsert,
                bronze_table(documents_df, name, DELIVERY_KEY),
                clear=newer_df,
            )
            for name, table in self.tables.items()
        }
        upserts[QUARANTINE_TABLE] = partial(
            self.quarantined.upsert, get_malformed_files(parsed_df)
        )
        upserts[MISTYPED_TABLE] = partial(
            self.mistyped.upsert, get_mistyped_documents(parsed_df)
        )
        row_counts = run_concurrently(upserts)
        for name in (QUARANTINE_TABLE, MISTYPED_TABLE):
            journal.alert(name, row_counts[name])
        return {
            ACCEPTED_TABLE: self.accepted.upsert(valid_df),
            QUARANTINE_TABLE: row_counts[QUARANTINE_TABLE],
        }

    def batches(self) -> DataFrame:
        """Return each batch's current delivery, the number of deliveries it `replaced` and its row counts per table."""
        key_dfs = [
            table.read().select(*BATCH_KEY, lit(name).alias("table"))
            for name, table in self.tables.items()
        ]
        return (
            union_all([self.accepted.read(), *key_dfs])
            .groupBy(*BATCH_KEY)
            .agg(
                F.max(struct(*DELIVERY_ORDER))["delivery_id"].alias("delivery_id"),
                (count("delivery_id") - 1).alias("replaced"),
                *(
                    count_if(col("table") == name).alias(count_col)
                    for name, count_col in _ROW_COUNTS.items()
                ),
            )
        )


def run_batch_load(
    spark: SparkSession, input_dir: str, bronze_dir: str, files: Sequence[str] = ()
) -> dict[str, int]:
    """Load the given files from `input_dir` (all files by default), leaving other batches unchanged."""
    with scratch(spark):
        parsed_df = stage(
            parse_documents(
                read_deliveries(spark, input_dir, files, alert_dir=bronze_dir)
            )
        )
        return BatchedBronze(spark, bronze_dir).load(
            parsed_df, Journal(spark, bronze_dir)
        )


def bronze_batch_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries into an empty bronze layer and return the batch summary for each file path."""
    bronze_dir = new_work_folder(spark, "bronze-batches")
    run_batch_load(spark, data_dir, bronze_dir)
    return BatchedBronze(spark, bronze_dir).batches()
