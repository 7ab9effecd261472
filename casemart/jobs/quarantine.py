"""Quarantine malformed files in their entirety and continue processing the valid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casemart.operators.rows import union_all
from casemart.operators.sequences import Sequences
from casemart.plans.bronze.documents import (
    DELIVERY_COLUMNS,
    get_documents,
    get_malformed_files,
    get_mistyped_documents,
    parse_documents,
    get_valid_files,
)
from casemart.sources.journal import Journal
from casemart.sources.landing import DELIVERY_KEY, DELIVERY_ORDER, read_deliveries
from casemart.sources.schemas import ACCEPTED_TABLE, MISTYPED_TABLE, QUARANTINE_TABLE
from casemart.sources.storage import scratch, stage, new_work_folder
from casemart.sources.tables import read_table, write_tables

DOCUMENT_TABLE = "documents"


def run_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str
) -> dict[str, int]:
    """Split deliveries into accepted and quarantined files, and write the accepted files' documents.

    Invalid input triggers an alert with its count instead of failing the job. Return the row count per table.
    """
    with scratch(spark):
        parsed = stage(
            parse_documents(read_deliveries(spark, input_dir, alert_dir=output_dir))
        )
        tables = {
            ACCEPTED_TABLE: get_valid_files(parsed),
            DOCUMENT_TABLE: get_documents(parsed),
            QUARANTINE_TABLE: get_malformed_files(parsed),
            MISTYPED_TABLE: get_mistyped_documents(parsed),
        }
        row_counts = write_tables(tables, output_dir)
    for name in (QUARANTINE_TABLE, MISTYPED_TABLE):
        Journal(spark, output_dir).alert(name, row_counts[name])
    return row_counts


def with_resolved_by(quarantined: DataFrame, accepted: DataFrame) -> DataFrame:
    """Add `resolved_by`, the first accepted delivery of the same path after each quarantined one."""
    valid_deliveries = accepted.withColumn("sound_id", col("delivery_id"))
    deliveries = union_all([quarantined.select(*DELIVERY_COLUMNS), valid_deliveries])
    sequenced = Sequences.of(deliveries, ["file_path"], DELIVERY_ORDER).numbered(
        "sound_id"
    )
    resolved = sequenced.filter(col("sound_id").isNull() & col("following").isNotNull())
    replacements = resolved.select(*DELIVERY_KEY, col("following").alias("resolved_by"))
    return quarantined.join(replacements, list(DELIVERY_KEY), "left").select(
        *quarantined.columns, "resolved_by"
    )


def quarantine_malformed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed files and report which were later resolved by a valid redelivery."""
    output_dir = new_work_folder(spark, "quarantine")
    run_quarantine(spark, data_dir, output_dir)
    quarantined, accepted = (
        read_table(spark, output_dir, name)
        for name in (QUARANTINE_TABLE, ACCEPTED_TABLE)
    )
    return with_resolved_by(quarantined, accepted)
