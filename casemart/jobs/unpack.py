"""Ingest nested JSON files into the eight bronze tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casemart.operators.expectations import profile_columns
from casemart.operators.rows import union_all
from casemart.plans.bronze.documents import (
    get_documents,
    get_malformed_files,
    get_mistyped_documents,
    parse_documents,
)
from casemart.plans.bronze.unpack import bronze_table
from casemart.sources.journal import Journal
from casemart.sources.landing import read_deliveries
from casemart.sources.schemas import BRONZE_SCHEMAS, MISTYPED_TABLE, QUARANTINE_TABLE
from casemart.sources.storage import scratch, stage, new_work_folder
from casemart.sources.tables import read_table, write_tables

log = logging.getLogger(__name__)


def run_unpack(spark: SparkSession, input_dir: str, bronze_dir: str) -> dict[str, int]:
    """Rebuild the bronze tables from all deliveries in `input_dir` and return the row count per table.

    Each file is parsed once into a staging table, from which each writer reads only the columns it needs.
    Malformed files and documents with type mismatches are recorded and trigger an alert without failing
    the load. A table is written even if no document contains its source array.
    """
    with scratch(spark):
        parsed_df = stage(
            parse_documents(read_deliveries(spark, input_dir, alert_dir=bronze_dir))
        )
        tables = {
            name: bronze_table(get_documents(parsed_df), name)
            for name in BRONZE_SCHEMAS
        }
        error_tables = {
            QUARANTINE_TABLE: get_malformed_files(parsed_df),
            MISTYPED_TABLE: get_mistyped_documents(parsed_df),
        }
        row_counts = write_tables(tables | error_tables, bronze_dir)
    for name in error_tables:
        Journal(spark, bronze_dir).alert(name, row_counts[name])
    log.info("Loaded %d issues into %s.", row_counts["src_issues"], bronze_dir)
    return row_counts


def unpack_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion and return row and null counts for every bronze column."""
    bronze_dir = new_work_folder(spark, "unpack")
    run_unpack(spark, data_dir, bronze_dir)
    return union_all(
        profile_columns(read_table(spark, bronze_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in BRONZE_SCHEMAS
    )
