"""The raw zone: an append-only audit trail of every delivery, byte for byte."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2, when

from casemart.functions.timetext import utc_date
from casemart.operators.sequences import Sequences
from casemart.sources.landing import (
    DELIVERY_KEY,
    DELIVERY_ORDER,
    DELIVERY_TABLE,
    read_deliveries,
)
from casemart.sources.schemas import TABLE_SCHEMAS
from casemart.sources.storage import exists, stage, new_work_folder
from casemart.sources.tables import write_and_count, table_path

_SCHEMA = f"{TABLE_SCHEMAS[DELIVERY_TABLE]}, byte_count bigint, body_sha256 string"


def read_raw_zone(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the stored deliveries, with each body's size and checksum as recorded at ingestion."""
    return spark.read.schema(_SCHEMA).parquet(table_path(raw_dir, DELIVERY_TABLE))


def run_landing(spark: SparkSession, input_dir: str, raw_dir: str) -> dict[str, int]:
    """Append new deliveries, including malformed ones, and return the number appended.

    The raw zone is itself an `issue_files` table, so any job can be replayed from it.
    """
    path = table_path(raw_dir, DELIVERY_TABLE)
    join_key = list(DELIVERY_KEY)
    incoming = read_deliveries(spark, input_dir, alert_dir=raw_dir)
    if exists(spark, path):
        # Find already stored deliveries by key only, to avoid shuffling the bodies when the overlap is small.
        duplicate_keys = stage(
            read_raw_zone(spark, raw_dir)
            .select(join_key)
            .join(incoming.select(join_key), join_key, "left_semi")
        )
        incoming = incoming.join(duplicate_keys, join_key, "left_anti")
    audit_columns = {
        "byte_count": octet_length("body").cast("bigint"),
        "body_sha256": sha2("body", 256),
    }
    landed_count = write_and_count(
        incoming.withColumns(audit_columns), lambda df: df.write.parquet(path, "append")
    )
    return {DELIVERY_TABLE: landed_count}


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Classify each delivery as "first", "same" or "changed" by comparing consecutive checksums per file path."""
    sequenced = Sequences.of(
        deliveries.drop("body"), ["file_path"], DELIVERY_ORDER
    ).rows()
    delivery_kind = (
        when(col("is_first"), "first")
        .when(col("previous_body_sha256").eqNullSafe(col("body_sha256")), "same")
        .otherwise("changed")
    )
    return sequenced.select(
        "delivery_id",
        "file_path",
        utc_date("landed_at").alias("landed_date"),
        "byte_count",
        "body_sha256",
        delivery_kind.alias("delivery_kind"),
    )


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every delivered file unmodified and distinguish first deliveries from redeliveries."""
    raw_dir = new_work_folder(spark, "raw")
    run_landing(spark, data_dir, raw_dir)
    return audit_deliveries(read_raw_zone(spark, raw_dir))
