"""Hourly file intake metrics: volume, bursts and malformed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, count_if, octet_length

from casemart.functions.kpis import sum_or_zero
from casemart.functions.timetext import utc_hour
from casemart.plans.bronze.documents import parse_files
from casemart.sources.keyed_table import KeyedTable
from casemart.sources.landing import DeliveryStream
from casemart.sources.storage import new_work_folder
from casemart.sources.tables import FILES_PER_BATCH
from casemart.streaming.runner import for_each_batch, make_upsert_handler

# An hour with more deliveries than this threshold is flagged as a burst.
INTAKE_LIMIT = 10

_SCHEMA = """
    hour_start timestamp, deliveries bigint, malformed bigint, document_count bigint, body_bytes bigint,
    is_burst boolean, needs_alert boolean"""


def get_monitor_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the monitoring table, with one row per hour."""
    return KeyedTable(spark, f"{output_dir}/hourly_intake", ["hour_start"], _SCHEMA)


def hourly_intake(
    deliveries_df: DataFrame, intake_limit: int = INTAKE_LIMIT
) -> DataFrame:
    """Aggregate deliveries by the UTC hour in which they landed, regardless of processing time."""
    return (
        parse_files(deliveries_df)
        .groupBy(utc_hour("landed_at").alias("hour_start"))
        .agg(
            count("*").alias("deliveries"),
            count_if(col("documents").isNull()).alias("malformed"),
            sum_or_zero(array_size("documents")).alias("document_count"),
            sum_or_zero(octet_length("body")).alias("body_bytes"),
        )
        .withColumns(
            {
                "is_burst": col("deliveries") > intake_limit,
                "needs_alert": col("malformed") > 0,
            }
        )
    )


def run_intake_monitor(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    state_dir: str,
    *,
    intake_limit: int = INTAKE_LIMIT,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> None:
    """Update the monitoring table with new files from `landing_dir`."""
    source = DeliveryStream(spark, landing_dir, state_dir, output_dir)
    hourly_df = hourly_intake(source.rows(files_per_batch), intake_limit)
    for_each_batch(
        hourly_df,
        make_upsert_handler(get_monitor_table(spark, output_dir)),
        state_dir,
        every,
        source.catch_up,
    )


def stream_intake_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files and return hourly volumes, burst flags and malformed file counts."""
    work_dir = new_work_folder(spark, "intake-monitor")
    run_intake_monitor(spark, data_dir, work_dir, f"{work_dir}/state")
    return get_monitor_table(spark, work_dir).read()
