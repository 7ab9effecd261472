"""Near real-time alerts for critical risk events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit, when

from casemart.functions.kpis import (
    CLOSED,
    CRITICAL_BUCKET,
    age_bucket,
    status_or_default,
)
from casemart.functions.timetext import parse_date, utc_date
from casemart.sources.storage import new_work_folder
from casemart.sources.tables import stream_table
from casemart.streaming.runner import (
    append_batch,
    deduplicate_stream,
    for_each_batch,
    read_appended,
)

RISK_TYPE = "risk_event"
CRITICAL_SEVERITY = "critical"

_SCHEMA = """
    version_id bigint, issue_id string, updated_at timestamp, title string, current_status string,
    age_days int, reason string"""


def detect_risk_alerts(feed_df: DataFrame) -> DataFrame:
    """Return the versions of open risk events that are critical by severity or by age as of `updated_at`."""
    status = status_or_default("issue_status.status")
    age_days = datediff(utc_date("updated_at"), parse_date("date_identified"))
    reason = when(
        col("custom_attribute_data.severity") == CRITICAL_SEVERITY, "severity"
    ).when(age_bucket(lit(True), age_days) == CRITICAL_BUCKET, "age")
    return (
        feed_df.filter((col("issue_type") == RISK_TYPE) & (status != CLOSED))
        .withColumns({"current_status": status, "age_days": age_days, "reason": reason})
        .filter(col("reason").isNotNull())
        .select(
            "version_id",
            "issue_id",
            "updated_at",
            "title",
            "current_status",
            "age_days",
            "reason",
        )
    )


def run_risk_alerts(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    state_dir: str,
    *,
    every: str | None = None,
) -> None:
    """Append an alert for each new critical version in the feed, deduplicated across batches."""
    alerts_df = deduplicate_stream(
        detect_risk_alerts(stream_table(spark, feed_dir, "issue_feed"))
    )
    alerts_dir = f"{output_dir}/risk_alerts"
    for_each_batch(
        alerts_df,
        lambda batch_df, batch_id: append_batch(batch_df, alerts_dir, batch_id),
        state_dir,
        every,
    )


def read_risk_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all alerts raised so far."""
    return read_appended(spark, f"{output_dir}/risk_alerts", _SCHEMA)


def stream_critical_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return an alert for every version of a critical risk event."""
    work_dir = new_work_folder(spark, "risk-alerts")
    run_risk_alerts(spark, data_dir, work_dir, f"{work_dir}/state")
    return read_risk_alerts(spark, work_dir)
