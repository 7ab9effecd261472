"""Issue status, derived from the tracker's status field and the event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from casemart.functions.kpis import CLOSED, status_or_default
from casemart.functions.timetext import parse_timestamp
from casemart.operators.joins import lookup
from casemart.operators.rows import filter_not_null
from casemart.sources.bronze import read_bronze


def timed_events(events: DataFrame, *, epoch_seconds: bool = False) -> DataFrame:
    """Return `issue_id`, `event_name` and `event_ts` for events with a name and a parseable timestamp."""
    event_ts = parse_timestamp("event_timestamp", epoch_seconds=epoch_seconds)
    named_events = events.filter(col("event_name").isNotNull()).select(
        "issue_id", "event_name", event_ts.alias("event_ts")
    )
    return filter_not_null(named_events, "event_ts")


def event_log_aggregates() -> list[Column]:
    """Return aggregate expressions for an issue's last event and last close timestamp.

    Timestamp ties are broken by taking the greatest event name.
    """
    return [
        F.max("event_ts").alias("last_event_ts"),
        F.max(struct("event_ts", "event_name"))["event_name"].alias("last_event_name"),
        F.max(when(col("event_name") == CLOSED, col("event_ts"))).alias(
            "resolution_ts"
        ),
    ]


def with_event_log_summary(df: DataFrame, timestamped_events: DataFrame) -> DataFrame:
    """Add the `event_log_aggregates` columns by issue. They are null for issues with no timestamped events."""
    return lookup(
        df,
        timestamped_events.groupBy("issue_id").agg(*event_log_aggregates()),
        "issue_id",
    )


def resolve_status(issues: DataFrame, events: DataFrame) -> DataFrame:
    """Return each issue row's status and its origin: the source, the last event or the default."""
    origin = (
        when(col("source_status").isNotNull(), "source")
        .when(col("last_event_name").isNotNull(), "event")
        .otherwise("default")
    )
    return with_event_log_summary(issues, timed_events(events)).select(
        "issue_id",
        status_or_default("source_status", "last_event_name").alias("current_status"),
        origin.alias("status_origin"),
        "last_event_name",
        "last_event_ts",
    )


def hybrid_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve issue status from the tracker's status field, falling back to the event log, then to the default."""
    bronze = read_bronze(spark, data_dir)
    return resolve_status(bronze.issues, bronze.events)
