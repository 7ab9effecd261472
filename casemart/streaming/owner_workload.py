"""Incrementally maintain each owner's workload from a stream of issue versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from casemart.functions.kpis import CLOSED, status_or_default
from casemart.operators.rows import filter_newer_records, union_all
from casemart.plans.feed.versions import (
    VERSION_ORDER,
    get_latest_versions,
    distinct_user_ids,
)
from casemart.sources.keyed_table import KeyedTable
from casemart.sources.storage import cached, new_work_folder
from casemart.sources.tables import stream_table
from casemart.streaming.runner import for_each_batch

_COUNTS = ("issues", "open_issues", "customer_impacting")
_ISSUE_SCHEMA = """
    issue_id string, updated_at timestamp, version_id bigint, owner_ids array<string>, is_open boolean,
    impacts_customer boolean"""
_WORKLOAD_SCHEMA = (
    "user_id string, issues bigint, open_issues bigint, customer_impacting bigint"
)


def _compute_workload_deltas(issues_df: DataFrame, sign: int) -> DataFrame:
    """Return count deltas for each issue and owner. A negative `sign` retracts the issue's contribution."""
    conditions = (lit(True), col("is_open"), col("is_open") & col("impacts_customer"))
    delta_columns = [
        when(condition, sign).otherwise(0).alias(name)
        for name, condition in zip(_COUNTS, conditions)
    ]
    return issues_df.select(explode("owner_ids").alias("user_id"), *delta_columns)


class WorkloadTables:
    """Tables holding the current version of each issue and the derived per-owner counts."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.issues = KeyedTable(
            spark, f"{output_dir}/current_issues", ["issue_id"], _ISSUE_SCHEMA
        )
        self.workload = KeyedTable(
            spark, f"{output_dir}/owner_workload", ["user_id"], _WORKLOAD_SCHEMA
        )

    def apply(self, versions_df: DataFrame, batch_id: int) -> None:
        """Add versions newer than the stored ones to the counts, and retract the versions they supersede.

        The workload table is written first, along with a batch marker, so a batch replayed after a
        failure between the two writes is not double-counted.
        """
        incoming_df = get_latest_versions(
            versions_df,
            distinct_user_ids("owners").alias("owner_ids"),
            (status_or_default("issue_status.status") != CLOSED).alias("is_open"),
            "impacts_customer",
        )
        with cached(incoming_df), cached(
            self.issues.read_keys(incoming_df)
        ) as existing_df:
            updates_df = filter_newer_records(
                incoming_df, existing_df, ["issue_id"], VERSION_ORDER
            )
            batch_marker = {"batch_id": batch_id, "after_version": self.issues.version}
            if self.workload.notes.get("counted") != batch_marker:
                superseded_df = existing_df.join(updates_df, "issue_id", "left_semi")
                deltas_df = _compute_workload_deltas(updates_df, 1).union(
                    _compute_workload_deltas(superseded_df, -1)
                )
                by_owner = union_all(
                    [deltas_df, self.workload.read_keys(deltas_df)]
                ).groupBy("user_id")
                self.workload.upsert(
                    by_owner.agg(*(F.sum(name).alias(name) for name in _COUNTS)),
                    counted=batch_marker,
                )
            self.issues.upsert(updates_df)

    def read(self) -> DataFrame:
        """Read the workload counts of users who currently own at least one issue."""
        return self.workload.read().filter(col("issues") > 0)


def run_owner_workload(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    state_dir: str,
    *,
    every: str | None = None,
) -> None:
    """Apply new versions from the feed to the current issues and owner workload tables."""
    versions_df = stream_table(spark, feed_dir, "issue_feed")
    projected_df = versions_df.select(
        "issue_id", *VERSION_ORDER, "owners", "issue_status", "impacts_customer"
    )
    for_each_batch(
        projected_df, WorkloadTables(spark, output_dir).apply, state_dir, every
    )


def stream_owner_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return total, open and customer-impacting issue counts per owner."""
    work_dir = new_work_folder(spark, "owner-workload")
    run_owner_workload(spark, data_dir, work_dir, f"{work_dir}/state")
    return WorkloadTables(spark, work_dir).read()
