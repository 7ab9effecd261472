"""Recover issue states overwritten by upserts and late-arriving versions skipped by watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    greatest,
    sort_array,
)

from casemart.functions.kpis import status_or_default
from casemart.functions.timetext import utc_date
from casemart.operators.calendar import days_between
from casemart.operators.joins import lookup
from casemart.operators.rows import get_latest_records
from casemart.operators.sequences import Sequences
from casemart.plans.feed.versions import get_latest_versions, distinct_user_ids
from casemart.sources.storage import materialize
from casemart.sources.tables import read_table

SUCCEEDED = "succeeded"


def build_scd2_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per issue and period of unchanged status and owners."""
    states = feed.select(
        "issue_id",
        "updated_at",
        "version_id",
        status_or_default("issue_status.status").alias("current_status"),
        array_join(sort_array(distinct_user_ids("owners")), ",").alias("owner_ids"),
    )
    deduplicated = materialize(
        get_latest_records(states, ["issue_id", "updated_at"], ["version_id"])
    )
    periods = Sequences.of(deduplicated, ["issue_id"], ["updated_at"]).runs(
        "current_status", "owner_ids"
    )
    return periods.numbered("updated_at").select(
        "issue_id",
        col("position").alias("period_no"),
        "version_id",
        "current_status",
        "owner_ids",
        col("updated_at").alias("valid_from"),
        col("following").alias("valid_to"),
        col("following").isNull().alias("is_current"),
    )


def find_missed_versions(feed: DataFrame, pull_runs: DataFrame) -> DataFrame:
    """Find versions that became visible only after the pull that should have ingested them.

    A pull covers updates after the previous watermark, up to and including its own. Exploding that
    window by day turns the range join into an equi-join that matches only a few pulls per day.
    """
    watermarks = pull_runs.filter(col("run_status") == SUCCEEDED).select(
        "run_status", col("cutoff_at").alias("due_at")
    )
    windows = Sequences.of(watermarks, ["run_status"], ["due_at"]).rows()
    days = days_between(
        utc_date(coalesce("previous_due_at", "due_at")), utc_date("due_at")
    )
    windows_by_day = windows.select(
        explode(days).alias("day"), "is_first", "previous_due_at", "due_at"
    )

    first_day = watermarks.agg(utc_date(F.min("due_at"))).scalar()
    versions = feed.select("version_id", "issue_id", "updated_at", "visible_at")
    updated_at = col("updated_at")
    due_at = col("due_at")
    in_window = (updated_at <= due_at) & (
        col("is_first") | (updated_at > col("previous_due_at"))
    )
    missed = (
        versions.withColumn("day", greatest(utc_date(updated_at), first_day))
        .join(windows_by_day, "day")
        .filter(in_window & (col("visible_at") > due_at))
        .select(*versions.columns, "due_at")
        .distinct()
    )
    latest_versions = get_latest_versions(feed).select(
        "issue_id", col("version_id").alias("latest_id")
    )
    is_latest = col("version_id") == col("latest_id")
    return lookup(missed, latest_versions, "issue_id", "inner").select(
        *missed.columns, is_latest.alias("is_latest")
    )


def issue_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of status and owners for each issue in the feed."""
    return build_scd2_history(read_table(spark, data_dir, "issue_feed"))


def watermark_missed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving versions that need a backfill because a last-success watermark skips them permanently."""
    return find_missed_versions(
        read_table(spark, data_dir, "issue_feed"),
        read_table(spark, data_dir, "pull_runs"),
    )
