"""Conformance checks against the expected issue lifecycle: rework and rule violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, trunc, when

from casemart.functions.kpis import CLOSED, RAISED, REOPENED
from casemart.functions.timetext import elapsed_days, utc_date
from casemart.plans.process.timeline import link_trace_entries
from casemart.sources.bronze import read_bronze


def compute_monthly_rework(entries: DataFrame) -> DataFrame:
    """Compute reopen counts, rate and mean delay by month of first closure. Any exit from closed is a reopening."""
    is_closing = col("event_name") == CLOSED
    is_reopening = ~is_closing & (col("previous_event_name") == CLOSED)
    issues = (
        entries.filter(is_closing | is_reopening)
        .groupBy("issue_id")
        .agg(
            F.min(when(is_closing, col("event_ts"))).alias("closed_ts"),
            F.min(when(is_reopening, col("event_ts"))).alias("reopened_ts"),
            count_if(is_reopening).alias("reopenings"),
        )
    )
    return issues.groupBy(
        trunc(utc_date("closed_ts"), "month").alias("month_start")
    ).agg(
        count("*").alias("closed_issues"),
        count("reopened_ts").alias("reopened_issues"),
        (count("reopened_ts") / count("*")).alias("reopen_rate"),
        F.sum("reopenings").alias("reopenings"),
        avg(elapsed_days("closed_ts", "reopened_ts")).alias("mean_days_to_reopen"),
    )


def find_lifecycle_violations(entries: DataFrame) -> DataFrame:
    """Find issues that don't start as raised, are raised again, or follow a closure with anything but a reopening."""
    event_name = col("event_name")
    is_first = col("is_first")
    bad_start = is_first & (event_name != RAISED)
    raised_again = ~is_first & (event_name == RAISED)
    after_close = (col("previous_event_name") == CLOSED) & (event_name != REOPENED)
    return (
        entries.groupBy("issue_id")
        .agg(
            count("*").alias("entries"),
            bool_or(bad_start).alias("bad_start"),
            count_if(raised_again).alias("raised_again"),
            count_if(after_close).alias("after_close"),
            F.min(when(bad_start | raised_again | after_close, col("event_ts"))).alias(
                "first_violation_ts"
            ),
        )
        .filter(col("first_violation_ts").isNotNull())
    )


def reopen_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reopen rate and mean days to reopen, by month of first closure."""
    return compute_monthly_rework(
        link_trace_entries(read_bronze(spark, data_dir).events)
    )


def lifecycle_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues whose event log violates the expected lifecycle."""
    return find_lifecycle_violations(
        link_trace_entries(read_bronze(spark, data_dir).events)
    )
