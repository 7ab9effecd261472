"""Forecast the remaining time to close open issues, using a Markov chain fitted to all traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from casemart.functions.kpis import CLOSED
from casemart.operators.joins import lookup
from casemart.plans.process.paths import build_trace_steps
from casemart.sources.bronze import read_bronze
from casemart.sources.storage import materialize, stage

HORIZON_STEPS = 30


def estimate_remaining_days(
    transitions: DataFrame, horizon: int = HORIZON_STEPS
) -> DataFrame:
    """Estimate `expected_days` over the next `horizon` steps per `state_name`, using join-based value iteration.

    `transitions` has one row per `from_state` and `to_state`, with its number of `steps` and their total `days`.
    """
    transitions = materialize(
        transitions.select("from_state", "to_state", "steps", "days").hint("rebalance")
    )
    with_estimates = transitions.withColumn("expected_days", lit(0.0))
    for _ in range(horizon):
        total_days = F.sum(
            col("days") + col("steps") * coalesce("expected_days", lit(0.0))
        )
        by_state = with_estimates.groupBy(col("from_state").alias("state_name"))
        estimates = materialize(
            by_state.agg((total_days / F.sum("steps")).alias("expected_days"))
        )
        with_estimates = lookup(
            transitions,
            estimates.withColumnRenamed("state_name", "to_state"),
            "to_state",
        )
    return estimates


def forecast_closing(steps: DataFrame, horizon: int = HORIZON_STEPS) -> DataFrame:
    """Return each open issue's latest state and expected days to close from it, given `build_trace_steps` output."""
    # Aggregate in a single pass: steps are summed per transition, while each issue's last entry keeps its own row.
    is_last_entry = col("to_state").isNull()
    summary = stage(
        steps.filter(col("from_state") != CLOSED)
        .groupBy(
            "from_state",
            "to_state",
            when(is_last_entry, col("issue_id")).alias("issue_id"),
        )
        .agg(
            count("*").alias("steps"),
            F.sum("days").alias("days"),
            F.max("event_ts").alias("state_ts"),
        )
    )
    estimates = estimate_remaining_days(summary.filter(~is_last_entry), horizon)
    open_issues = summary.filter(is_last_entry).withColumnRenamed(
        "from_state", "state_name"
    )
    return lookup(open_issues, estimates, "state_name").select(
        "issue_id",
        "state_name",
        "state_ts",
        coalesce("expected_days", lit(0.0)).alias("expected_days"),
    )


def expected_days_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each open issue's remaining days from the state transitions of all issues."""
    return forecast_closing(build_trace_steps(read_bronze(spark, data_dir).events))
