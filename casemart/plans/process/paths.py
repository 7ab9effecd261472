"""State transitions and process variants derived from issue traces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bit_xor,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from casemart.functions.timetext import elapsed_days, parse_timestamp
from casemart.operators.joins import lookup
from casemart.operators.keys import dense_key
from casemart.operators.sequences import Sequences
from casemart.plans.process.timeline import link_trace_entries
from casemart.sources.bronze import read_bronze
from casemart.sources.storage import scratch, stage

START = "(start)"
END = "(end)"
SEPARATOR = ">"
_STATES_PER_SLICE = 10_000


def build_trace_steps(events: DataFrame) -> DataFrame:
    """Return one row per trace step with `issue_id`, `event_ts`, `from_state`, `to_state` and elapsed `days`.

    Each trace also includes a step from null to its first state and one from its last state to null.
    """
    is_end_step = col("_ends")
    end_flags = when(col("is_last"), lit([False, True])).otherwise(lit([False]))
    entries = link_trace_entries(events).withColumn("_ends", explode(end_flags))
    return entries.select(
        "issue_id",
        "event_ts",
        when(is_end_step, col("event_name"))
        .otherwise(col("previous_event_name"))
        .alias("from_state"),
        when(~is_end_step, col("event_name")).alias("to_state"),
        when(~is_end_step, elapsed_days("previous_event_ts", "event_ts")).alias("days"),
    )


def with_start_end_states(steps: DataFrame) -> DataFrame:
    """Replace the null states at trace boundaries with the `START` and `END` markers."""
    return steps.fillna({"from_state": START, "to_state": END})


def build_transition_graph(steps: DataFrame) -> DataFrame:
    """Build the directly-follows graph: one row per state pair, with frequency and mean delay."""
    edges = (
        with_start_end_states(steps)
        .groupBy("from_state", "to_state")
        .agg(
            count("*").alias("step_count"),
            count_distinct("issue_id").alias("issues"),
            avg("days").alias("mean_days"),
        )
    )
    share = col("step_count") / F.sum("step_count").over(
        Window.partitionBy("from_state")
    )
    return edges.select(
        "from_state",
        "to_state",
        "step_count",
        "issues",
        share.alias("step_share"),
        "mean_days",
    )


def _concat_in_order(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Concatenate the `text` values of each group, ordered by `position`."""
    texts = sort_array(collect_list(struct("position", "text")))["text"]
    return df.groupBy(*keys).agg(
        F.min("position").alias("position"), array_join(texts, SEPARATOR).alias("text")
    )


def find_shared_variants(events: DataFrame) -> DataFrame:
    """Rank variants shared by at least two issues by frequency, collapsing consecutive repeats of a state.

    Variants are compared by a 128-bit digest of their states and positions, which supports partial aggregation.
    Each variant string is built slice by slice from one representative trace and is never truncated.
    """
    entries = events.select(
        "issue_id", parse_timestamp("event_timestamp").alias("event_ts"), "event_name"
    )
    # A name containing the separator looks like multiple states in the variant string, so treat it as such.
    parts = split("event_name", SEPARATOR)
    traces = Sequences.of(
        entries.withColumn("parts", size(parts)),
        ["issue_id"],
        ["event_ts", "event_name"],
    )
    states = traces.runs("event_name").numbered("event_ts", "parts")
    states = states.select(
        "issue_id", "position", "parts", posexplode(parts).alias("part", "text")
    )
    states = stage(
        states.selectExpr("issue_id", "position - parts + part as position", "text")
    )

    hashes = (bit_xor(xxhash64(lit(salt), "position", "text")) for salt in range(2))
    digests = states.groupBy("issue_id").agg(struct(*hashes).alias("digest"))
    duration = elapsed_days(F.min("event_ts"), F.max("event_ts")).alias("days")
    durations = (
        entries.filter(col("event_name").isNotNull()).groupBy("issue_id").agg(duration)
    )
    paths = digests.join(durations, "issue_id").groupBy("digest")
    paths = stage(
        paths.agg(
            count("*").alias("issues"),
            avg("days").alias("mean_days"),
            F.min("issue_id").alias("issue_id"),
        )
    )

    shared = paths.filter(col("issues") > 1)
    representative_states = lookup(states, shared, "issue_id", "left_semi")
    slices = _concat_in_order(
        representative_states, "issue_id", floor(col("position") / _STATES_PER_SLICE)
    )
    variants = (
        _concat_in_order(slices, "issue_id")
        .withColumnRenamed("text", "variant")
        .join(shared, "issue_id")
    )
    share = col("issues") / paths.agg(F.sum("issues")).scalar()
    return dense_key(
        variants.withColumn("issue_share", share),
        [desc("issues"), "variant"],
        "variant_rank",
    ).select("variant", "issues", "issue_share", "mean_days", "variant_rank")


def state_transition_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the process map of direct state transitions, with frequency and mean delay."""
    return build_transition_graph(
        build_trace_steps(read_bronze(spark, data_dir).events)
    )


def process_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state sequences shared by multiple issues, with frequency and mean duration."""
    with scratch(spark):
        return find_shared_variants(read_bronze(spark, data_dir).events)
