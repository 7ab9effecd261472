"""Mine a workflow model from the event log and replay each issue's trace against it.

The model is a dependency graph based on the Heuristics Miner (Weijters, van der Aalst and
Alves de Medeiros, 2006). An issue is in one state at a time, so there is no concurrency: every
split is an exclusive choice, and two states with frequent transitions in both directions form a loop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from casemart.operators.joins import lookup
from casemart.operators.rows import union_all
from casemart.plans.process.paths import (
    END,
    START,
    build_trace_steps,
    with_start_end_states,
)
from casemart.sources.bronze import read_bronze
from casemart.sources.storage import stage

_TRANSITION_KEY = ["from_state", "to_state"]


@dataclass(frozen=True)
class NoiseThresholds:
    """Thresholds for including a state or transition in the model.

    A transition's traffic is its distinct issue count, so one highly repetitive trace cannot skew the model.

    state_share: a state's minimum share of total traffic.
    transition_share: a transition's minimum share of its source state's outgoing traffic.
    dependency: minimum dependency measure (-1 to 1), or how strongly a transition outweighs its reverse.
    loop_share: share at which `dependency` is waived, treating the transition as a loop, not out-of-order events.
    """

    state_share: float = 0.01
    transition_share: float = 0.05
    dependency: float = 0.5
    loop_share: float = 0.1


def _drop_rare_states(counts: DataFrame, min_share: float) -> DataFrame:
    traffic = least(
        *(
            F.sum("issues").over(Window.partitionBy(state_col))
            for state_col in _TRANSITION_KEY
        )
    )
    min_traffic = min_share * counts.agg(F.sum("issues")).scalar()
    return (
        counts.withColumn("traffic", traffic)
        .filter(col("traffic") >= min_traffic)
        .drop("traffic")
    )


def mine_workflow(
    steps: DataFrame, thresholds: NoiseThresholds = NoiseThresholds()
) -> DataFrame:
    """Mine workflow transitions from `build_trace_steps` output, with their `construct` and outgoing `share`.

    In addition to transitions that meet the thresholds, each state keeps its most frequent incoming and
    outgoing transitions so that it stays connected. The windows run over one aggregated row per state pair.
    """
    by_transition = with_start_end_states(steps).groupBy(_TRANSITION_KEY)
    counts = stage(
        by_transition.agg(
            count("*").alias("steps"), count_distinct("issue_id").alias("issues")
        )
    )
    reverse_counts = counts.drop("steps").toDF("to_state", "from_state", "issues_back")
    pairs = (
        _drop_rare_states(counts, thresholds.state_share)
        .join(reverse_counts, _TRANSITION_KEY, "left")
        .fillna(0)
    )

    outgoing = Window.partitionBy("from_state")
    incoming = Window.partitionBy("to_state")
    forward = col("issues")
    is_self_loop = col("from_state") == col("to_state")
    backward = when(is_self_loop, 0).otherwise(col("issues_back"))
    traffic = when(~is_self_loop, forward)
    share = forward / F.sum(forward).over(outgoing)
    scored = pairs.withColumns(
        {
            "dependency": (forward - backward) / (forward + backward + 1),
            "share": share,
            "is_busiest": (traffic == F.max(traffic).over(outgoing))
            | (traffic == F.max(traffic).over(incoming)),
        }
    )
    has_strong_dependency = col("dependency") >= thresholds.dependency
    min_share = when(has_strong_dependency, thresholds.transition_share).otherwise(
        thresholds.loop_share
    )
    edges = scored.filter((col("share") >= min_share) | col("is_busiest"))

    undirected_pair = Window.partitionBy(
        least(*_TRANSITION_KEY), greatest(*_TRANSITION_KEY)
    )
    construct = (
        when(col("from_state") == START, "start")
        .when(col("to_state") == END, "end")
        .when(is_self_loop | (count("*").over(undirected_pair) > 1), "loop")
        .when(count("*").over(outgoing) > 1, "choice")
        .otherwise("sequence")
    )
    return edges.select(
        *_TRANSITION_KEY,
        construct.alias("construct"),
        "dependency",
        share.alias("share"),
        "issues",
        "steps",
    )


def compute_replay_fitness(steps: DataFrame, workflow: DataFrame) -> DataFrame:
    """Compute each issue's fitness (the share of its steps the workflow allows) and first deviation time.

    A trace may end in any state, so unfinished issues are not penalized.
    """
    observed_steps = with_start_end_states(steps.filter(col("to_state").isNotNull()))
    is_deviation = col("construct").isNull()
    return (
        lookup(
            observed_steps,
            workflow.select(*_TRANSITION_KEY, "construct"),
            _TRANSITION_KEY,
        )
        .groupBy("issue_id")
        .agg(
            count("*").alias("steps"),
            count_if(is_deviation).alias("deviations"),
            (count("construct") / count("*")).alias("fitness"),
            F.min(when(is_deviation, col("event_ts"))).alias("first_deviation_ts"),
        )
    )


def process_model_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine a workflow with choices and loops from the full event log and score each issue's fitness.

    `row_kind` is 'transition' for model rows and 'issue' for fitness scores.
    """
    steps = stage(build_trace_steps(read_bronze(spark, data_dir).events).drop("days"))
    workflow = stage(mine_workflow(steps))
    outputs = {"transition": workflow, "issue": compute_replay_fitness(steps, workflow)}
    return union_all(
        df.select(lit(kind).alias("row_kind"), "*") for kind, df in outputs.items()
    )
