"""Social network analysis of work handovers and issue co-ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    row_number,
    size,
    when,
)

from casemart.functions.timetext import elapsed_days, parse_timestamp
from casemart.operators.graph import connected_components, page_rank
from casemart.operators.joins import lookup
from casemart.operators.sequences import UNSLICED, Sequences
from casemart.sources.bronze import read_bronze
from casemart.sources.storage import materialize, stage

CENTRALITY_ITERATIONS = 20


def extract_handovers(events: DataFrame, *, with_slices: bool = False) -> DataFrame:
    """Return one row per change of user between an issue's consecutive events, with the elapsed `days`.

    `with_slices` adds each handover's sequence `slice`, which lets `build_handover_graph` avoid a shuffle.
    """
    user_events = events.select(
        "issue_id",
        parse_timestamp("event_timestamp").alias("event_ts"),
        col("triggered_by_user_id").alias("user_id"),
    )
    return (
        Sequences.of(user_events, ["issue_id"], ["event_ts", "user_id"])
        .rows(with_slices=with_slices)
        .filter(col("previous_user_id") != col("user_id"))
        .select(
            "issue_id",
            col("previous_user_id").alias("from_user_id"),
            col("user_id").alias("to_user_id"),
            elapsed_days("previous_event_ts", "event_ts").alias("days"),
            *(["slice"] if with_slices else []),
        )
    )


def build_handover_graph(handovers: DataFrame) -> DataFrame:
    """Aggregate the output of `extract_handovers` by source and target user.

    If `slice` is present, each unsliced issue is counted within its partition, at its first handover per user
    pair. Only the ids of sliced issues are shuffled, and there are at most a few per shuffle partition.
    """
    edge_keys = ["from_user_id", "to_user_id"]
    issue_count = count_distinct("issue_id")
    if "slice" in handovers.columns:
        window = Window.partitionBy(*edge_keys, "issue_id", "slice").orderBy("days")
        handovers = handovers.withColumn("is_first", row_number().over(window) == 1)
        sliced = col("slice") != UNSLICED
        issue_count = count_if(col("is_first") & ~sliced) + size(
            collect_set(when(sliced, col("issue_id")))
        )
    return handovers.groupBy(edge_keys).agg(
        count("*").alias("handovers"),
        issue_count.alias("issues"),
        avg("days").alias("mean_days"),
    )


def compute_user_pagerank(
    handovers: DataFrame, iterations: int = CENTRALITY_ITERATIONS
) -> DataFrame:
    """Compute each user's PageRank in the handover graph, weighted by handover count."""
    edges = (
        handovers.groupBy("from_user_id", "to_user_id")
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(edges, iterations).toDF(
        "user_id", "handovers_in", "handovers_out", "centrality"
    )


def find_owner_groups(owners: DataFrame) -> DataFrame:
    """Assign each owner to a connected component of the co-ownership graph, identified by its minimum user id.

    Linking each owner to the issue's minimum owner id yields the same components as linking all pairs.
    """
    ownership = owners.filter(col("user_id").isNotNull()).select("issue_id", "user_id")
    leads = stage(ownership.groupBy("issue_id").agg(F.min("user_id").alias("lead")))
    edges = (
        lookup(ownership, leads, "issue_id", "inner")
        .select("user_id", "lead")
        .toDF("source", "target")
    )
    components = connected_components(edges).toDF("user_id", "component")
    counts = leads.groupBy(col("lead").alias("user_id")).agg(
        count("*").alias("issues_led")
    )
    members = (
        ownership.select("user_id")
        .distinct()
        .join(counts, "user_id", "left")
        .join(components, "user_id", "left")
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "user_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("issues_led").alias("group_issues"),
    )
    return lookup(members, groups, "component", "inner").select(
        "user_id", "group_id", "group_size", "group_issues"
    )


def handover_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the handover-of-work network, with frequency and mean delay per user pair."""
    return build_handover_graph(
        extract_handovers(read_bronze(spark, data_dir).events, with_slices=True)
    )


def handover_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure key-person risk by how much work is handed over to each user, directly or indirectly."""
    return compute_user_pagerank(extract_handovers(read_bronze(spark, data_dir).events))


def co_owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify de facto teams of users connected directly or transitively by co-owned issues."""
    return find_owner_groups(read_bronze(spark, data_dir).owners)
