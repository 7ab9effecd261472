import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha1, when

from casemart.operators.joins import BROADCAST_BYTES_SETTING, broadcast_if_small, lookup
from tests.compare import assert_rows_equal, get_executed_plan

# Disable automatic broadcast joins and lower the AQE thresholds so this small input is treated as skewed.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def test_lookup_splits_skewed_partition_between_aggregations_on_join_key(
    spark, configure
):
    configure(SKEW_JOIN_SETTINGS)
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(0, 90_000, 1, 8).select(
        skewed_key.alias("key"), sha1(col("id").cast("string")).alias("load")
    )
    counts_df = df.groupBy("key").count()
    baseline_df, skew_tolerant_df = (
        joined_df.groupBy("key").agg(F.sum("count"), F.max("load"))
        for joined_df in (
            df.join(counts_df, "key", "left"),
            lookup(df, counts_df, "key"),
        )
    )
    assert_rows_equal(skew_tolerant_df, baseline_df)
    assert "skew=true" in get_executed_plan(skew_tolerant_df)
    assert "skew=true" not in get_executed_plan(baseline_df)


@pytest.mark.parametrize("width, is_broadcast", [(1, True), (500, False)])
def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, configure, width, is_broadcast
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_BYTES_SETTING: "1000"}
    )
    lookup_df = broadcast_if_small(spark.range(10).withColumn("text", lit("x" * width)))
    assert (
        "BroadcastHashJoin"
        in get_executed_plan(lookup(spark.range(100), lookup_df, "id"))
    ) == is_broadcast
