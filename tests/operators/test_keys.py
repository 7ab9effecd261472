from pyspark.sql.functions import lit, spark_partition_id

from casemart.operators.keys import dense_key, assign_surrogate_keys
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.tables import create_dataframe

MULTI_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


def test_dense_keys_follow_byte_order_across_range_partitions(spark, configure):
    configure(MULTI_PARTITION_SETTINGS)
    names = [str(i * 7919 % 1000) for i in range(1000)] + [
        "",
        "Z",
        "a",
        "～",
        "\U0001f600",
    ]
    keyed_df = dense_key(
        create_dataframe(spark, "name string", [(name,) for name in [*names, None]]),
        ["name"],
        "key",
    )
    assert keyed_df.select(spark_partition_id()).distinct().count() == 7
    assert_rows_equal(
        keyed_df, enumerate([None, *sorted(names, key=str.encode)], start=1)
    )


def test_dense_key_distributes_large_tie_group_across_partitions(spark, configure):
    configure(MULTI_PARTITION_SETTINGS)
    keyed_df = dense_key(
        spark.range(0, 6000, 1, 12).select(lit("same").alias("name")), ["name"], "key"
    )
    assert_rows_equal(keyed_df.select("key"), [(key,) for key in range(1, 6001)])
    assert (
        max(
            count
            for _, count in to_sorted_rows(
                keyed_df.groupBy(spark_partition_id()).count()
            )
        )
        <= 2000
    )


def test_new_surrogate_keys_start_after_max_and_existing_keys_are_preserved(spark):
    df = create_dataframe(
        spark, "name string, key bigint", [("m", 1), ("z", None), ("a", None)]
    )
    assert_rows_equal(
        assign_surrogate_keys(df, ["name"], "key", 7), [("m", 1), ("a", 8), ("z", 9)]
    )
    assert_rows_equal(
        assign_surrogate_keys(df.filter("key is null"), ["name"], "key", 0),
        [("a", 1), ("z", 2)],
    )
