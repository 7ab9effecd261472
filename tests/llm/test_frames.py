from itertools import accumulate, product

from pyspark.sql.functions import col, least, lit

from casemart.llm.frames import pack_into_blocks, join_blocks, with_prefix_sums
from tests.compare import assert_rows_equal


def test_prefix_sums_accumulate_across_range_partitions_and_ties(spark, uncoalesced):
    df = spark.range(0, 300, 1, 4).select(least("id", lit(100)).alias("value"))
    values = [min(i, 100) for i in range(300)]
    assert_rows_equal(
        with_prefix_sums(df, ["value"], {"before": col("value")}),
        zip(values, accumulate(values, initial=0)),
    )


def test_block_join_emits_each_same_key_pair_once_when_most_blocks_are_empty(spark):
    df = spark.range(12).select((col("id") % 4).alias("key"), "id")
    query_blocks, item_blocks = (
        pack_into_blocks(df, "key", "id", lit(cost), limit=2) for cost in (1, 50)
    )
    joined_rows = (
        join_blocks(query_blocks, item_blocks, "key")
        .select("queries.id", "items.id")
        .collect()
    )
    expected = [
        (left, right)
        for left, right in product(range(12), repeat=2)
        if left % 4 == right % 4
    ]
    assert sorted(pair for row in joined_rows for pair in product(*row)) == expected
