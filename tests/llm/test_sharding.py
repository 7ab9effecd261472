import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from casemart.llm.sharding import assign_shards, write_shards
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_documents_df, with_clashing_columns


def brute_force_minimax_shard_size(sizes: list[int], num_shards: int) -> int:
    """Return the smallest possible maximum shard size by trying every combination of split points."""

    @cache
    def solve(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), solve(end, remaining_shards - 1))
            for end in range(start, len(sizes) + 1)
        )

    return solve(0, num_shards)


@pytest.mark.parametrize("shards, grid_lines", [(1, 16_384), (5, 24), (16, 16_384)])
def test_minimizes_max_shard_size_over_contiguous_partitions(
    spark, uncoalesced, shards, grid_lines
):
    rng = random.Random(shards)
    texts = dict(enumerate("x" * int(rng.lognormvariate(4, 1)) for _ in range(200)))
    result = assign_shards(
        make_documents_df(spark, texts.items()), shards, grid_lines=grid_lines
    ).collect()

    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in sorted(result, key=lambda row: (row.shard, row.slot)):
        group_sizes[texts[row.doc_id], row.shard] += row.size
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert [text for text, _ in group_sizes] == list(dict.fromkeys(texts.values()))
    assert (
        max(shard_sizes.values())
        == brute_force_minimax_shard_size(list(group_sizes.values()), shards)
        and max(shard_sizes) < shards
    )
    assert (
        all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
        and len(result) == 200
    )


def test_isolates_oversized_group_and_balances_remaining_shards(spark, uncoalesced):
    rows = [
        (doc_id, "copy" if doc_id >= 30 and doc_id % 2 else f"{doc_id:04d}")
        for doc_id in range(90)
    ]
    shard_counts_df = (
        assign_shards(make_documents_df(spark, rows), 7)
        .groupBy("shard")
        .count()
        .orderBy("shard")
    )
    assert [row["count"] for row in shard_counts_df.collect()] == [
        11,
        11,
        9,
        30,
        11,
        11,
        7,
    ]


def test_assigns_shards_to_edge_case_rows(spark):
    rows = [
        (3, None),
        (1, ""),
        (None, "é"),
        (5, None),
        (4, "ab"),
        (4, "ab"),
        (9, "x" * 3_000_000),
    ]
    expected = [
        (None, 3, 0, 0),
        (1, 1, 1, 0),
        (3, 1, 1, 1),
        (5, 1, 1, 2),
        (4, 3, 2, 0),
        (4, 3, 2, 1),
        (9, 3_000_001, 3, 0),
    ]
    assert_rows_equal(
        assign_shards(with_clashing_columns(make_documents_df(spark, rows)), 4),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 16).count() == 0


def test_write_shards_preserves_input_columns(spark, tmp_path):
    write_shards(
        with_clashing_columns(
            make_documents_df(spark, [(2, "b"), (1, "a"), (3, "ccc")])
        ),
        f"{tmp_path}/out",
        2,
    )
    output_df = spark.read.parquet(f"{tmp_path}/out").select(
        "doc_id", "text", "size", "shard", "slot"
    )
    assert_rows_equal(
        output_df,
        [(1, "a", "mine", 0, 0), (2, "b", "mine", 0, 1), (3, "ccc", "mine", 1, 0)],
    )
