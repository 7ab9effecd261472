import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id, when

from casemart.operators.sequences import SLICE_ROWS_SETTING, Sequences
from tests.compare import assert_rows_equal
from tests.tables import create_dataframe

SCHEMA = "key string, place int, state string, weight int"


@pytest.fixture(scope="module")
def rows():
    """Return small groups plus a hot key with runs and null gaps spanning slices and many duplicates at both ends."""
    rng = random.Random(0)
    hot_key_rows = [
        ("long", position, rng.choice([None, None, "a", "b"]), position % 3)
        for position in range(300)
    ]
    hot_key_rows += [("long", position, None, 1) for position in range(300, 500)] + [
        ("long", 500, "z", 1)
    ]
    small_group_rows = [
        (f"k{i}", position, "a", 2) for i in range(20) for position in range(i % 4)
    ]
    duplicates = (
        hot_key_rows[:1] * 80
        + hot_key_rows[-1:] * 80
        + [("same", 1, "a", 1)] * 80
        + small_group_rows[:5]
    )
    return (
        hot_key_rows
        + small_group_rows
        + duplicates
        + [(None, 1, "a", 1), ("long", None, "a", 1)]
    )


def _group_by_key(rows):
    valid_rows = sorted(
        {row for row in rows if None not in row[:2]}, key=lambda row: row[:2]
    )
    return [list(group) for _, group in groupby(valid_rows, key=lambda row: row[0])]


@pytest.fixture(params=[1, 40, 10_000], ids=["thin slices", "wide slices", "unsliced"])
def sequences(spark, configure, rows, request):
    configure({SLICE_ROWS_SETTING: str(request.param)})
    result = Sequences.of(create_dataframe(spark, SCHEMA, rows), ["key"], ["place"])
    assert (result.cuts is None) == (request.param == 10_000)
    return result


def test_lag_lead_and_running_totals_match_python_reference(sequences, rows):
    expected_rows, expected_numbered = [], []
    for group in _group_by_key(rows):
        for index, row in enumerate(group):
            previous = group[index - 1][1:] if index else (None, None, None)
            expected_rows.append((*row, *previous, index == 0, index == len(group) - 1))
            next_state = next(
                (state for _, _, state, _ in group[index + 1 :] if state), None
            )
            expected_numbered.append(
                (*row, next_state, sum(weight for *_, weight in group[: index + 1]))
            )
    assert_rows_equal(sequences.rows(), expected_rows)
    assert_rows_equal(sequences.numbered("state", "weight"), expected_numbered)


def test_runs_continue_across_slice_boundaries(sequences, rows):
    expected = []
    for group in _group_by_key(rows):
        starts = [next(run)[1] for _, run in groupby(group, key=lambda row: row[2])]
        intervals = enumerate(zip(starts, [*starts[1:], None]), start=1)
        expected += [
            (group[0][0], run_number, start, end)
            for run_number, (start, end) in intervals
        ]
    assert_rows_equal(
        sequences.runs("state")
        .numbered("place")
        .select("key", "position", "place", "following"),
        expected,
    )


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure(
        {
            SLICE_ROWS_SETTING: "1000",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    result_df = Sequences.of(
        spark.range(90_000).withColumn("key", skewed_key), ["key"], ["id"]
    ).rows()
    partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
        count_if(col("key") == -1).alias("hot_rows")
    )
    assert partition_counts_df.agg(F.max("hot_rows")).first()[0] < 30_000 / 3
