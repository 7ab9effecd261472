import random

import pytest

from casemart.sources import keyed_table
from casemart.sources.keyed_table import KeyedTable
from tests.compare import assert_rows_equal, get_executed_plan
from tests.tables import create_dataframe

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = KeyedTable(
        spark, str(tmp_path / "a table [1]"), ["key"], SCHEMA, fold_every=3
    )
    seeded_table.upsert(create_dataframe(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 3)]))
    return seeded_table


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, table):
    snapshot_df = table.read()
    table.upsert(create_dataframe(spark, SCHEMA, [("a", 9), ("c", None)]))
    assert_rows_equal(table.read(), [("a", 9), ("b", 3), ("c", None)])
    table.upsert(
        create_dataframe(spark, SCHEMA, [("c", 4)]),
        clear=create_dataframe(spark, "key string", [("a",), ("c",)]),
    )
    assert_rows_equal(table.read(), [("b", 3), ("c", 4)])
    assert_rows_equal(snapshot_df, [("a", 1), ("a", 2), ("b", 3)])


@pytest.mark.usefixtures("either_join_strategy")
def test_read_keys_returns_current_rows_for_requested_keys(spark, table):
    table.upsert(create_dataframe(spark, SCHEMA, [("c", 1), ("d", 1)]))
    table.upsert(create_dataframe(spark, SCHEMA, [("c", 2)]))
    keys_df = create_dataframe(
        spark, "key string", [("a",), ("a",), ("c",), ("unknown",), (None,)]
    )
    assert_rows_equal(table.read_keys(keys_df), [("a", 1), ("a", 2), ("c", 2)])


def test_compaction_preserves_upserts_and_deletes(spark, table):
    rng, expected = random.Random(0), {"a": [1, 2], "b": [3]}
    for value in range(9):
        upsert_key, delete_key = rng.sample("abcde", 2)
        table.upsert(
            create_dataframe(spark, SCHEMA, [(upsert_key, value)]),
            clear=create_dataframe(spark, "key string", [(delete_key,)]),
        )
        expected |= {upsert_key: [value], delete_key: []}
        assert_rows_equal(
            table.read(),
            [(key, value) for key, values in expected.items() for value in values],
        )
    assert table.version == 10
    assert len(table.obsolete_folders()) == 9 + 2


def test_write_interrupted_before_commit_leaves_table_unchanged(
    spark, table, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    updates_df = create_dataframe(spark, SCHEMA, [("a", 9)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed_table, "write_text", fail_commit)
        table.upsert(updates_df)
    assert_rows_equal(table.read(), [("a", 1), ("a", 2), ("b", 3)])
    table.upsert(updates_df)
    assert_rows_equal(table.read(), [("a", 9), ("b", 3)])


def test_point_lookup_scans_small_fraction_of_table(spark, tmp_path):
    large_table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA)
    large_table.upsert(
        spark.range(0, 400_000, 1, 2).selectExpr(
            "md5(string(id)) as key", "int(id) as value"
        )
    )
    result_df = large_table.read_keys(
        spark.range(7, 8).selectExpr("md5(string(id)) as key")
    )
    assert [row.value for row in result_df.collect()] == [7]
    scan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 8000


def test_commit_metadata_persists_across_upserts_and_empty_upsert_is_noop(spark, table):
    table.upsert(create_dataframe(spark, SCHEMA, [("c", 1)]), batch=4)
    table.upsert(create_dataframe(spark, SCHEMA, [("d", 1)]))
    assert table.insert_new(create_dataframe(spark, SCHEMA, [("c", 2)])) == 0
    assert (table.version, table.notes) == (3, {"batch": 4})


def test_read_after_small_upsert_does_not_shuffle_existing_rows(
    spark, table, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table.upsert(create_dataframe(spark, SCHEMA, [("a", 9)]))
    assert "SortMergeJoin" not in get_executed_plan(table.read())
    assert_rows_equal(table.read(), [("a", 9), ("b", 3)])
    configure({"spark.casemart.broadcastBytes": "1"})
    assert "Broadcast" not in get_executed_plan(table.read())
    assert_rows_equal(table.read(), [("a", 9), ("b", 3)])
