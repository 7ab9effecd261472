import pytest

from casemart.jobs.gold_upserts import (
    AttributeFact,
    DepartmentBridge,
    IssueFact,
    PeopleBridge,
    PersonDimension,
    run_feed_merge,
)
from casemart.jobs.marts import read_mart
from casemart.jobs.stored_star import run_gold_export
from casemart.sources.bronze import read_bronze
from casemart.sources.landing import read_deliveries
from casemart.sources.tables import read_table
from tests.compare import assert_rows_equal
from tests.tables import (
    append_parquet_file,
    write_landing_file,
    document,
    serialize_documents,
    version,
    write_input_tables,
)


@pytest.fixture
def bronze(spark, tmp_path):
    dated_issue = {
        "issue_id": "m",
        "created_at": "2025-01-02",
        "date_identified": "2025-01-01",
    }
    bronze_dir = write_input_tables(
        tmp_path / "bronze",
        src_issues=[
            dated_issue,
            dated_issue,
            {"issue_id": "n"},
            {"issue_id": "c"},
            {"issue_id": "c", "details": "differs"},
        ],
        src_owners=[
            {"issue_id": "m", "user_id": "um"},
            {"issue_id": "n", "user_id": "un"},
        ],
        src_custom_attributes=[
            {"issue_id": issue_id, "attribute_key": "old", "attribute_value": "1"}
            for issue_id in "mmn"
        ],
    )
    return read_bronze(spark, bronze_dir)


@pytest.fixture
def feed(spark, tmp_path_factory):
    def make_feed_df(*versions):
        feed_dir = tmp_path_factory.mktemp("feed")
        append_parquet_file(feed_dir, "issue_feed", versions)
        return read_table(spark, str(feed_dir), "issue_feed")

    return make_feed_df


def test_issue_merge_preserves_keys_recomputes_ages_and_ignores_stale_versions(
    spark, tmp_path, bronze, feed
):
    fact = IssueFact(spark, str(tmp_path))
    fact.load(bronze)
    assert_rows_equal(fact.set_aside.read().select("issue_id"), [("c",), ("c",)])

    new_versions = [
        version(1, "n", 5, title="edited"),
        version(2, "a", 5, raised_at_timestamp="2025-01-21"),
    ]
    assert_rows_equal(
        fact.merge(feed(*new_versions)).select(
            "issue_key", "issue_id", "issue_age_days", "merge_action"
        ),
        [(1, "m", 20, "untouched"), (2, "n", 0, "updated"), (3, "a", 0, "inserted")],
    )
    second_merge_df = fact.merge(
        feed(*new_versions, version(3, "n", 4, title="stale"), version(4, "A", 1))
    )
    assert_rows_equal(
        second_merge_df.select("issue_key", "title", "merge_action"),
        [
            (1, None, "untouched"),
            (2, "edited", "untouched"),
            (3, None, "untouched"),
            (4, None, "inserted"),
        ],
    )


def test_interrupted_person_merge_does_not_assign_duplicate_keys(
    spark, tmp_path, bronze, feed, stop_at_upsert
):
    person_dim = PersonDimension(spark, str(tmp_path))
    person_dim.load(bronze)
    first_version = version(
        1, "n", 1, ["a"], modified_by_user={"id": "um", "friendly_name": "Al"}
    )
    stop_at_upsert("dim_person")
    with pytest.raises(InterruptedError):
        person_dim.merge(feed(first_version))

    person_dim.merge(feed(version(2, "n", 2, ["b"])))
    assert_rows_equal(
        person_dim.merge(feed(first_version, version(2, "n", 2, ["b"]))).drop("email"),
        [
            (1, "um", "Al", "Modifier,Owner", "updated"),
            (2, "un", "Unknown", "Owner", "untouched"),
            (3, "b", "Unknown", "Owner", "untouched"),
            (4, "a", "Unknown", "Owner", "inserted"),
        ],
    )
    table_version_before_replay = person_dim.table.version
    person_dim.merge(feed(first_version))
    assert person_dim.table.version == table_version_before_replay


def test_department_merge_is_null_safe_replaces_links_and_ignores_stale_versions(
    spark, tmp_path, feed
):
    department_rows = [
        {"issue_id": "m"},
        {"issue_id": "m", "department_name": "Old"},
        {"issue_id": "n", "department_name": "Old"},
    ]
    bridge = DepartmentBridge(spark, str(tmp_path))
    bridge.load(
        read_bronze(
            spark,
            write_input_tables(tmp_path / "in", src_departments=department_rows * 2),
        )
    )
    reassigned_version = version(
        1,
        "m",
        5,
        departments=[
            None,
            {"type": None},
            {"type": {"name": "New"}},
            {"type": {"name": "New"}},
        ],
    )
    assert_rows_equal(
        bridge.merge(feed(reassigned_version, reassigned_version)).drop(
            "department_type_id"
        ),
        [
            ("m", None, "confirmed"),
            ("m", "New", "inserted"),
            ("m", "Old", "deleted"),
            ("n", "Old", "untouched"),
        ],
    )
    bridge.merge(
        feed(
            reassigned_version,
            version(2, "m", 4, departments=[{"type": {"name": "Old"}}]),
        )
    )
    assert_rows_equal(
        bridge.read(), [("m", None, None), ("m", None, "New"), ("n", None, "Old")]
    )
    assert bridge.table.version == 2


def test_stale_version_does_not_restore_deleted_links(spark, tmp_path, bronze, feed):
    bridge = PeopleBridge(spark, str(tmp_path))
    bridge.load(bronze)
    merged_df = bridge.merge(feed(version(1, "n", 5)))
    assert_rows_equal(
        merged_df, [("m", "um", "Owner", "untouched"), ("n", "un", "Owner", "deleted")]
    )
    bridge.merge(feed(version(2, "n", 4, ["un"])))
    assert_rows_equal(bridge.read(), [("m", "um", "Owner")])


def test_merged_tables_are_exported_as_marts_with_consistent_keys(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "tracker",
        src_issues=[{"issue_id": "m", "modified_by_user_id": "old"}],
        issue_feed=[
            version(
                1, "a", 1, ["new"], modified_by_user={"id": "new"}, departments=[None]
            )
        ],
    )
    gold_dir = str(tmp_path / "gold")
    mart_dir = str(tmp_path / "marts")
    run_feed_merge(spark, input_dir, input_dir, gold_dir)
    assert run_gold_export(spark, gold_dir, mart_dir) == {
        "dim_person": 2,
        "fct_issues": 2,
        "bridge_issue_people": 1,
        "bridge_issue_departments": 1,
        "fct_issue_attributes": 0,
    }
    fact_df = read_mart(spark, mart_dir, "fct_issues").select(
        "issue_key", "modified_by_person_key", "is_orphaned"
    )
    assert_rows_equal(fact_df, [(1, 1, True), (2, 2, False)])
    assert_rows_equal(
        read_mart(spark, mart_dir, "bridge_issue_people"), [("a", 2, "Owner")]
    )


def test_latest_document_replaces_all_issue_attributes(spark, tmp_path, bronze):
    attribute_fact = AttributeFact(spark, str(tmp_path))
    landing_dir = tmp_path / "landing"
    attribute_fact.load(bronze)
    write_landing_file(
        landing_dir,
        "later.json",
        serialize_documents(
            document("n", CustomAttributeData={"new": [1], "old": None})
        ),
        at_hour=2,
    )
    write_landing_file(
        landing_dir,
        "earlier.json",
        serialize_documents(document("n", CustomAttributeData={"old": 2})),
        at_hour=1,
    )
    for name in ("later.json", "earlier.json", "later.json"):
        merged_df = attribute_fact.merge(
            read_deliveries(spark, str(landing_dir), [name])
        )
        assert_rows_equal(
            merged_df.drop("delivery_id"), [("m", "old", "1"), ("n", "new", "[1]")]
        )
