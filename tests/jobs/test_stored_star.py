from datetime import date

import pytest

from casemart.jobs.gated_refresh import read_gated, run_quality_gate
from casemart.jobs.gold_upserts import run_feed_merge
from casemart.jobs.stored_star import (
    StarSchemaStore,
    all_sources_star_job,
    run_star_merge,
)
from casemart.plans.star import people
from casemart.sources.bronze import read_bronze
from casemart.sources.journal import Journal
from tests.compare import assert_rows_equal, get_executed_plan, count_scanned_rows
from tests.tables import (
    document,
    serialize_documents,
    timestamp_at_hour,
    version,
    write_input_tables,
)

VALID_FIELDS = {"raised_at_timestamp": "2025-01-01"}


def delivery(delivery_id: int, at_hour: float, *documents: dict) -> dict:
    return {
        "delivery_id": delivery_id,
        "file_path": f"{delivery_id}.json",
        "landed_at": timestamp_at_hour(at_hour),
        "body": serialize_documents(*documents),
    }


def test_latest_valid_change_wins_regardless_of_source_merge_order(spark, tmp_path):
    tracker_dir = write_input_tables(
        tmp_path / "tracker",
        src_issues=[{"issue_id": "z", "title": "bronze", "created_at": "2025-01-01"}],
        src_custom_attributes=[
            {"issue_id": "z", "attribute_key": "old", "attribute_value": "1"}
        ],
        issue_feed=[
            version(1, "tied", 5, ["from feed"], title="feed", **VALID_FIELDS),
            version(
                2,
                "z",
                5,
                ["replaced"],
                title="feed",
                custom_attribute_data={"review_round": 2},
                **VALID_FIELDS,
            ),
            version(3, "z", 9, ["invalid"], **VALID_FIELDS),
        ],
        issue_files=[
            delivery(7, 5, document("tied", Title="file")),
            delivery(8, 6, document("z", Title="file"), document("a")),
        ],
    )
    gold_dir = str(tmp_path / "gold")
    store = StarSchemaStore(spark, gold_dir)
    run_star_merge(spark, gold_dir, bronze_dir=tracker_dir, feed_dir=tracker_dir)
    assert_rows_equal(
        store.marts()["fct_issue_attributes"], [("z", "review_round", "2")]
    )
    run_star_merge(spark, gold_dir, input_dir=tracker_dir)

    marts = store.marts()
    versions = [table.version for table in store.tables]
    expected_titles = [(1, "z", "file"), (2, "tied", "feed"), (3, "a", "About a")]
    assert_rows_equal(
        marts["fct_issues"].select("issue_key", "issue_id", "title"), expected_titles
    )
    assert_rows_equal(
        marts["dim_person"].select("person_key", "source_user_id"),
        [(1, "from feed"), (2, "replaced")],
    )
    assert_rows_equal(marts["bridge_issue_people"], [("tied", 1, "Owner")])
    assert marts["fct_issue_attributes"].isEmpty()

    run_star_merge(
        spark,
        gold_dir,
        bronze_dir=tracker_dir,
        feed_dir=tracker_dir,
        input_dir=tracker_dir,
    )
    assert [table.version for table in store.tables] == versions
    assert_rows_equal(
        Journal(spark, gold_dir).alerts().select("subject", "count"),
        [("quarantined_changes", 1)],
    )
    with pytest.raises(ValueError, match="star merge"):
        run_feed_merge(spark, tracker_dir, tracker_dir, gold_dir)


def test_interrupted_merge_is_invisible_to_readers_and_recovered_before_next_merge(
    spark, tmp_path, stop_at_upsert
):
    gold_dir = str(tmp_path / "gold")

    def merge_change(sequence: int, issue_id: str) -> None:
        change = version(
            sequence,
            issue_id,
            sequence,
            [f"user {sequence}"],
            title=str(sequence),
            **VALID_FIELDS,
        )
        run_star_merge(
            spark,
            gold_dir,
            feed_dir=write_input_tables(tmp_path / str(sequence), issue_feed=[change]),
        )

    def read_committed_rows():
        marts = StarSchemaStore(spark, gold_dir).marts()
        return (
            marts["fct_issues"]
            .join(marts["bridge_issue_people"], "issue_id")
            .select("title", "person_key")
        )

    merge_change(1, "a")
    stop_at_upsert("bridge_issue_people")
    with pytest.raises(InterruptedError):
        merge_change(2, "a")
    assert_rows_equal(read_committed_rows(), [("1", 1)])
    merge_change(3, "b")
    assert_rows_equal(read_committed_rows(), [("2", 2), ("3", 3)])


def test_merge_stages_only_change_data_needed_by_marts(spark, tmp_path):
    events = [
        {"event": "raised", "timestamp": "2025-01-01", "by": {"Id": "only raised it"}},
        {"event": "closed", "timestamp": "2025-01-04"},
        {"event": "reopened", "timestamp": "2025-01-05"},
    ]
    change = document(
        "a", events=events, tags=["bulky"], attachments=[{"file_name": "bulky.log"}]
    )
    gold_dir = str(tmp_path / "gold")
    run_star_merge(
        spark,
        gold_dir,
        input_dir=write_input_tables(
            tmp_path / "tracker", issue_files=[delivery(1, 5, change)]
        ),
    )

    marts = StarSchemaStore(spark, gold_dir).marts()
    assert_rows_equal(
        marts["fct_issues"].select("issue_id", "resolution_date"),
        [("a", date(2025, 1, 4))],
    )
    assert_rows_equal(
        marts["dim_person"].select("source_user_id"), [("only raised it",)]
    )
    staged_changes = str(spark.read.parquet(f"{gold_dir}/changes/*").collect())
    assert (
        "2025-01-04" in staged_changes
        and "bulky" not in staged_changes
        and "reopened" not in staged_changes
    )


@pytest.fixture
def odd_tracker(tmp_path):
    """Write input tables with duplicate rows, null keys, and child rows of an invalid and a missing issue."""
    clean_issues = [
        {"issue_id": issue_id, "title": "", "created_at": "2025-01-01"}
        for issue_id in ("kept", "kept", "fed", "", None)
    ]
    issue_ids = ("kept", "fed", "", "failing", "absent", None)
    event_names = ["closed", "Closed", None, *["assigned", "triaged"] * 50]
    return write_input_tables(
        tmp_path / "tracker",
        src_issues=[*clean_issues, {"issue_id": "failing"}],
        src_owners=[
            {"issue_id": issue, "user_id": user}
            for issue in issue_ids
            for user in ("ann", "ann", None)
        ],
        src_events=[
            {"issue_id": issue, "event_name": name, "event_timestamp": "2025-01-03"}
            for issue in issue_ids
            for name in event_names
        ],
        issue_feed=[
            version(1, "fed", 5, ["bob", "bob", None], title="feed", **VALID_FIELDS)
        ]
        * 2,
        issue_files=[delivery(1, 5, document("filed"), document(None))],
    )


def test_reading_closed_events_from_silver_does_not_scan_other_events(
    spark, odd_tracker, tmp_path
):
    silver_dir = str(tmp_path / "silver")
    events_df = read_bronze(spark, odd_tracker).events
    silver = run_quality_gate(spark, odd_tracker, silver_dir)
    quarantined_df = read_gated(spark, silver_dir, "src_events", "quarantine")
    assert quarantined_df.columns == [*events_df.columns, "reason"]
    assert_rows_equal(
        silver.events.unionByName(quarantined_df.drop("reason")), events_df
    )
    assert count_scanned_rows(silver.events.filter("event_name = 'closed'")) == 3


def test_marts_skip_orphan_link_lookup_and_dim_person_rescan(
    spark, odd_tracker, tmp_path, monkeypatch
):
    lookups, gold_dir = [], str(tmp_path / "gold")
    monkeypatch.setattr(
        people, "broadcast_if_small", lambda ids: lookups.append(ids) or ids
    )
    run_star_merge(
        spark,
        gold_dir,
        bronze_dir=odd_tracker,
        feed_dir=odd_tracker,
        input_dir=odd_tracker,
    )
    marts = StarSchemaStore(spark, gold_dir).marts()
    assert_rows_equal(
        marts["bridge_issue_people"],
        [("", 1, "Owner"), ("kept", 1, "Owner"), ("fed", 2, "Owner")],
    )
    assert not lookups
    assert not [
        path
        for df in marts.values()
        for path in df.inputFiles()
        if "/dim_person/" in path
    ]


@pytest.mark.usefixtures("either_join_strategy")
def test_origins_are_looked_up_for_changed_issues_only(spark, odd_tracker):
    issues_df = all_sources_star_job(spark, odd_tracker)
    assert_rows_equal(
        issues_df.select("issue_id", "owner_count", "owner_ids", "origin"),
        [
            ("", 3, "ann", "bronze"),
            ("kept", 3, "ann", "bronze"),
            ("fed", 3, "bob", "feed"),
            ("filed", 0, "", "file"),
        ],
    )
    assert "IsNotNull(from_feed)" in get_executed_plan(issues_df)
    assert not [path for path in issues_df.inputFiles() if "/dim_person/" in path]
