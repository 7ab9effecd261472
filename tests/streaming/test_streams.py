"""Test that each streaming job matches its reference SQL after out-of-order micro-batches and a restart."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from casemart.jobs.stored_star import (
    StarSchemaStore,
    read_exported_issues,
    run_gold_export,
)
from casemart.jobs.unpack import run_unpack
from casemart.plans.star.issues import SUMMARY_COLUMNS
from casemart.sources.bronze import read_bronze_permissive
from casemart.sources.journal import Journal
from casemart.sources.tables import BATCH_BYTES_SETTING
from casemart.sql_specs import build_sql
from casemart.streaming.event_log import (
    read_event_log,
    read_event_quarantine,
    run_event_log,
)
from casemart.streaming.event_state import run_event_state, get_state_table
from casemart.streaming.file_arrival import IssueFactIngestor, run_file_arrival
from casemart.streaming.intake_monitor import get_monitor_table, run_intake_monitor
from casemart.streaming.owner_workload import WorkloadTables, run_owner_workload
from casemart.streaming.risk_alerts import read_risk_alerts, run_risk_alerts
from casemart.streaming.star_arrival import run_feed_arrival, run_star_arrival
from tests.awkward import MALFORMED_BODIES, make_edge_case_tables
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows, run_sql
from tests.tables import (
    append_parquet_file,
    write_landing_file,
    document,
    serialize_documents,
    version,
)


@pytest.fixture
def folders(tmp_path):
    return [str(tmp_path / name) for name in ("input", "output", "state")]


@pytest.fixture
def feed_in_pieces(spark, folders, configure):
    """Return a helper that runs a job on two files, one per micro-batch, then adds a third and restarts the job."""
    configure({BATCH_BYTES_SETTING: "1"})

    def run_in_batches(run_job, table, *, expect_failure):
        rows = make_edge_case_tables()[table]
        random.Random(0).shuffle(rows)
        append_parquet_file(folders[0], table, rows[0::3])
        append_parquet_file(folders[0], table, rows[1::3])
        if expect_failure:
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                run_job(spark, *folders)
        else:
            run_job(spark, *folders)
        append_parquet_file(folders[0], table, rows[2::3])
        run_job(spark, *folders)
        assert len(list(Path(folders[2]).glob("commits/[0-9]*"))) == 3
        return folders[1]

    return run_in_batches


def test_file_arrival_recovers_from_partially_written_bronze_batch(
    spark, awkward_dir, feed_in_pieces, stop_at_upsert
):
    stop_at_upsert("src_events", 2)
    ingestor = IssueFactIngestor(
        spark, feed_in_pieces(run_file_arrival, "issue_files", expect_failure=True)
    )
    fact_df = ingestor.read_fact().select("issue_id", "delivery_id", *SUMMARY_COLUMNS)
    assert_matches_sql(fact_df, "file_arrival_job", awkward_dir)
    assert_matches_sql(ingestor.bronze.batches(), "bronze_batch_overwrite", awkward_dir)
    assert ingestor.bronze.quarantined.read().count() == len(MALFORMED_BODIES)


def test_file_arrival_quarantines_and_alerts_on_invalid_landing_files(spark, folders):
    landing_dir = Path(folders[0])
    write_landing_file(
        landing_dir,
        "a.json",
        serialize_documents(document("a"), document("b")),
        at_hour=1,
    )
    write_landing_file(
        landing_dir,
        "delivery=2/a.json",
        serialize_documents(document("a", Title=None, RaisedAtTimestamp="n/a")),
        at_hour=900,
    )
    # Synthetic malformed JSON file.
    write_landing_file(landing_dir, "B.JSON", "{", at_hour=2)
    write_landing_file(landing_dir, "empty.json", "", at_hour=2)
    write_landing_file(landing_dir, "_hidden.json", serialize_documents(), at_hour=2)
    run_file_arrival(spark, *folders)
    run_file_arrival(spark, *folders)

    ingestor = IssueFactIngestor(spark, folders[1])
    assert_rows_equal(
        ingestor.read_fact().select("issue_id", "title"),
        [("a", "About a"), ("b", "About b")],
    )
    assert_rows_equal(
        read_bronze_permissive(spark, f"{folders[1]}/bronze").issues.select(
            "issue_id", "title"
        ),
        [("a", None)],
    )
    assert_rows_equal(
        ingestor.rejected.read().select("failed_rules"),
        [("unreadable_created_at,missing_title",)],
    )
    alerts_df = Journal(spark, folders[1]).alerts().select("subject", "count")
    assert_rows_equal(
        alerts_df,
        [("quarantined_documents", 1), ("quarantined_files", 2), ("skipped_files", 1)],
    )


def test_event_state_is_idempotent_on_batch_replay(
    spark, awkward_dir, feed_in_pieces, stop_at_upsert
):
    stop_at_upsert("issue_state", 2, after=True)
    output_dir = feed_in_pieces(run_event_state, "src_events", expect_failure=True)
    assert_matches_sql(
        get_state_table(spark, output_dir).read(), "stream_event_state", awkward_dir
    )


def test_intake_monitor_is_idempotent_on_batch_replay(
    spark, awkward_dir, feed_in_pieces, stop_at_upsert
):
    stop_at_upsert("hourly_intake", 2, after=True)
    output_dir = feed_in_pieces(run_intake_monitor, "issue_files", expect_failure=True)
    assert_matches_sql(
        get_monitor_table(spark, output_dir).read(),
        "stream_intake_monitor",
        awkward_dir,
    )


@pytest.mark.parametrize(
    "after", [False, True], ids=["between the tables", "after both"]
)
def test_owner_workload_recovers_from_failure(
    spark, awkward_dir, feed_in_pieces, stop_at_upsert, after
):
    stop_at_upsert("current_issues", 2, after=after)
    output_dir = feed_in_pieces(run_owner_workload, "issue_feed", expect_failure=True)
    assert_matches_sql(
        WorkloadTables(spark, output_dir).read(), "stream_owner_workload", awkward_dir
    )


def test_event_log_deduplicates_events_across_restarts(
    spark, awkward_dir, folders, feed_in_pieces
):
    output_dir = feed_in_pieces(run_event_log, "issue_files", expect_failure=False)
    append_parquet_file(
        folders[0], "issue_files", make_edge_case_tables()["issue_files"]
    )
    run_event_log(spark, *folders)
    assert_matches_sql(
        read_event_log(spark, output_dir), "stream_event_log", awkward_dir
    )
    malformed_df = read_event_quarantine(spark, output_dir).filter(
        "reason != 'unreadable_time'"
    )
    assert_rows_equal(
        malformed_df.select("raw_text"), [(body,) for body in MALFORMED_BODIES]
    )
    alerted_row_count = sum(
        row["count"] for row in Journal(spark, output_dir).alerts().collect()
    )
    assert alerted_row_count == read_event_quarantine(spark, output_dir).count()


def test_risk_alerts_are_raised_once_across_restarts(
    spark, awkward_dir, folders, feed_in_pieces
):
    output_dir = feed_in_pieces(run_risk_alerts, "issue_feed", expect_failure=False)
    append_parquet_file(folders[0], "issue_feed", make_edge_case_tables()["issue_feed"])
    run_risk_alerts(spark, *folders)
    assert_matches_sql(
        read_risk_alerts(spark, output_dir), "stream_critical_risk_alerts", awkward_dir
    )


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, folders):
    append_parquet_file(
        folders[0], "issue_feed", [version(1, "a", 1, issue_type="risk_event")]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_risk_alerts, spark, *folders, every="1 second")
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_parquet_file(
                folders[0], "issue_feed", [version(2, "a", 0, issue_type="risk_event")]
            )
            query.processAllAvailable()
        finally:
            query.stop()
        future.result()
    assert_rows_equal(
        read_risk_alerts(spark, folders[1]).select("version_id"), [(1,), (2,)]
    )


def test_late_arriving_file_is_counted_in_its_original_hour(spark, folders):
    write_landing_file(
        Path(folders[0]), "recent.json", serialize_documents(), at_hour=90 * 24
    )
    run_intake_monitor(spark, *folders)
    write_landing_file(
        Path(folders[0]),
        "held up.json",
        serialize_documents(document("a")),
        at_hour=0.5,
    )
    run_intake_monitor(spark, *folders)
    hourly_df = (
        get_monitor_table(spark, folders[1])
        .read()
        .select("hour_start", "deliveries", "document_count")
    )
    assert_rows_equal(
        hourly_df, [(datetime(2025, 1, 1), 1, 1), (datetime(2025, 4, 1), 1, 0)]
    )


def test_star_arrival_updates_marts_with_stable_surrogate_keys(
    spark, awkward_dir, tmp_path, feed_in_pieces, stop_at_upsert
):
    stop_at_upsert("bridge_issue_people", 2)
    output_dir = feed_in_pieces(run_star_arrival, "issue_files", expect_failure=True)
    run_gold_export(spark, output_dir, f"{tmp_path}/marts")
    exported = (
        read_exported_issues(spark, f"{tmp_path}/marts")
        .drop("modified_by_person_key")
        .toArrow()
    )
    expected = run_sql(build_sql("file_arrival_star_job"), awkward_dir)
    assert_rows_equal(
        exported.drop_columns("issue_key"), expected.drop_columns("issue_key")
    )

    keys = exported.select(["issue_id", "issue_key"])
    first_snapshot = StarSchemaStore(spark, output_dir).fact.table
    first_snapshot.as_of = 1
    assert set(to_sorted_rows(first_snapshot.read().select(keys.column_names))) <= set(
        to_sorted_rows(keys)
    )
    assert sorted(keys["issue_key"].to_pylist()) == list(range(1, keys.num_rows + 1))


def test_event_state_raises_on_missing_or_rebuilt_source_table(
    spark, tmp_path, folders
):
    write_landing_file(
        tmp_path / "in",
        "a.json",
        serialize_documents(
            document("a", events=[{"event": "open", "timestamp": "2025-01-01"}])
        ),
    )
    with pytest.raises(FileNotFoundError, match="plain table"):
        run_event_state(spark, *folders)
    run_unpack(spark, f"{tmp_path}/in", folders[0])
    run_event_state(spark, *folders)
    run_unpack(spark, f"{tmp_path}/in", folders[0])
    with pytest.raises(RuntimeError, match="rebuilt"):
        run_event_state(spark, *folders)
    assert_rows_equal(
        get_state_table(spark, folders[1]).read().select("event_rows"), [(1,)]
    )


def test_late_feed_file_inserts_new_issues_without_overwriting_newer_state(
    spark, folders
):
    for versions in ([(1, "a", 5)], [(2, "a", 4), (3, "b", 1)]):
        rows = [
            version(*args, title=str(args[0]), raised_at_timestamp="2025-01-01")
            for args in versions
        ]
        append_parquet_file(folders[0], "issue_feed", rows)
        run_feed_arrival(spark, *folders)
    fact_df = StarSchemaStore(spark, folders[1]).marts()["fct_issues"]
    assert_rows_equal(
        fact_df.select("issue_key", "issue_id", "title"), [(1, "a", "1"), (2, "b", "3")]
    )
