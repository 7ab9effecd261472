from datetime import datetime

import pytest

from casemart.jobs.pull import PulledIssueStore, run_backfill, run_pull
from tests.compare import assert_rows_equal
from tests.tables import append_parquet_file, timestamp_at_hour, version


@pytest.fixture
def folders(spark, tmp_path):
    append_parquet_file(
        tmp_path / "feed",
        "issue_feed",
        [version(1, "a", 1), version(3, "a", 2), version(2, "a", 3)],
    )
    return str(tmp_path / "feed"), str(tmp_path / "output")


def _read_landed_version_ids(spark, output_dir):
    return sorted(
        row.version_id
        for row in spark.read.json(f"{output_dir}/raw", "version_id bigint").collect()
    )


def test_pull_interrupted_before_watermark_commit_reruns_without_duplicates(
    spark, folders, stop_at_upsert
):
    stop_at_upsert("pull_runs")
    with pytest.raises(InterruptedError):
        run_pull(spark, *folders)
    assert PulledIssueStore(spark, *folders).runs().isEmpty()

    append_parquet_file(folders[0], "issue_feed", [version(4, "b", 4)])
    watermark = datetime(2025, 1, 1, 4)
    columns = ["issue_id", "version_id", "versions_pulled", "new_mark"]
    assert_rows_equal(
        run_pull(spark, *folders).select(columns),
        [("a", 2, 3, watermark), ("b", 4, 1, watermark)],
    )
    assert_rows_equal(
        run_pull(spark, *folders).select(columns),
        [("a", 2, 0, watermark), ("b", 4, 0, watermark)],
    )
    assert _read_landed_version_ids(spark, folders[1]) == [1, 2, 3, 4]


def test_backfill_ingests_late_versions_once_and_preserves_newer_versions(
    spark, folders
):
    with pytest.raises(FileNotFoundError):
        run_backfill(spark, *folders)
    run_pull(spark, *folders)
    late_versions = [
        version(5, "a", 2.5, visible_at=timestamp_at_hour(9)),
        version(6, "b", 2.5, visible_at=timestamp_at_hour(9)),
    ]
    append_parquet_file(folders[0], "issue_feed", late_versions)

    assert run_backfill(spark, *folders) == {"versions_landed": 2, "issues_changed": 1}
    assert run_backfill(spark, *folders) == {"versions_landed": 0, "issues_changed": 0}
    assert_rows_equal(
        PulledIssueStore(spark, *folders)
        .issues.read()
        .select("issue_id", "version_id"),
        [("a", 2), ("b", 6)],
    )
    assert _read_landed_version_ids(spark, folders[1]) == [1, 2, 3, 5, 6]
