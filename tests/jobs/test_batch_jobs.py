"""Integration tests for the batch jobs using files on disk. The truncated JSON is synthetic test data."""

import hashlib
from datetime import date

import pytest
from pyspark.sql.functions import lit

from casemart.jobs import full_refresh, gated_refresh
from casemart.jobs.bronze_batches import BatchedBronze, run_batch_load
from casemart.jobs.dashboard import run_dashboard_refresh
from casemart.jobs.full_refresh import run_full_refresh
from casemart.jobs.gated_refresh import read_gated, run_gated_refresh
from casemart.jobs.marts import export_marts, read_mart, run_marts
from casemart.jobs.quarantine import run_quarantine
from casemart.jobs.raw_zone import audit_deliveries, read_raw_zone, run_landing
from casemart.jobs.star_check import run_star_check
from casemart.jobs.unpack import run_unpack
from casemart.jobs.validation import read_validated, run_validation
from casemart.plans.star import people
from casemart.plans.star.issues import FactOptions
from casemart.plans.star.marts import build_marts
from casemart.plans.star.people import people_links
from casemart.queries import QUERIES
from casemart.sources.bronze import read_bronze_permissive
from casemart.sources.journal import Journal
from casemart.sources.schemas import BRONZE_SCHEMAS
from casemart.sources.tables import read_table, read_table_as_stored, write_table
from casemart.views import register_views
from tests.compare import assert_matches_sql, assert_rows_equal, get_executed_plan
from tests.tables import (
    append_parquet_file,
    write_landing_file,
    document,
    serialize_documents,
    write_input_tables,
)

TRUNCATED_JSON = '{"issues": [{"Id": "lost"}, {"Id": '
ZERO_ROW_COUNTS = dict.fromkeys(
    [*BRONZE_SCHEMAS, "quarantined_files", "mistyped_documents"], 0
)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir,
        "a.json",
        serialize_documents(document("a", tags=["x", None]), document(None)),
        at_hour=1,
    )
    write_landing_file(
        landing_dir,
        "b.json",
        serialize_documents(document("b", tags=["y"], CustomAttributeData={"new": 1})),
        at_hour=1,
    )
    write_landing_file(landing_dir, "c.json", TRUNCATED_JSON, at_hour=1)
    return landing_dir


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_unpack_quarantines_malformed_files_and_overwrites_previous_run(
    spark, landing, output
):
    row_counts = run_unpack(spark, str(landing), output)
    assert row_counts == ZERO_ROW_COUNTS | {
        "src_issues": 3,
        "src_tags": 3,
        "src_custom_attributes": 1,
        "quarantined_files": 1,
    }
    assert_rows_equal(
        read_table(spark, output, "quarantined_files").select("body", "reason"),
        [(TRUNCATED_JSON, "invalid_json")],
    )

    assert run_unpack(spark, str(landing / "a.json"), output) == ZERO_ROW_COUNTS | {
        "src_issues": 2,
        "src_tags": 2,
    }
    assert_rows_equal(read_table(spark, output, "src_tags"), [("a", "x"), ("a", None)])
    assert_rows_equal(
        Journal(spark, output).alerts().select("subject", "count"),
        [("quarantined_files", 1)],
    )


def test_every_landed_file_is_accepted_quarantined_or_reported(spark, landing, output):
    for name, body in {
        "D.JSON": serialize_documents(document("d", tags="x")),
        "deep/er/empty.json": "",
        "_c.json": serialize_documents(),
        "e.txt": "",
    }.items():
        write_landing_file(landing, name, body)
    row_counts = run_quarantine(spark, str(landing), output)
    assert row_counts == {
        "accepted_files": 3,
        "documents": 4,
        "quarantined_files": 2,
        "mistyped_documents": 1,
    }
    quarantined_df = read_table(spark, output, "quarantined_files").select(
        "file_path", "reason"
    )
    assert_rows_equal(
        quarantined_df, [("c.json", "invalid_json"), ("deep/er/empty.json", "empty")]
    )
    assert run_landing(spark, str(landing), output) == {"issue_files": 5}
    alerts_df = Journal(spark, output).alerts().select("subject", "count")
    assert_rows_equal(
        alerts_df,
        [("mistyped_documents", 1), ("quarantined_files", 2), ("skipped_files", 2)],
    )


def test_full_refresh_uses_one_snapshot_date_and_marts_with_report_names_are_queryable(
    spark, tmp_path, output
):
    write_landing_file(
        tmp_path / "in",
        "a.json",
        serialize_documents(document("a", DateIdentified="2025-01-01")),
    )
    options = FactOptions(snapshot=date(2026, 1, 1))
    run_full_refresh(
        spark,
        f"{tmp_path}/in",
        output,
        report_names=True,
        with_dashboard=True,
        options=options,
    )
    headline_df = read_table_as_stored(spark, f"{output}/dashboard", "headline")
    assert_rows_equal(
        headline_df.select("snapshot_date", "critical_open"), [(date(2026, 1, 1), 1)]
    )
    register_views(spark, f"{output}/bronze", f"{output}/marts")
    assert_rows_equal(
        spark.sql("SELECT issue_id, issue_age_days FROM fct_issues"), [("a", 365)]
    )


def test_corrupted_export_fails_every_referential_integrity_check(
    spark, tmp_path, output
):
    child_row = {
        "issue_id": "a",
        "user_id": "u",
        "attribute_key": "k",
        "attribute_value": "v",
    }
    child_tables = dict.fromkeys(
        ["src_owners", "src_departments", "src_custom_attributes"], [child_row]
    )
    input_dir = write_input_tables(
        tmp_path / "in",
        src_issues=[{"issue_id": "a", "modified_by_user_id": "u"}],
        **child_tables,
    )
    marts = build_marts(read_bronze_permissive(spark, input_dir))
    marts["fct_issues"] = marts["fct_issues"].withColumn("issue_id", lit("other"))
    marts["dim_person"] = marts["dim_person"].limit(0)
    export_marts(marts, output)
    write_table(spark.range(1).toDF("date_key"), output, "dim_date")
    assert list(run_star_check(spark, output, output).values()) == [1] * 6


def test_marts_exclude_quarantined_issues_and_their_people(spark, tmp_path, output):
    input_dir = write_input_tables(
        tmp_path / "in",
        src_issues=[{"issue_id": "good", "title": "", "created_at": "2025-01-01"}] * 2
        + [
            {
                "issue_id": "bad",
                "created_at": "2030-01-01",
                "modified_by_user_id": "ghost",
            }
        ],
        src_owners=[
            {"issue_id": issue_id, "user_id": f"of {issue_id}"}
            for issue_id in ("good", "good", "bad", "gone")
        ],
    )
    run_gated_refresh(spark, input_dir, output)
    assert list(run_gated_refresh(spark, input_dir, output).values()) == [1, 1, 1, 0, 0]
    assert_rows_equal(
        read_mart(spark, f"{output}/marts", "fct_issues").select(
            "issue_id", "owner_count"
        ),
        [("good", 2)],
    )
    quarantined_df = read_gated(
        spark, f"{output}/silver", "src_owners", "quarantine"
    ).select("issue_id", "reason")
    assert_rows_equal(
        quarantined_df, [("bad", "issue_quarantined"), ("gone", "no_issue")]
    )


def test_marts_warn_about_missing_tables_and_support_report_names(
    spark, tmp_path, output, caplog
):
    bronze_dir = str(tmp_path / "bronze")
    with pytest.raises(FileNotFoundError, match="src_issues"):
        run_marts(spark, bronze_dir, output)
    caplog.clear()

    append_parquet_file(bronze_dir, "src_issues", [{"issue_id": "a"}])
    assert (
        run_marts(spark, bronze_dir, output, single_file=True, report_names=True)[
            "fct_Issues"
        ]
        == 1
    )
    assert "src_owners" in caplog.text and "src_issues" not in caplog.text
    headers = [
        (file.parent.name, file.read_text().splitlines()[0])
        for file in sorted(tmp_path.glob("output/*/*.csv"))
    ]
    assert headers == [
        ("bridge_Issue_Departments", "IssueKey,DepartmentTypeId,DepartmentName"),
        ("bridge_Issue_People", "IssueKey,PersonKey,RoleType"),
        ("dim_Person", "PersonKey,SourceUserId,Name,Email,KnownRoles"),
        ("fct_Issue_Attributes", "IssueKey,AttributeKey,AttributeValue"),
        (
            "fct_Issues",
            "IssueKey,NaturalKey,ModifiedByPersonKey,CreatedDate,OccurredDate,IdentifiedDate,ResolutionDate,"
            "CreatedDateKey,Title,Type,CurrentStatus,IsExternalIssue,ImpactsCustomer,OwnerCount,DaysToIdentify,"
            "DaysToResolve,IssueAgeDays,IsOpen,IsOrphaned,AgeBucket",
        ),
    ]


def test_failed_ingestion_is_logged_skips_marts_and_recovers_on_rerun(
    spark, landing, output, tmp_path, monkeypatch
):
    def fail_after_partial_write(spark, input_dir, bronze_dir):
        append_parquet_file(bronze_dir, "src_issues", [{"issue_id": "left over"}])
        raise InterruptedError("disk full")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_refresh, "run_unpack", fail_after_partial_write)
        run_full_refresh(spark, str(landing), output)
    assert not (tmp_path / "output/marts").exists()

    run_full_refresh(spark, str(landing), output)
    fact_df = read_mart(spark, f"{output}/marts", "fct_issues")
    assert_rows_equal(
        fact_df.select("issue_key", "issue_id"), [(1, None), (2, "a"), (3, "b")]
    )
    assert_rows_equal(
        Journal(spark, output)
        .run_log()
        .filter("status != 'started'")
        .select("stage", "status", "error"),
        [
            ("unpack", "failed", "InterruptedError: disk full"),
            ("unpack", "succeeded", None),
            ("marts", "succeeded", None),
        ],
    )


def test_validation_counts_failures_per_rule_and_is_idempotent(spark, tmp_path, output):
    valid_issue = {"issue_id": "clean", "title": "", "created_at": "2025-01-01"}
    conflicting_issues = [
        {**valid_issue, "issue_id": "twice"},
        {**valid_issue, "issue_id": "twice", "created_at": "n/a"},
    ]
    bronze_dir = write_input_tables(
        tmp_path / "bronze",
        src_issues=[
            valid_issue,
            valid_issue,
            *conflicting_issues,
            {"issue_id": "bare"},
        ],
    )
    run_validation(spark, bronze_dir, output)
    assert run_validation(spark, bronze_dir, output) == {
        "quarantined_issues": 3,
        "duplicate_id": 2,
        "missing_created_at": 1,
        "unreadable_created_at": 1,
        "missing_title": 1,
    }
    assert_rows_equal(
        read_validated(spark, output, "silver").select("issue_id", "copies"),
        [("clean", 2)],
    )
    assert read_validated(spark, output, "quarantine").count() == 3


def test_dashboard_tables_match_reference_sql_and_overwrite_existing_tables(
    spark, awkward_dir, output
):
    spark.range(3).write.parquet(f"{output}/dim_date.parquet")
    for name in run_dashboard_refresh(spark, awkward_dir, output).keys() - {"headline"}:
        assert_matches_sql(read_table_as_stored(spark, output, name), name, awkward_dir)


def test_raw_zone_retains_history_and_skips_already_ingested_deliveries(
    spark, landing, output
):
    assert run_landing(spark, str(landing), output) == {"issue_files": 3}
    write_landing_file(landing, "c.json", "é\r\n", at_hour=2)
    assert run_landing(spark, str(landing), output) == {"issue_files": 1}
    audit_df = audit_deliveries(read_raw_zone(spark, output)).filter(
        "file_path = 'c.json'"
    )
    checksums = [
        hashlib.sha256(body.encode()).hexdigest() for body in (TRUNCATED_JSON, "é\r\n")
    ]
    assert_rows_equal(
        audit_df.select("delivery_kind", "body_sha256"),
        zip(["first", "changed"], checksums),
    )


def test_redelivered_file_replaces_only_its_own_rows_and_only_if_valid_and_newer(
    spark, landing, output
):
    run_batch_load(spark, str(landing), output)
    write_landing_file(landing, "a.json", serialize_documents(), at_hour=2)
    write_landing_file(landing, "b.json", TRUNCATED_JSON, at_hour=2)
    write_landing_file(
        landing,
        "delivery=late/b.json",
        serialize_documents(document("older")),
        at_hour=0,
    )
    write_landing_file(
        landing, "c.json", serialize_documents(document("not asked for")), at_hour=2
    )
    for _ in range(2):
        run_batch_load(
            spark, str(landing), output, ["a.json", "b.json", "delivery=late/b.json"]
        )

    batches_df = BatchedBronze(spark, output).batches()
    assert_rows_equal(
        batches_df.select("file_path", "replaced", "issue_rows"),
        [("a.json", 1, 0), ("b.json", 1, 1)],
    )
    assert_rows_equal(read_bronze_permissive(spark, output).tags, [("b", "y")])
    assert_rows_equal(
        QUERIES["fct_issue_attributes"](spark, output), [("b", "new", "1")]
    )
    assert run_marts(spark, output, f"{output}/marts")["fct_issues"] == 1


def test_quality_gate_joins_child_rows_to_issues_without_shuffle(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    input_dir = write_input_tables(
        tmp_path / "tracker",
        src_issues=[
            {"issue_id": "good", "title": "Good", "created_at": "2025-01-01"},
            {"issue_id": "bad"},
        ],
        src_owners=[
            {"issue_id": issue_id, "user_id": "ann"}
            for issue_id in ("good", "good", "bad", "absent", None)
        ],
    )
    original_write = gated_refresh.write_by_destination
    plans = []
    silver_dir = str(tmp_path / "silver")

    def capture_plan_and_write(df, *args):
        plans.append(get_executed_plan(df))
        original_write(df, *args)

    monkeypatch.setattr(gated_refresh, "write_by_destination", capture_plan_and_write)
    links_df = people_links(
        gated_refresh.run_quality_gate(spark, input_dir, silver_dir)
    )
    quarantined_df = read_gated(spark, silver_dir, "src_owners", "quarantine").select(
        "issue_id", "reason"
    )
    assert_rows_equal(
        quarantined_df,
        [("bad", "issue_quarantined"), ("absent", "no_issue"), (None, "no_issue")],
    )
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [0] * len(
        gated_refresh.GATED_CHILD_TABLES
    )
    assert get_executed_plan(links_df).count("Exchange hashpartitioning") == 1
    assert_rows_equal(links_df, [("good", "ann", "Owner")])


def test_orphan_check_runs_only_for_links_that_bypass_quality_gate(
    spark, tmp_path, output, monkeypatch
):
    valid_issues = [
        {"issue_id": issue_id, "title": "", "created_at": "2025-01-01"}
        for issue_id in ("good", "good", "", None)
    ]
    issue_ids = ("good", "", "bad", "absent", None)
    input_dir = write_input_tables(
        tmp_path / "tracker",
        src_issues=[*valid_issues, {"issue_id": "bad"}],
        src_owners=[
            {"issue_id": issue_id, "user_id": user_id}
            for issue_id in issue_ids
            for user_id in ("ann", "ann", None)
        ],
    )
    broadcast_calls = []
    expected_links = [("good", 1, "Owner"), ("", 1, "Owner")]
    monkeypatch.setattr(
        people,
        "broadcast_if_small",
        lambda ids_df: broadcast_calls.append(ids_df) or ids_df,
    )

    run_gated_refresh(spark, input_dir, output)
    assert_rows_equal(
        read_mart(spark, f"{output}/marts", "bridge_issue_people"), expected_links
    )
    assert not broadcast_calls
    assert_rows_equal(
        build_marts(read_bronze_permissive(spark, input_dir))["bridge_issue_people"],
        [*expected_links, ("bad", 1, "Owner")],
    )
    assert len(broadcast_calls) == 1
