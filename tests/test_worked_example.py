"""Test report queries against hand-calculated results for the `worked_example` dataset."""

from datetime import date

import pytest

from casemart.queries import QUERIES
from tests.compare import assert_rows_equal
from tests.tables import write_input_tables
from tests.worked_example import TABLES, parse_timestamp, parse_date

NEW = "New (<7 Days)"
STALE = "Stale (8-30 Days)"
CRITICAL = "Critical (>30 Days)"
ALL = "(all)"
JANUARY = parse_date("01-01")
FEBRUARY = parse_date("02-01")

EXPECTED = {
    "mtti_mttr_by_type": [
        ("incident", 3, 4 / 3, 5.0, 1, 5.0),
        ("Unknown", 1, 0.0, 0.0, 0, None),
    ],
    "mtti_mttr_by_department_month": [
        ("Legal", JANUARY, 2, 1, 1.5, 2.0, 7.5),
        ("Risk", JANUARY, 1, 0, 0.5, 4.0, 5.0),
        ("Risk", FEBRUARY, 1, 0, 1.0, 0.0, 0.0),
        ("Unknown", FEBRUARY, 1, 1, 1.0, 0.0, 0.0),
    ],
    "kpis_by_attribute_and_tag": [
        ("tag", "tag", "vip", 2, 1, 2.0, 7.5),
        ("attribute", "accounts_affected", "9", 1, 0, 4.0, 5.0),
        ("attribute", "accounts_affected", "10", 1, 0, 4.0, 5.0),
        ("attribute", "board_notified", "TRUE", 1, 1, 0.0, 10.0),
    ],
    "resolution_survival": [
        ("incident", 5, 2, 1, 0, 0.5),
        ("incident", 13, 1, 0, 1, 0.5),
    ],
    "backlog_trend_daily": [
        (parse_date("01-30"), "incident", 1, 0, 1),
        (parse_date("01-31"), "incident", 1, 0, 2),
        (parse_date("02-01"), "incident", 0, 0, 2),
        (parse_date("02-02"), "incident", 1, 2, 1),
        (parse_date("01-30"), "Unknown", 0, 0, 0),
        (parse_date("01-31"), "Unknown", 0, 0, 0),
        (parse_date("02-01"), "Unknown", 1, 0, 1),
        (parse_date("02-02"), "Unknown", 0, 0, 1),
    ],
    "backlog_aging_month_end": [
        (parse_date("01-31"), "Legal", NEW, 1),
        (parse_date("01-31"), "Legal", STALE, 1),
        (parse_date("01-31"), "Risk", NEW, 1),
    ],
    "open_risk_summary": [
        (3, "incident", "open", STALE, 1, 0, 1, 0, 13.0, 13),
        (2, "incident", "open", ALL, 1, 0, 1, 0, 13.0, 13),
        (1, "incident", ALL, ALL, 1, 0, 1, 0, 13.0, 13),
        (3, "Unknown", "raised", CRITICAL, 1, 1, 0, 0, 0.0, 0),
        (2, "Unknown", "raised", ALL, 1, 1, 0, 0, 0.0, 0),
        (1, "Unknown", ALL, ALL, 1, 1, 0, 0, 0.0, 0),
        (0, ALL, ALL, ALL, 2, 1, 1, 0, 6.5, 13),
    ],
    "oldest_open_by_department": [
        ("Legal", 1, "b", 13, "ann,bo", False),
        ("Unknown", 1, "c", 0, "", True),
    ],
    "workload_by_person": [
        (1, "ann", "Anne", "Owner", 2, 1, 0, 0.5),
        (2, "bo", "Bo", "Owner", 1, 1, 0, 0.5),
        (2, "bo", "Bo", "Contributor", 1, 1, 1, 1.0),
    ],
    "attachment_storage": [
        ("mail", "closed", 2, 2, 0, 40, 30),
        ("mail", "open", 1, 1, 1, 0, 0),
        ("Unknown", "missing", 1, 1, 0, 5, 5),
    ],
    "dashboard_refresh_job": [(parse_date("02-02"), 4, 2, 1, 1, 1, 1.0, 3.75, 2, 1)],
    "dim_department": [(1, "Legal", 2, 2), (2, "Risk", 1, 2), (3, "Unknown", 0, 1)],
    "bridge_issue_departments": [
        ("a", "1", "Legal"),
        ("a", "2", "Risk"),
        ("b", "3", "Legal"),
        ("d", "2", "Risk"),
        ("gone", None, None),
    ],
    "attribute_pivot": [
        ("a", None, None, None, 9, None, None),
        ("b", None, None, None, None, None, None),
    ],
    "hybrid_status": [
        ("a", "closed", "source", "closed", parse_timestamp("02-02")),
        ("b", "open", "source", "closed", parse_timestamp("01-30")),
        ("c", "open", "event", "open", parse_timestamp("02-01")),
        ("d", "closed", "source", None, None),
    ],
    "issue_state_timeline": [
        ("a", 1, "raised", parse_timestamp("01-30"), parse_timestamp("01-31"), 1.0),
        ("a", 2, "closed", parse_timestamp("01-31"), parse_timestamp("02-01"), 1.0),
        ("a", 3, "reopened", parse_timestamp("02-01"), parse_timestamp("02-02"), 1.0),
        ("a", 4, "closed", parse_timestamp("02-02"), None, None),
        ("b", 1, "open", parse_timestamp("01-27"), parse_timestamp("01-30"), 3.0),
        ("b", 2, "closed", parse_timestamp("01-30"), None, None),
        ("c", 1, "open", parse_timestamp("02-01"), None, None),
    ],
    "daily_state_counts": [
        *((parse_date(f"01-{day}"), "open", 1) for day in (27, 28, 29)),
        *((parse_date("01-30"), state, 1) for state in ("raised", "closed")),
        (parse_date("01-31"), "closed", 2),
        *((parse_date("02-01"), state, 1) for state in ("reopened", "closed", "open")),
        (parse_date("02-02"), "closed", 2),
        (parse_date("02-02"), "open", 1),
    ],
    "time_in_state": [
        *(
            (dept, state, 1, 0, 1.0, 1.0, 1.0)
            for dept in ("Legal", "Risk")
            for state in ("raised", "reopened")
        ),
        ("Legal", "open", 1, 0, 3.0, 3.0, 3.0),
        ("Legal", "closed", 1, 2, 1.0, 1.0, 1.0),
        ("Risk", "closed", 1, 1, 1.0, 1.0, 1.0),
        ("Unknown", "open", 0, 1, None, None, None),
    ],
    "state_transition_graph": [
        ("(start)", "raised", 1, 1, 1 / 3, None),
        ("(start)", "open", 2, 2, 2 / 3, None),
        ("raised", "closed", 1, 1, 1.0, 1.0),
        ("reopened", "closed", 1, 1, 1.0, 1.0),
        ("closed", "reopened", 1, 1, 1 / 3, 1.0),
        ("closed", "(end)", 2, 2, 2 / 3, None),
        ("open", "open", 1, 1, 1 / 3, 1.0),
        ("open", "closed", 1, 1, 1 / 3, 2.0),
        ("open", "(end)", 1, 1, 1 / 3, None),
    ],
    "reopen_rates": [(JANUARY, 2, 1, 0.5, 1, 1.0)],
    "lifecycle_conformance": [
        ("b", 3, True, 0, 0, parse_timestamp("01-27")),
        ("c", 1, True, 0, 0, parse_timestamp("02-01")),
    ],
    "handover_network": [("ann", "bo", 2, 2, 1.5), ("bo", "ann", 1, 1, 1.0)],
    "issue_version_history": [
        (
            "a",
            1,
            1,
            "raised",
            "ann",
            parse_timestamp("01-01"),
            parse_timestamp("01-03"),
            False,
        ),
        ("a", 2, 4, "closed", "bo", parse_timestamp("01-03"), None, True),
        ("b", 1, 5, "raised", "bo", parse_timestamp("01-01"), None, True),
    ],
    "clamped_duration_audit": [
        ("incident", "days_to_identify", 1, 1, 0, 1, -2, 4 / 3, 4.0),
        ("incident", "days_to_resolve", 1, 0, 0, 2, 5, 5.0, 7.5),
        ("incident", "issue_age_days", 0, 0, 1, 2, 0, 6.0, 6.0),
        ("Unknown", "days_to_identify", 1, 0, 0, 0, None, 0.0, None),
        ("Unknown", "days_to_resolve", 1, 0, 0, 0, None, 0.0, None),
        ("Unknown", "issue_age_days", 1, 0, 0, 0, None, 0.0, None),
    ],
    "entry_lag_by_month": [
        (JANUARY, 2, 2, 6.5, 2, 11, 1),
        (FEBRUARY, 2, 1, 0.0, 0, 0, 0),
    ],
    "status_conflicts": [
        ("b", "open", "open_but_log_closed", "closed", parse_timestamp("01-30")),
        ("d", "closed", "closed_without_event", None, None),
    ],
    "person_identity_conflicts": [("ann", 8, 2, 1, 1), ("bo", 5, 1, 1, 1)],
    "timestamp_format_audit": [
        (
            "created_at",
            "date_only",
            3,
            0.75,
            parse_timestamp("01-30"),
            parse_timestamp("02-02"),
            0,
        ),
        (
            "created_at",
            "offset",
            1,
            0.25,
            parse_timestamp("02-01 01:00"),
            parse_timestamp("02-01 01:00"),
            1,
        ),
        (
            "date_identified",
            "date_only",
            3,
            0.75,
            parse_timestamp("01-20"),
            parse_timestamp("02-02"),
            0,
        ),
        ("date_identified", "unreadable", 1, 0.25, None, None, 0),
        (
            "date_occurred",
            "date_only",
            2,
            0.5,
            parse_timestamp("01-22"),
            parse_timestamp("01-24"),
            0,
        ),
        ("date_occurred", "missing", 2, 0.5, None, None, 0),
        (
            "event_timestamp",
            "date_only",
            9,
            0.9,
            parse_timestamp("01-27"),
            parse_timestamp("02-02"),
            0,
        ),
        ("event_timestamp", "unreadable", 1, 0.1, None, None, 0),
    ],
    "check_star_integrity": [
        ("bridge_issue_people", "fct_issues", 4, 0, 0, True),
        ("bridge_issue_departments", "fct_issues", 5, 1, 1, False),
        ("fct_issue_attributes", "fct_issues", 3, 0, 0, True),
        ("bridge_issue_people", "dim_person", 4, 0, 0, True),
        ("fct_issues", "dim_person", 0, 0, 0, True),
        ("fct_issues", "dim_date", 4, 0, 0, True),
    ],
    "stream_event_state": [
        (
            "a",
            5,
            parse_timestamp("01-30"),
            parse_timestamp("02-02"),
            "closed",
            parse_timestamp("02-02"),
        ),
        (
            "b",
            3,
            parse_timestamp("01-27"),
            parse_timestamp("01-30"),
            "closed",
            parse_timestamp("01-30"),
        ),
        ("c", 1, parse_timestamp("02-01"), parse_timestamp("02-01"), "open", None),
    ],
    "stream_owner_workload": [("bo", 2, 1, 1)],
}


@pytest.fixture(scope="module")
def tracker(spark, tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, tracker, name):
    assert_rows_equal(QUERIES[name](spark, tracker), EXPECTED[name])


def test_dim_date_spans_first_identified_to_last_closed_date(spark, tracker):
    date_rows = QUERIES["dim_date"](spark, tracker).orderBy("date_key").collect()
    assert len(date_rows) == 1 + 14 and date_rows[0] == (
        19000101,
        date(1900, 1, 1),
        1900,
        1,
        1,
        1,
        1,
        1,
        False,
    )
    assert date_rows[1] == (20250120, parse_date("01-20"), 2025, 1, 1, 20, 4, 1, False)
    assert date_rows[-1] == (20250202, parse_date("02-02"), 2025, 1, 2, 2, 5, 7, True)


def test_document_field_drift_reports_missing_and_unexpected_fields(spark, tracker):
    assert_rows_equal(
        QUERIES["document_field_drift"](spark, tracker).filter(
            "member_name in ('Id', 'Title', 'sla')"
        ),
        [
            ("Id", True, 3, 1, 1, 0, parse_timestamp("01-01")),
            ("Title", True, 0, 0, 4, 2, None),
            ("sla", False, 1, 0, 3, 1, parse_timestamp("01-02")),
        ],
    )


def test_issue_state_as_of_180_days_before_snapshot(spark, tmp_path):
    issues = [*TABLES["src_issues"], {"issue_id": "e", "created_at": "2025-07-29"}]
    states_df = QUERIES["issue_state_as_of"](
        spark, write_input_tables(tmp_path, **TABLES | {"src_issues": issues})
    )
    assert_rows_equal(states_df, [("a", parse_date("01-30"), "raised", None, 2, NEW)])


def test_process_variants_groups_issues_with_same_path(spark, tmp_path):
    extra_events = [
        {"issue_id": "e", "event_name": "open", "event_timestamp": "2025-03-01"},
        {"issue_id": "e", "event_name": "closed", "event_timestamp": "2025-03-02"},
    ]
    variants_df = QUERIES["process_variants"](
        spark,
        write_input_tables(tmp_path, src_events=TABLES["src_events"] + extra_events),
    )
    assert_rows_equal(variants_df, [("open>closed", 2, 0.5, 2.0, 1)])
