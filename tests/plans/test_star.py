"""Test star schema business rules against hand-computed results. All people in the test data are fictional."""

from datetime import date

import pytest

from casemart.plans.dashboard.velocity import mtti_mttr_by_type
from casemart.plans.star.issues import FactOptions, fct_issues
from casemart.plans.star.people import bridge_issue_people, dim_person
from tests.compare import assert_rows_equal, get_executed_plan
from tests.tables import write_input_tables

IDENTIFIED_BY_AGE = {
    -2: "2025-04-02",
    7: "2025-03-24",
    8: "2025-03-23",
    30: "2025-03-01",
    31: "2025-02-28",
}


@pytest.fixture(scope="module")
def tracker(spark, tmp_path_factory):
    def make_event(issue_id, name, timestamp, user_id=None):
        return {
            "issue_id": issue_id,
            "event_name": name,
            "event_timestamp": timestamp,
            "triggered_by_user_id": user_id,
        }

    return write_input_tables(
        tmp_path_factory.mktemp("star"),
        src_issues=[
            {
                "issue_id": "newest",
                "created_at": "2025-04-01T01:00:00+02:00",
                "title": "a — b – c",
            },
            {
                "issue_id": "reversed",
                "date_occurred": "2025-01-09",
                "date_identified": "2025-01-05",
            },
            {
                "issue_id": "held",
                "source_status": "on_hold",
                "date_identified": "2025-01-01T23:59:59Z",
            },
            {"issue_id": "done", "source_status": "closed", "modified_by_user_id": "b"},
            {"issue_id": "bare"},
            *(
                {"issue_id": f"age {age}", "date_identified": day}
                for age, day in IDENTIFIED_BY_AGE.items()
            ),
        ],
        src_events=[
            make_event("held", "closed", "2025-01-02", "b"),
            make_event("held", "closed", "2025-01-03T00:00:01Z", "A"),
            make_event("held", "Closed", "2025-02-01"),
            make_event("held", "closed", "soon"),
            make_event("reversed", "closed", "2025-01-01"),
        ],
        src_owners=[
            {
                "issue_id": "held",
                "user_id": "b",
                "user_name": "Bo",
                "user_email": "bo@example.org",
            },
            {"issue_id": "held", "user_id": "b", "user_name": "bo"},
            {"issue_id": "held"},
            {"issue_id": "not exported", "user_id": "c"},
        ],
    )


@pytest.fixture(scope="module")
def fact(spark, tracker):
    return {row.issue_id: row for row in fct_issues(spark, tracker).collect()}


@pytest.mark.parametrize(
    "age, bucket",
    [(-2, "New"), (7, "New"), (8, "Stale"), (30, "Stale"), (31, "Critical")],
)
def test_age_is_computed_as_of_latest_utc_creation_date(fact, age, bucket):
    assert fact[f"age {age}"].issue_age_days == max(age, 0)
    assert fact[f"age {age}"].age_bucket.startswith(bucket)


def test_issue_with_null_fields_gets_defaults(fact):
    empty_issue = fact["bare"]
    assert (
        empty_issue.created_date_key,
        empty_issue.current_status,
        empty_issue.age_bucket,
    ) == (19000101, "raised", "Critical (>30 Days)")
    assert (
        empty_issue.days_to_identify,
        empty_issue.days_to_resolve,
        empty_issue.owner_count,
    ) == (0, 0, 0)
    assert (
        empty_issue.is_open
        and empty_issue.is_orphaned
        and empty_issue.modified_by_person_key is None
    )


def test_resolution_date_uses_latest_valid_closed_event_regardless_of_status(fact):
    on_hold_issue = fact["held"]
    closed_issue = fact["done"]
    assert (
        on_hold_issue.resolution_date,
        on_hold_issue.days_to_resolve,
        on_hold_issue.is_open,
    ) == (date(2025, 1, 3), 2, True)
    assert (
        closed_issue.resolution_date,
        closed_issue.age_bucket,
        closed_issue.is_open,
    ) == (None, "Closed", False)


def test_clamps_negative_durations_normalizes_dashes_and_counts_owner_rows(fact):
    assert (fact["reversed"].days_to_identify, fact["reversed"].days_to_resolve) == (
        0,
        0,
    )
    assert (fact["newest"].title, fact["newest"].created_date_key) == (
        "a - b - c",
        20250331,
    )
    assert (fact["held"].owner_count, fact["done"].modified_by_person_key) == (3, 2)


def test_fact_options_override_default_definitions(spark, tracker):
    options = FactOptions(
        date(2025, 1, 11),
        unknown_as_zero=False,
        status_from_events=True,
        distinct_owners=True,
    )
    fact = {row.issue_id: row for row in fct_issues(spark, tracker, options).collect()}
    assert (
        fact["held"].issue_age_days,
        fact["held"].owner_count,
        fact["held"].current_status,
    ) == (10, 1, "on_hold")
    assert (fact["reversed"].current_status, fact["reversed"].days_to_identify) == (
        "closed",
        0,
    )
    assert (fact["bare"].days_to_resolve, fact["bare"].issue_age_days) == (None, None)


def test_people_are_merged_across_roles_and_bridge_is_deduplicated(spark, tracker):
    expected_people = [
        (1, "A", "Unknown", "Unknown", "EventActor"),
        (2, "b", "bo", "bo@example.org", "EventActor,Modifier,Owner"),
        (3, "c", "Unknown", "Unknown", "Owner"),
    ]
    assert_rows_equal(dim_person(spark, tracker), expected_people)
    assert_rows_equal(bridge_issue_people(spark, tracker), [("held", 2, "Owner")])


def test_reports_use_predicate_pushdown_and_column_pruning(spark, tracker):
    plan = get_executed_plan(mtti_mttr_by_type(spark, tracker))
    assert "EqualTo(event_name,closed)" in plan
    assert not any(
        column in plan for column in ("details", "title", "carrier", "triggered_by")
    )
