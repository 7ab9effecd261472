from datetime import datetime
from itertools import cycle

import pytest

from casemart.operators.sequences import SLICE_ROWS_SETTING
from casemart.plans.process.discovery import process_model_discovery
from casemart.plans.process.forecast import estimate_remaining_days
from casemart.plans.process.paths import find_shared_variants
from casemart.plans.process.social import (
    build_handover_graph,
    handover_network,
    extract_handovers,
)
from casemart.queries import QUERIES
from casemart.sources.bronze import read_bronze
from tests.compare import assert_matches_sql, assert_rows_equal, get_executed_plan
from tests.tables import create_dataframe, write_input_tables

SEQUENCE_QUERIES = (
    "issue_state_timeline",
    "state_transition_graph",
    "process_variants",
    "handover_network",
    "issue_version_history",
    "land_raw_files",
    "quarantine_malformed_files",
)


@pytest.mark.parametrize("name", SEQUENCE_QUERIES)
def test_results_are_independent_of_slice_size_and_time_zone(
    spark, configure, awkward_dir, name
):
    configure(
        {SLICE_ROWS_SETTING: "1", "spark.sql.session.timeZone": "Pacific/Chatham"}
    )
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


def test_discovery_recovers_synthetic_workflow_from_noisy_log(spark, tmp_path):
    path_counts = {
        "raised triaged open review closed": 60,
        "raised open review closed": 30,
        "raised triaged open review open review closed": 30,
        "raised triaged": 2,
        "raised triaged open closed review": 1,
        "raised typo open review closed": 1,
    }
    events = [
        {
            "issue_id": f"{path}/{index}",
            "event_name": name,
            "event_timestamp": f"2025-01-{day:02d}",
        }
        for path, count in path_counts.items()
        for index in range(count)
        for day, name in enumerate(path.split(), start=1)
    ]
    edge_case_events = [
        events[0],
        {"issue_id": "untimed", "event_name": "open"},
        {**events[1], "event_name": None},
    ]
    outlier_events = [
        {
            "issue_id": "runaway",
            "event_name": name,
            "event_timestamp": str(1735689600000 + offset_ms),
        }
        for offset_ms, name in enumerate(["closed", "ping"] * 200)
    ]
    model_df = process_model_discovery(
        spark,
        write_input_tables(
            tmp_path, src_events=events + edge_case_events + outlier_events
        ),
    )

    assert_rows_equal(
        model_df.filter("row_kind = 'transition'").select(
            "from_state", "to_state", "construct"
        ),
        [
            ("(start)", "raised", "start"),
            ("raised", "triaged", "choice"),
            ("raised", "open", "choice"),
            ("triaged", "open", "sequence"),
            ("open", "review", "loop"),
            ("review", "open", "loop"),
            ("review", "closed", "choice"),
            ("closed", "(end)", "end"),
        ],
    )
    assert (
        model_df.filter("row_kind = 'issue'").count() == sum(path_counts.values()) + 1
    )
    assert_rows_equal(
        model_df.filter("fitness < 1").select(
            "issue_id", "fitness", "first_deviation_ts"
        ),
        [
            ("raised triaged open closed review/0", 0.6, datetime(2025, 1, 4)),
            ("raised typo open review closed/0", 0.6, datetime(2025, 1, 2)),
            ("runaway", 0.0, datetime(2025, 1, 1)),
        ],
    )


def test_remaining_days_estimate_accounts_for_loops(spark):
    schema = "from_state string, to_state string, steps bigint, days double"
    transitions_df = create_dataframe(
        spark,
        schema,
        [
            ("open", "review", 2, 4.0),
            ("review", "open", 1, 1.0),
            ("review", "closed", 1, 1.0),
        ],
    )
    assert_rows_equal(
        estimate_remaining_days(transitions_df, 3), [("open", 4.0), ("review", 2.5)]
    )


def test_long_variants_of_equal_length_are_distinguished_and_not_truncated(spark):
    events_df = spark.range(3 * 25_000).selectExpr(
        "string(id % 3) as issue_id",
        "if(id = 50000, 'c', if(id div 3 % 2 = 0, 'a', 'b')) as event_name",
        "string(1735689600000 + id div 3) as event_timestamp",
    )
    assert_rows_equal(
        find_shared_variants(events_df).drop("mean_days"),
        [(">".join("ab" * 12_500), 2, 2 / 3, 1)],
    )


@pytest.fixture
def handover_dir(spark, tmp_path):
    """Write long and short event sequences with alternating users, duplicates, nulls and an invalid timestamp."""
    event_counts = {"long": 201, "longer": 301, "short": 5, "": 2, None: 4}
    events = [
        {
            "issue_id": issue_id,
            "event_timestamp": str(1735689600000 + day * 86_400_000),
            "triggered_by_user_id": user,
        }
        for issue_id, count in event_counts.items()
        for day, user in zip(range(count), cycle(["ann", ""]))
    ]
    edge_case_events = [
        {**events[1], "triggered_by_user_id": None},
        {**events[1], "event_timestamp": "n/a"},
    ]
    return write_input_tables(
        tmp_path, src_events=events + events[::3] + edge_case_events
    )


@pytest.mark.usefixtures("either_join_strategy")
@pytest.mark.parametrize(
    "slice_rows", ["1", "40", "10000"], ids=["thin slices", "wide slices", "unsliced"]
)
def test_issue_is_counted_once_per_user_pair_for_any_slice_size(
    spark, configure, handover_dir, slice_rows
):
    configure({SLICE_ROWS_SETTING: slice_rows})
    expected = [("ann", "", 253, 4, 1.0), ("", "ann", 252, 3, 1.0)]
    assert_rows_equal(handover_network(spark, handover_dir), expected)
    assert_rows_equal(
        build_handover_graph(
            extract_handovers(read_bronze(spark, handover_dir).events)
        ),
        expected,
    )


def test_handover_issue_count_avoids_extra_shuffle(spark, configure, handover_dir):
    configure({SLICE_ROWS_SETTING: "40"})
    assert (
        get_executed_plan(handover_network(spark, handover_dir)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )
