"""Test that approximate queries match exact results within their documented error bounds."""

import math
from collections import Counter

import pytest

from casemart.plans.dashboard.capacity import approx_active_people
from casemart.plans.dashboard.velocity import approx_duration_percentiles
from casemart.plans.quality.attribute_profile import approx_attribute_profile
from casemart.sql_specs import build_sql
from tests.compare import to_sorted_rows, run_sql
from tests.tables import write_input_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _index_rows_by_key(result, width):
    return {row[:width]: row[width:] for row in to_sorted_rows(result)}


def _is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_active_people_and_issues_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT date_trunc('month', event_ts)::DATE, is_total, if(is_total, '(all)', coalesce(carrier, 'Unknown')),
            count(*), count(DISTINCT triggered_by_user_id), count(DISTINCT issue_id)
        FROM (SELECT *, unnest([false, true]) AS is_total FROM ({build_sql("timed_events")}))
        GROUP BY ALL"""
    exact = _index_rows_by_key(run_sql(sql, data_dir), 3)
    estimated = _index_rows_by_key(approx_active_people(spark, data_dir), 3)
    assert estimated.keys() == exact.keys()
    for key, (event_count, user_count, issue_count) in exact.items():
        assert estimated[key][0] == event_count
        assert _is_close(estimated[key][1], user_count) and _is_close(
            estimated[key][2], issue_count
        )


def test_approx_duration_percentiles_match_exact_values(spark, data_dir):
    sql = f"""
        WITH issues AS ({build_sql("department_issues")})
        SELECT department_name, 'days_to_identify', list(days_to_identify) FROM issues
        WHERE raw_identify IS NOT NULL GROUP BY 1
        UNION ALL
        SELECT department_name, 'days_to_resolve', list(days_to_resolve) FROM issues WHERE is_resolved GROUP BY 1"""
    exact = _index_rows_by_key(run_sql(sql, data_dir), 2)
    estimated = _index_rows_by_key(approx_duration_percentiles(spark, data_dir), 2)
    assert estimated.keys() == exact.keys()
    for key, (days,) in exact.items():
        expected_percentiles = [
            sorted(days)[math.ceil(len(days) * percent / 100) - 1]
            for percent in (50, 90, 99)
        ]
        assert estimated[key] == (len(days), *expected_percentiles)


def _assert_profile_is_close(spark, data_dir):
    sql = "SELECT attribute_key, list(attribute_value) FROM src_custom_attributes GROUP BY 1"
    exact = _index_rows_by_key(run_sql(sql, data_dir), 1)
    estimated = _index_rows_by_key(approx_attribute_profile(spark, data_dir), 1)
    assert estimated.keys() == exact.keys()
    for key, (values,) in exact.items():
        counts, (row_count, distinct_count, top_value, top_count) = (
            Counter(values),
            estimated[key],
        )
        assert (
            row_count == len(values)
            and _is_close(distinct_count, len(counts))
            and top_value in counts
        )
        assert max(counts.values()) - counts[top_value] <= 0.01 * row_count
        assert abs(top_count - counts[top_value]) <= 0.01 * row_count


def test_approx_attribute_profile_within_tolerance(spark, data_dir):
    _assert_profile_is_close(spark, data_dir)


def test_approx_attribute_profile_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    values_by_key = {
        "all rare": range(40_000),
        "one stands out": [*range(40_000), *[39_999] * 900],
    }
    rows = [
        {"issue_id": "a", "attribute_key": key, "attribute_value": str(value)}
        for key, values in values_by_key.items()
        for value in values
    ]
    _assert_profile_is_close(
        spark, write_input_tables(tmp_path, src_custom_attributes=rows)
    )
