import random

from casemart.operators.quantiles import (
    compute_concentration,
    exact_percentiles,
    build_histogram,
)
from casemart.operators.sequences import SLICE_ROWS_SETTING
from tests.compare import assert_rows_equal
from tests.tables import create_dataframe


def _groups_to_rows(groups):
    return [(name, value) for name, values in groups.items() for value in values]


def test_exact_percentiles_use_nearest_rank_for_sliced_groups(spark, configure):
    configure({SLICE_ROWS_SETTING: "10"})
    rng = random.Random(0)
    groups = {
        "large": [rng.randint(-200, 200) for _ in range(900)],
        "ten": list(range(10)),
        "one": [5],
    }
    df = create_dataframe(
        spark,
        "name string, value int",
        [*_groups_to_rows(groups), ("one", None), ("none", None)],
    )
    result_df = exact_percentiles(
        build_histogram(df, ["name"], "value"),
        ["name"],
        "value",
        {"p50": 50, "p90": 90},
    )
    sorted_values = sorted(groups["large"])
    assert_rows_equal(
        result_df,
        [
            ("large", 900, sorted_values[450 - 1], sorted_values[810 - 1]),
            ("ten", 10, 4, 8),
            ("one", 1, 5, 5),
        ],
    )


def test_gini_matches_pairwise_difference_formula(spark):
    groups = {
        "uneven": [0, 0, 1, 1, 4, 30],
        "even": [3, 3, 3],
        "idle": [0, 0],
        "alone": [2],
    }
    expected = []
    for name, loads in groups.items():
        abs_diff_sum = sum(abs(x - y) for x in loads for y in loads)
        gini = abs_diff_sum / (2 * len(loads) * sum(loads)) if sum(loads) else 0.0
        expected.append(
            (
                name,
                len(loads),
                loads.count(0),
                sum(loads) / len(loads),
                max(loads),
                gini,
            )
        )
    assert_rows_equal(
        compute_concentration(
            create_dataframe(
                spark, "name string, load bigint", _groups_to_rows(groups)
            ),
            ["name"],
            "load",
        ),
        expected,
    )
