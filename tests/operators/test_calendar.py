from datetime import date

from casemart.operators.calendar import month_ends_between, compute_trailing_sums
from tests.compare import assert_rows_equal
from tests.tables import create_dataframe


def test_month_ends_include_both_bounds_and_leap_days(spark):
    december = date(2023, 12, 31)
    january = date(2024, 1, 31)
    february = date(2024, 2, 29)
    cases = [
        (december, february, [december, january, february]),
        (date(2024, 1, 1), date(2024, 2, 28), [january]),
        (date(2024, 1, 1), date(2024, 1, 30), None),
        (february, january, None),
        (None, january, None),
    ]
    date_ranges_df = create_dataframe(
        spark, "first date, last date", [case[:2] for case in cases]
    )
    assert_rows_equal(
        date_ranges_df.withColumn("ends", month_ends_between("first", "last")), cases
    )


def test_trailing_sums_fill_gaps_and_exclude_days_outside_window(spark):
    daily_df = create_dataframe(
        spark,
        "calendar_date date, issues bigint",
        [(date(2025, 1, 1), 1), (date(2025, 1, 4), 10)],
    )
    expected = [
        (date(2025, 1, day), *sums)
        for day, sums in enumerate([(1, 1), (0, 1), (0, 0), (10, 10)], start=1)
    ]
    assert_rows_equal(compute_trailing_sums(daily_df, 2, ["issues"]), expected)
