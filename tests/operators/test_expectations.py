import pytest

from casemart.operators.expectations import (
    check_foreign_keys,
    check_unique,
    deduplicate_with_counts,
    profile_columns,
)
from tests.compare import assert_rows_equal
from tests.tables import create_dataframe


@pytest.fixture
def rows(spark):
    duplicates = [("copied", None, 1)] * 3
    conflicts = [("contested", None, 1), ("contested", "", 1), ("contested", "", 1)]
    return create_dataframe(
        spark,
        "id string, title string, size int",
        [("single", " \t", None), *duplicates, *conflicts],
    )


def test_check_unique_treats_nulls_as_equal_but_distinct_from_empty_strings(rows):
    assert_rows_equal(
        check_unique(rows, "id"), [("copied", 3, 1, ""), ("contested", 3, 2, "title")]
    )


def test_removes_and_counts_duplicates(rows):
    assert_rows_equal(
        deduplicate_with_counts(rows, "id").drop("size"),
        [
            ("single", " \t", 1, False),
            ("copied", None, 3, False),
            ("contested", None, 1, True),
            ("contested", "", 2, True),
        ],
    )


def test_duplicate_parent_keys_do_not_inflate_counts(spark, rows):
    child_df = create_dataframe(
        spark, "parent string", [("copied",), ("gone",), ("gone",), (None,)]
    )
    report_df = check_foreign_keys(
        rows.select("id"), {"child": child_df, "empty": child_df.limit(0)}
    )
    assert_rows_equal(report_df, [("child", 3, 2, 1, False), ("empty", 0, 0, 0, True)])


def test_profiles_blanks_and_characters_for_string_columns_only(rows):
    profile_df = profile_columns(rows.drop("id"), blanks=True, characters=True)
    assert_rows_equal(profile_df, [("title", 7, 4, 3, 2), ("size", 7, 1, 0, None)])
