import pytest
from pyspark.sql.functions import lit, struct

from casemart.operators.unnest import (
    ELEMENT,
    ChildSpec,
    flatten_children,
    unpivot_attributes,
    unnest_children,
)
from tests.compare import assert_rows_equal
from tests.tables import create_dataframe

OWNERS_SPEC = ChildSpec("owners", {"user_id": "user.id"})


@pytest.fixture
def parents(spark):
    owners = [{"user": {"id": "a"}}, None, {"user": None}, {"user": {"id": "a"}}]
    schema = "id int, owners array<struct<user: struct<id: string>>>, sizes array<int>"
    return create_dataframe(
        spark, schema, [(1, owners, [7]), (2, [], None), (3, None, [])]
    )


def test_unnest_keeps_nulls_and_duplicates_and_drops_childless_parents_unless_outer(
    parents,
):
    children = [(1, "a"), (1, "a"), (1, None), (1, None)]
    assert_rows_equal(unnest_children(parents, ["id"], OWNERS_SPEC), children)
    assert_rows_equal(
        unnest_children(parents, ["id"], OWNERS_SPEC, outer=True),
        [*children, (2, None), (3, None)],
    )


def test_missing_array_column_is_logged_and_skipped(parents, caplog):
    flattened_df = flatten_children(
        parents, ["id"], {"sizes": ELEMENT, "comments": "text"}
    )
    assert_rows_equal(
        flattened_df,
        [(1, "sizes", 1, "7"), (2, "sizes", 0, None), (3, "sizes", 0, None)],
    )
    assert "comments" in caplog.text
    assert flatten_children(parents, ["id"], {"comments": "text"}).isEmpty()


def test_unpivots_struct_with_arbitrary_field_names(spark):
    fields = {"it's": lit(""), "a.b": lit(-3), "on": lit(True), "list": lit([1, 2])}
    fields["unset"] = lit(None).cast("string")
    df = spark.range(1).withColumn(
        "bag", struct(*(value.alias(name) for name, value in fields.items()))
    )
    assert_rows_equal(
        unpivot_attributes(df, [], "bag"),
        [("it's", ""), ("a.b", "-3"), ("on", "true"), ("list", "[1,2]")],
    )
