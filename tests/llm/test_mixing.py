from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from casemart.llm.mixing import mix_sources, plan_mix
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_documents_df, generate_text, with_clashing_columns

DOC_SCHEMA = "doc_id long, text string, source string"


def make_corpus(spark, **counts: int):
    """Build a corpus with the given number of ten-word documents per source."""
    sources = [
        None if name == "null" else name
        for name, count in counts.items()
        for _ in range(count)
    ]
    return make_documents_df(
        spark,
        [
            (doc_id, generate_text(10, doc_id), source)
            for doc_id, source in enumerate(sources)
        ],
        DOC_SCHEMA,
    )


def summarize_by_source(plan_df):
    return plan_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )


def test_redistributes_capped_budget_and_takes_full_epochs_before_sampling(
    spark, uncoalesced
):
    docs_df = make_corpus(spark, B=2, a=10, b=100, null=38)
    # With weights 5, 2, 1 and a 1,500-word budget, B is capped at 60, then a at 300, leaving 190 per unit of weight.
    expected = [
        ("B", 20, 60.0, 60, 3, 3),
        ("a", 100, 300.0, 300, 3, 3),
        ("b", 1000, 190.0, 190, 0, 1),
    ]
    plan_df = plan_mix(docs_df, (5, 2, 1))
    assert_rows_equal(
        summarize_by_source(plan_df), [*expected, (None, 380, 950.0, 950, 2, 3)]
    )
    assert_rows_equal(plan_df, plan_mix(docs_df.repartition(5), (5, 2, 1)))


def test_applies_named_weights_and_explicit_budget(spark):
    plan_df = plan_mix(
        make_corpus(spark, a=10, b=10, null=10),
        {"a": 3, None: 1},
        budget=208,
        max_epochs=2,
    )
    expected = [
        ("a", 100, 156.0, 160, 1, 2),
        ("b", 100, 0.0, 0, 0, 0),
        (None, 100, 52.0, 50, 0, 1),
    ]
    assert_rows_equal(summarize_by_source(plan_df), expected)


def test_documents_are_sampled_in_proportion_to_quality(spark):
    # Each source has two documents, weighted 3 and 1, and budget for only one of them.
    docs_df = spark.range(4000).selectExpr(
        "id as doc_id", "'word' as text", "string(id div 2) as source"
    )
    plan_df = plan_mix(docs_df, [1], budget=2000, quality=col("doc_id") % 2 * 2 + 1)
    sample_counts = dict(plan_df.groupBy("quality").sum("taken").collect())
    assert sample_counts[1.0] + sample_counts[3.0] == 2000 and sample_counts[
        3.0
    ] == pytest.approx(1500, abs=70)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \t", "blank"),
        (None, "x y", "a"),
        (3, "z\x0bz", "a"),
        (3, "z\x0bz", "a"),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*rows, (4, "w " * 500_000, None)], DOC_SCHEMA)
    )
    plan_df = plan_mix(docs_df, [1], quality=lit(None)).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
    expected_source_a = [
        (1, 0, 6, 18.0, 0),
        (None, 2, 6, 18.0, 6),
        (3, 2, 6, 18.0, 6),
        (3, 2, 6, 18.0, 6),
    ]
    assert_rows_equal(
        plan_df,
        [
            *expected_source_a,
            (2, 0, 0, 0.0, 0),
            (4, 500_000, 500_000, 499_988.0, 500_000),
        ],
    )

    mixed_df = mix_sources(docs_df, [1])
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.select("doc_id").collect()) == {
        1: 3,
        None: 3,
        3: 6,
        4: 1,
    }


def test_empty_input_returns_no_rows_and_invalid_weights_are_rejected(spark):
    assert mix_sources(make_corpus(spark), (5, 2, 1)).count() == 0
    with pytest.raises(ValueError):
        plan_mix(make_corpus(spark), [0.5])
