import re
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from casemart.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    jaccard_join,
    build_shingle_sets,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    reference_connected_components,
    make_documents_df,
    replace_words,
    generate_text,
    with_clashing_columns,
    words,
)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        }
        if tokens
        else set()
    )


def brute_force_clusters(
    rows: list[tuple], width: int = 5, threshold_percent: int = 75
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = [
        (left, right)
        for left, right in combinations(shingle_sets, 2)
        if shingle_sets[left]
        and 100 * len(shingle_sets[left] & shingle_sets[right])
        >= threshold_percent * len(shingle_sets[left] | shingle_sets[right])
    ]
    components = reference_connected_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in shingle_sets
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus of variants above and below the threshold, a chain, duplicates, boilerplate and unrelated texts."""
    base_text = generate_text(120, 1)
    chain_words = words(400, 2)
    footer = generate_text(30, 3)
    texts = [replace_words(base_text, i % 6, i) for i in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text(length, 100 + length)} {footer}" for length in range(0, 40)
    ]
    texts += [generate_text(60, 200 + i) for i in range(20)]
    texts += [
        "one two",
        "One\tTWO ",
        "two one",
        "é",
        "É",
        None,
        "",
        " \n",
        "a a a a a a a",
        "a a a a a",
    ]
    return [(i * 37 % 1009, text) for i, text in enumerate(texts)]


@given(
    st.lists(st.text("aAé \t\n\x0b\x0e\x00\xa0", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(tokens.tolist()) for tokens in build_shingle_sets(pa.array(texts), width)
    ]
    reference = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


@pytest.mark.parametrize(
    "similarity", [Similarity(block_tokens=2000), Similarity(words=2, percent=50)]
)
def test_components_and_link_counts_match_brute_force(spark, uncoalesced, similarity):
    rows = make_near_duplicate_corpus()
    assert_rows_equal(
        jaccard_join(make_documents_df(spark, rows), similarity),
        brute_force_clusters(rows, similarity.words, similarity.percent),
    )


def test_components_are_unchanged_when_link_counting_is_disabled(
    spark, either_join_strategy
):
    rows = make_near_duplicate_corpus()
    result_df = jaccard_join(
        make_documents_df(spark, rows), Similarity(block_tokens=2000), count_links=False
    )
    assert_rows_equal(result_df, [row[:3] for row in brute_force_clusters(rows)])


def test_handles_threshold_boundary_long_texts_and_edge_case_rows(spark):
    long_text = generate_text(150_000, 4)
    short_tokens = words(8, 5)
    rows = [
        (1, long_text),
        (2, replace_words(long_text, 500, 6)),
        (3, " ".join(short_tokens)),
        (4, " ".join(short_tokens[:7])),
        (5, " ".join(short_tokens[:6])),
        (6, "twice"),
        (6, "twice"),
        (None, "twice"),
        (7, None),
        (8, None),
    ]
    num_shingles = 150_000 - 4
    expected = [
        (1, num_shingles, 1, 1),
        (2, num_shingles, 1, 1),
        (3, 4, 3, 1),
        (4, 3, 3, 1),
        (5, 2, 5, 0),
    ]
    expected += [
        (6, 1, 6, 2),
        (6, 1, 6, 2),
        (None, 1, 6, 2),
        (7, 0, 7, 0),
        (8, 0, 8, 0),
    ]
    assert_rows_equal(
        jaccard_join(with_clashing_columns(make_documents_df(spark, rows))), expected
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(100, 7)
    rows = [
        (9, text),
        (4, replace_words(text, 1, 8)),
        (None, text),
        (5, "x"),
        (5, "x"),
        (6, None),
        (7, ""),
        (None, "y"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [rows[1], (5, "x"), (6, None), (7, ""), (None, "y")],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, [])).count() == 0
