"""Test the corpus queries and pipeline on a realistic corpus of 1,000 documents."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from casemart.llm import queries
from casemart.llm.token_files import read_token_files
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    generate_text,
    with_clashing_columns,
)


def table(folder, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("query", [queries.jaccard_components, queries.warc_round_trip])
def test_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), query.__name__, sample_dir)


def test_components_include_link_count_per_document(spark, tmp_path):
    text = generate_text(100, 1)
    rows = [
        (1, text),
        (2, text),
        (3, replace_words(text, 1, 3)),
        (4, generate_text(100, 4)),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    components_df = queries.jaccard_components(spark, str(tmp_path)).select(
        "doc_id", "component_id", "n_links"
    )
    assert_rows_equal(components_df, [(1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 4, 0)])


def test_predicts_held_out_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in table(sample_dir, "labels")}
    scored = [
        row
        for row in queries.quality_scores(spark, sample_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored
                    if labels[row.doc_id] == label
                ]
            )
            >= 0.9
        )


def test_flags_benchmark_contamination_with_few_false_positives(spark, sample_dir):
    exact_matches = run_sql(
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
        sample_dir,
    )
    flagged = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        set(exact_matches["doc_id"].to_pylist()) <= flagged
        and 0 < len(flagged) <= 1.2 * exact_matches.num_rows
    )


def test_pipeline_applies_each_stage_and_resumes_after_interruption(
    spark, sample_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], ("mixing", interrupt)])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, interrupt) for name, _ in stages[:3]), *stages[3:]],
    )
    index_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))

    raw = table(sample_dir, "documents")
    filtered, deduped, decontaminated, mixed = (
        table(tmp_path, name) for name, _ in stages[:4]
    )
    for before, after in (
        (raw, filtered),
        (filtered, deduped),
        (deduped, decontaminated),
        (decontaminated, mixed),
    ):
        assert {tuple(row.items()) for row in after} < {
            tuple(row.items()) for row in before
        }
    low_quality_ids = {
        row["doc_id"] for row in table(sample_dir, "labels") if row["quality"] == 0
    }
    assert len(filtered) > 0.8 * len(raw) and sum(
        row["doc_id"] in low_quality_ids for row in filtered
    ) <= 0.05 * len(low_quality_ids)
    assert len({row["text"] for row in deduped}) == len(deduped) > 0.85 * len(filtered)
    benchmark_texts = [item["text"] for item in table(sample_dir, "benchmark")]
    assert not any(
        text in row["text"] for text in benchmark_texts for row in decontaminated
    ) and len(decontaminated) > 0.95 * len(deduped)
    assert Counter(row.doc_id for row in index_df.collect()) == Counter(
        row["doc_id"] for row in mixed
    )
    assert_rows_equal(
        read_token_files(spark, index_df.first().folder, with_ids=False),
        index_df.drop("folder"),
    )


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_handles_edge_case_rows_and_empty_tables(spark, tmp_path, empty):
    text = generate_text(100, 1)
    benchmark_text = generate_text(20, 2)
    rows = [
        (1, text, None),
        (1, text, None),
        (2, replace_words(text, 1, 3), "a"),
        (None, generate_text(100, 4), None),
        (3, None, None),
    ]
    rows = (
        []
        if empty
        else [
            *rows,
            (4, "", None),
            (5, benchmark_text, "a"),
            (6, generate_text(50_000, 5), None),
        ]
    )
    tables = {
        "documents": make_documents_df(
            spark, rows, "doc_id long, text string, source string"
        ),
        "labels": make_documents_df(
            spark,
            [] if empty else [(2, 1), (3, None), (None, 0)],
            "doc_id long, quality int",
        ),
        "benchmark": make_documents_df(
            spark,
            [] if empty else [(1, benchmark_text), (None, None)],
            "item_id long, text string",
        ),
    }
    for name, df in tables.items():
        with_clashing_columns(df).write.parquet(f"{tmp_path}/{name}.parquet")
    index_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows_equal(
        index_df.select("doc_id"), [] if empty else [(None,), (1,), (3,), (4,), (6,)]
    )
