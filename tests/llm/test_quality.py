import numpy as np
import pyarrow as pa
import pytest

from casemart.llm.quality import (
    QualityModel,
    fit_linear_svm,
    extract_binary_features,
    keep_good,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    with_clashing_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed: int) -> str:
    """Generate synthetic low-quality text: all caps, one repeated word, or a semicolon-separated list."""
    tokens = words(40, seed)
    return [
        " ".join(f"{word.upper()}?!" for word in tokens),
        " ".join([tokens[0]] * 40),
        " ; ".join(tokens),
    ][seed % 3]


def make_labelled_rows(doc_ids: range) -> list[tuple]:
    return [
        (
            doc_id,
            generate_text(40, doc_id) if doc_id % 4 else junk(doc_id),
            int(doc_id % 4 > 0),
        )
        for doc_id in doc_ids
    ]


def train(spark, rows, **options) -> QualityModel:
    labelled_df = make_documents_df(
        spark, rows, "doc_id long, text string, quality int"
    )
    return train_quality_model(
        with_clashing_columns(labelled_df.drop("quality")),
        labelled_df.drop("text"),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    return train(spark, make_labelled_rows(range(120)))


def accuracy(model: QualityModel) -> float:
    _, texts, labels = zip(*make_labelled_rows(range(1000, 1200)))
    return np.mean((model.scores(pa.array(texts)) >= 0.5) == labels)


def test_classifies_held_out_texts(model):
    assert accuracy(model) >= 0.98


def test_ratios_use_all_examples_regardless_of_sample_size(spark, model):
    sampled_model = train(spark, make_labelled_rows(range(120)), max_examples=60)
    assert np.array_equal(sampled_model.ratios, model.ratios) and not np.array_equal(
        sampled_model.weights, model.weights
    )
    assert accuracy(sampled_model) >= 0.9


def test_computes_smoothed_log_frequency_ratios(spark):
    model = train(spark, [(1, "fine", 1), (2, "fine", 1), (3, "poor", 0)])
    pos_features, neg_features = (
        set(extract_binary_features(pa.array([text]))[0].tolist())
        for text in ("fine", "poor")
    )
    # Each text has a word feature and a shared shape feature, each with in-class frequency 1/2. Smoothing adds 2/6.
    assert model.ratios[list(pos_features - neg_features)] == pytest.approx(
        np.log((1 / 2 + 1 / 3) / (1 / 3))
    )
    assert model.ratios[list(neg_features - pos_features)] == pytest.approx(
        -np.log(2.5)
    )
    assert np.count_nonzero(model.ratios) == 2


def test_linear_svm_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    ratios = rng.normal(size=12).astype(np.float32)
    feature_mask = rng.random((40, 12)) < 0.5
    labels = np.where(feature_mask @ ratios + rng.normal(size=40) > 0, 1, -1)
    design_matrix = np.column_stack(
        [
            feature_mask
            * ratios
            / np.linalg.norm(feature_mask * ratios, axis=1, keepdims=True),
            np.ones(40),
        ]
    )

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + np.maximum(1 - labels * (design_matrix @ weights), 0).sum()
        )

    fitted = np.append(
        *fit_linear_svm(
            [np.flatnonzero(row) for row in feature_mask],
            labels,
            ratios,
            1.0,
            2000,
            1e-5,
        )
    )
    assert all(
        objective(fitted) <= objective(fitted + rng.normal(size=13) * 0.02) + 1e-3
        for _ in range(500)
    )


def test_long_text_is_scored_without_truncation(model):
    prefix = " ".join([generate_text(40, 1)] * 5000)
    clean_score, corrupted_score = model.scores(
        pa.array([prefix, " ".join([prefix, *map(junk, range(9))])])
    )
    assert corrupted_score < 0.5 <= clean_score


def test_scores_edge_case_rows_and_preserves_other_columns(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (3, generate_text(40, 3)),
        (3, generate_text(40, 3)),
        (4, junk(4)),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    scored = score_quality(docs_df, model).collect()
    assert (
        scored[0].score == scored[1].score == scored[2].score
        and 0 <= scored[0].score <= 1
    )
    assert [row.predicted for row in scored[3:]] == [1, 1, 0] and {
        row.label for row in scored
    } == {"mine"}
    assert keep_good(docs_df, model).collect() == [
        row
        for row, scored_row in zip(docs_df.collect(), scored)
        if scored_row.predicted
    ]


def test_scores_default_to_half_without_valid_labels(spark):
    labels_df = make_documents_df(
        spark, [(1, 0), (1, 1), (2, None), (None, 1), (3, 7), (99, 1)], LABEL_SCHEMA
    )
    docs_df = make_documents_df(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    assert {
        row.score
        for row in score_quality(
            docs_df, train_quality_model(docs_df, labels_df)
        ).collect()
    } == {0.5}
    assert (
        score_quality(
            docs_df.limit(0), train_quality_model(docs_df.limit(0), labels_df)
        ).count()
        == 0
    )


def test_save_and_load_preserve_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    texts = pa.array([generate_text(30, 5), junk(5)])
    assert np.array_equal(
        QualityModel.load(spark, f"{tmp_path}/model").scores(texts), model.scores(texts)
    )
