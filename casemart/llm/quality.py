"""A naive Bayes SVM (NBSVM) quality classifier (Wang and Manning, "Baselines and bigrams", 2012).

Texts are represented by binary hashed n-gram features. Each feature is scaled by its log-count ratio
between high- and low-quality texts, and a linear hinge-loss model is fitted to the scaled features by
dual coordinate descent (Hsieh et al., 2008).

The n-grams cover words and word shapes. A shape encodes a word's case, its last character if that is
not a letter, and whether it repeats the previous word. Shapes generalise to unseen vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftrightunsigned, struct, xxhash64

from casemart.llm import arrays
from casemart.llm.frames import workspace
from casemart.llm.tasks import Batches, annotate, map_batches
from casemart.operators.joins import broadcast_if_small, lookup
from casemart.sources.storage import stage

FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS
_WORD_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (1, 2, 3, 5)
# Sigmoid slope at which a text on the SVM margin scores 0.95 or 0.05.
_SLOPE = 3.0


def _build_byte_classes() -> np.ndarray:
    """Map letters, digits and non-ASCII bytes to their character class, and all other bytes to themselves."""
    classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"az", b"AZ", b"09"):
        classes[first : last + 1] = first
    classes[128:] = ord("a")
    return classes


_BYTE_CLASSES = _build_byte_classes()


def extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices, concatenated, and the feature count per text."""
    content, lengths, counts = arrays.split_words(texts)
    word_hashes = arrays.hash_runs(content, lengths)
    ends = np.cumsum(lengths)
    text_ids = arrays.owners(counts).astype(np.uint64)
    is_repeat = ~(arrays.run_start_mask(word_hashes) | arrays.run_start_mask(text_ids))
    shapes = arrays.mix64(
        (
            _BYTE_CLASSES[content[ends - lengths]] * 256
            + _BYTE_CLASSES[content[ends - 1]]
        )
        * 2
        + is_repeat
    )
    pair_chunks = []
    for tokens, ngram_sizes in (
        (word_hashes, _WORD_NGRAM_SIZES),
        (shapes, _SHAPE_NGRAM_SIZES),
    ):
        for ngram_size in ngram_sizes:
            ngram_hashes, starts = arrays.hash_windows(tokens, counts, ngram_size)
            pair_chunks.append(
                (text_ids[starts] << FEATURE_BITS)
                | (ngram_hashes >> (64 - FEATURE_BITS))
            )
    pairs = np.sort(
        np.concatenate(pair_chunks).astype(np.min_scalar_type(len(texts) * FEATURES))
    )
    pairs = pairs[arrays.run_start_mask(pairs)].astype(np.int64)
    return (pairs & (FEATURES - 1)).astype(np.int32), np.bincount(
        pairs >> FEATURE_BITS, minlength=len(texts)
    )


@dataclass(frozen=True)
class QualityModel:
    """NBSVM parameters: per-feature log-count ratios and weights, and the bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1, where 0.5 is the decision boundary."""
        features, counts = extract_binary_features(texts)
        values = self.ratios[features]
        text_ids = arrays.owners(counts)
        norms = np.sqrt(np.bincount(text_ids, values * values, len(texts)))
        margins = np.bincount(
            text_ids, values * self.weights[features], len(texts)
        ) / np.maximum(norms, 1e-12)
        return 0.5 + 0.5 * np.tanh((margins + self.bias) * _SLOPE / 2)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as Parquet."""
        row = {"ratios": [self.ratios], "weights": [self.weights], "bias": [self.bias]}
        spark.createDataFrame(pa.table(row)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by `save`."""
        ratios, weights, bias = (
            column[0] for column in spark.read.parquet(path).toArrow().columns
        )
        return cls(ratios.values.to_numpy(), weights.values.to_numpy(), bias.as_py())


def _featurise(texts: pa.Array) -> list:
    features, counts = extract_binary_features(texts)
    return [arrays.pack(features, arrays.lengths_to_offsets(counts)), counts]


def _count_features(batches: Batches) -> Iterator[list]:
    """Compute each feature's document frequency per label within one partition."""
    counts = np.zeros(2 * FEATURES, np.int64)
    for batch in batches:
        features, offsets = arrays.unpack(batch.column("features"), np.int32)
        slots = features + np.repeat(
            batch.column("label").to_numpy() * FEATURES, np.diff(offsets)
        )
        counts += np.bincount(slots, minlength=len(counts))
    yield np.flatnonzero(counts), counts[counts > 0]


def _compute_log_count_ratios(examples: DataFrame, smoothing: float) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in positive versus negative examples.

    Smoothing is split between the classes in proportion to their size, so unseen features get 0.
    """
    partial_counts = map_batches(
        examples.select("features", "label"), _count_features, "slot long, count long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(2 * FEATURES)
    counts[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    by_label = counts.reshape(2, FEATURES)
    neg, pos = by_label / np.maximum(
        by_label.sum(axis=1, keepdims=True), 1
    ) + 2 * smoothing / max(counts.sum(), 1)
    return np.log(pos / neg).astype(np.float32)


def fit_linear_svm(
    rows: list[np.ndarray],
    targets: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    epochs: int = 50,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimise ||w||^2 / 2 + cost * sum(hinge loss), by dual coordinate descent.

    Each example consists of its features' L2-normalised ratios and a constant 1 for the bias. Training
    stops early when no projected gradient exceeds the tolerance.
    """
    weights = np.zeros(len(ratios), np.float32)
    bias = 0.0
    duals = np.zeros(len(rows))
    norms = [float(np.linalg.norm(ratios[features])) for features in rows]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)):
            features, target, dual = rows[i], float(targets[i]), float(duals[i])
            values = ratios[features] / (norms[i] or 1.0)
            gradient = target * (float(weights[features] @ values) + bias) - 1
            duals[i] = min(max(dual - gradient / (2.0 if norms[i] else 1.0), 0.0), cost)
            if step := (float(duals[i]) - dual) * target:
                weights[features] += step * values
                bias += step
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < tolerance:
            break
    return weights, bias


def _fit_sample(batches: Batches, ratios: np.ndarray, cost: float) -> Iterator[list]:
    """Fit the SVM on the single partition containing the training sample."""
    examples = [example for batch in batches for example in zip(*batch.columns)]
    rows = [np.frombuffer(features.as_buffer(), np.int32) for features, _ in examples]
    weights, bias = fit_linear_svm(
        rows, np.array([2 * label.as_py() - 1 for _, label in examples]), ratios, cost
    )
    yield [weights], [bias]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 12_000_000,
    cost: float = 1.0,
    smoothing: float = 1.0,
) -> QualityModel:
    """Train the classifier on the documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    Log-count ratios are computed over all labelled documents. The SVM is fitted on a hash-based
    sample of at most `max_examples` distinct texts and about `max_features` non-zero features in total.

    Labels with a null `doc_id` or a value other than 0 or 1 are ignored, as are ids with conflicting
    labels. Duplicate labels count once; duplicate documents count every time. Null text is treated as
    empty. With no training examples, every text scores 0.5.
    """
    valid = labels.select("doc_id", col("quality").cast("int").alias("label")).filter(
        col("label").isin(0, 1)
    )
    label_ranges = valid.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    consistent_labels = label_ranges.filter(col("label") == col("highest")).select(
        "doc_id", "label"
    )
    with workspace(docs.sparkSession):
        labelled = lookup(
            docs.select("doc_id", "text"),
            broadcast_if_small(consistent_labels),
            "doc_id",
            "inner",
        )
        featurised = annotate(labelled, _featurise, "features binary, count long")
        sample_key = shiftrightunsigned(xxhash64("features", "label"), 11) / 2**53
        examples = stage(
            featurised.select("features", "count", "label", sample_key.alias("draw"))
        )
        ratios = _compute_log_count_ratios(examples, smoothing)
        num_examples, total_features = examples.agg(count("*"), F.sum("count")).first()
        fraction = min(
            max_examples / (num_examples or 1), max_features / (total_features or 1)
        )
        candidates = examples.filter(col("draw") < fraction)
        cutoff = (
            candidates.select("draw")
            .orderBy("draw")
            .limit(max_examples)
            .agg(F.max("draw"))
            .scalar()
        )
        sample = (
            candidates.filter(col("draw") <= cutoff)
            .dropDuplicates(["draw"])
            .repartition(1)
            .sortWithinPartitions("draw")
        )
        fit = partial(_fit_sample, ratios=ratios, cost=cost)
        fitted = map_batches(
            sample.select("features", "label"), fit, "weights array<float>, bias double"
        ).toArrow()
    if not fitted.num_rows:
        return QualityModel(ratios, np.zeros_like(ratios), 0.0)
    return QualityModel(
        ratios, fitted["weights"][0].values.to_numpy(), fitted["bias"][0].as_py()
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` for each row's full text, and `predicted`: 1 if the score is at least 0.5, else 0.

    Scores depend only on the text, so identical texts score the same. Null or blank text has no features
    and is scored on the bias alone. Existing `score` and `predicted` columns are replaced; others are kept.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights, model.bias)
    )

    def predict(texts: pa.Array) -> list:
        scores = QualityModel(*broadcast_params.value).scores(texts)
        return [scores, (scores >= 0.5).astype(np.int32)]

    return annotate(docs, predict, "score double, predicted int")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows classified as high quality, with their columns unchanged."""
    packed = docs.select("text", struct("*").withField("text", lit("")).alias("row"))
    accepted = score_quality(packed, model).filter(col("predicted") == 1)
    return accepted.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
