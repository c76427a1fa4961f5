"""Text quality classifier based on NBSVM, an SVM with naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Each binary feature is scaled by its
log-count ratio between the classes, and a linear model with hinge loss is fitted to these vectors by dual coordinate
descent (Hsieh et al., 2008). Platt scaling, fitted on cross-validated margins, converts margins to probabilities.
"""

import string
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateloom.llm.batches import Batches, map_batches, iter_text_chunks
from rateloom.llm.tables import sample_by_key, stored
from rateloom.llm.words import iter_utf8_texts, window_hashes, word_hashes

KEEP_THRESHOLD = 0.3

_FEATURES = 2**20
_FOLDS = 3
_MAX_EPOCHS = 100
_TOLERANCE = 0.05

# Word shapes: uppercase maps to "A", digits to "0", lowercase and non-ASCII bytes to "a". Punctuation is unchanged.
_SHAPES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_FRESH_OR_REPEATED = word_hashes([b"fresh word", b"repeated word"])


class QualityModel(NamedTuple):
    """Per-feature log-count ratios and weights, the bias, and the Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        return (
            float(
                _normalized_feature_values(self.ratios, features)
                @ self.weights.take(features)
            )
            + self.bias
        )

    def probability(self, features: np.ndarray) -> float:
        return float(_logistic(self.slope * self.margin(features) + self.intercept))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_ngrams: int = 20_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train a model on the ``documents`` labelled 1 (good) or 0 (bad) in ``labels (doc_id, label)``.

    Training runs in a single task on a hash-based sample of at most ``max_examples`` full documents, stopping early
    once their total n-gram count reaches ``max_ngrams``. ``cost`` is the hinge loss penalty. Other label values, null
    labels and null ids are ignored, duplicate rows count once, and a document with both labels is treated as bad.
    With no examples every text scores 0.5; with a single class every text gets the smoothed class prior. Other columns
    are ignored.
    """
    doc_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
    )
    sampled_labels = sample_by_key(
        stored(doc_labels.join(documents, "doc_id", "left_semi")),
        "doc_id",
        max_examples,
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    features_df = map_batches(
        examples, _extract_features, "doc_id bigint, label int, features binary"
    )
    sorted_df = features_df.repartition(1).sortWithinPartitions(
        F.xxhash64("doc_id"), "doc_id", "features"
    )
    schema = (
        "ratios binary, weights binary, bias double, slope double, intercept double"
    )
    model_rows = map_batches(
        sorted_df, partial(_train_partition, max_ngrams=max_ngrams, cost=cost), schema
    ).collect()
    ratios, weights, *scalar_params = (
        model_rows[0] if model_rows else [bytes(4 * _FEATURES)] * 2
    )
    return QualityModel(
        np.frombuffer(ratios, np.float32),
        np.frombuffer(weights, np.float32),
        *scalar_params,
    )


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the probability that the full text has label 1. Null is treated as empty and scored on the bias alone."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                model.probability(ngram_features(text))
                for text in iter_utf8_texts(texts)
            ],
            pa.float64(),
        )

    return scores(text)


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Keep the rows whose untruncated ``text`` scores at least ``threshold``, preserving all columns.

    Rows are scored independently: ids may be null, duplicates get the same result, and empty input gives empty output.
    """
    return documents.filter(quality_score("text", model) >= threshold)


def ngram_features(text: bytes) -> np.ndarray:
    """Return the sorted, distinct feature indices of a text.

    Features are word and word-shape unigrams and bigrams, plus repetition patterns that record which of six consecutive
    words equal the previous word. Shapes and repetition patterns generalise to out-of-vocabulary words.
    """
    words = word_hashes(text.lower().split())
    repeats = _FRESH_OR_REPEATED[
        (np.diff(words, prepend=np.uint64(0)) == 0).astype(np.intp)
    ]
    shapes = word_hashes(text.translate(_SHAPES).split()) ^ repeats
    ngrams = [
        words,
        window_hashes(words, 2),
        shapes,
        window_hashes(shapes, 2),
        window_hashes(repeats, 6),
    ]
    indices = np.sort(
        (np.concatenate(ngrams) & np.uint64(_FEATURES - 1)).astype(np.int32)
    )
    return indices[np.diff(indices, prepend=-1) != 0]


def log_count_ratios(examples: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Compute each feature's log ratio of smoothed frequency in good versus bad examples. Unseen features get 0."""
    counts = np.zeros((2, _FEATURES), np.float32)
    for features, label in zip(examples, labels):
        counts[label][features] += 1
    totals = counts.sum(axis=1, keepdims=True, dtype=np.float64) + 1
    # Split two pseudo-counts in proportion to class size so that rare features do not favour the minority class.
    log_freq_bad, log_freq_good = np.log(counts / totals + 2 / totals.sum())
    return (log_freq_good - log_freq_bad).astype(np.float32)


def fit_linear_svm(
    examples: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    """Minimise ``(|w|² + bias²) / 2 + cost * sum of hinge losses`` by dual coordinate descent."""
    ratios = log_count_ratios(examples, labels)
    vectors = [_normalized_feature_values(ratios, features) for features in examples]
    hessian_diag = [float(vector @ vector) + 1 for vector in vectors]
    signs = (2.0 * labels - 1).tolist()
    weights = np.zeros(_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(examples)).tolist():
            gradient = (
                signs[row] * (float(vectors[row] @ weights.take(examples[row])) + bias)
                - 1
            )
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if step := (dual - duals[row]) * signs[row]:
                max_violation, duals[row] = max(max_violation, abs(gradient)), dual
                weights[examples[row]] += step * vectors[row]
                bias += step
        if max_violation < _TOLERANCE:
            break
    return QualityModel(ratios, weights, bias)


def _normalized_feature_values(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the features' log-count ratios, L2-normalised so that long and short texts carry equal weight."""
    values = ratios.take(features)
    return values / (np.sqrt(values @ values) or 1)


def _logistic(values):
    return 0.5 + 0.5 * np.tanh(values / 2)


def _extract_features(batches: Batches) -> Iterator[tuple]:
    for chunk in iter_text_chunks(batches):
        yield chunk["doc_id"], chunk["label"], [
            ngram_features(text).tobytes() for text in iter_utf8_texts(chunk["text"])
        ]


def _distinct_examples(
    batches: Batches, max_ngrams: int
) -> Iterator[tuple[np.ndarray, int]]:
    previous_id = None
    for batch in batches:
        for doc_id, label, packed in zip(
            batch["doc_id"].to_pylist(), batch["label"].to_pylist(), batch["features"]
        ):
            if doc_id != previous_id and max_ngrams > 0:
                features = np.frombuffer(packed.as_py(), np.int32)
                max_ngrams -= len(features)
                yield features, label
            previous_id = doc_id


def _train_partition(batches: Batches, max_ngrams: int, cost: float) -> Iterator[list]:
    sample = list(_distinct_examples(batches, max_ngrams))
    examples = [features for features, _ in sample]
    labels = np.array([label for _, label in sample], np.intp)
    margins = np.zeros(len(sample))
    if 0 < labels.sum() < len(sample):
        folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
        for fold in range(_FOLDS):
            train_idx, val_idx = np.flatnonzero(folds != fold), np.flatnonzero(
                folds == fold
            )
            model = fit_linear_svm(
                [examples[row] for row in train_idx], labels[train_idx], cost
            )
            margins[val_idx] = [model.margin(examples[row]) for row in val_idx]
    model = fit_linear_svm(examples, labels, cost)
    fields = (
        model.ratios.tobytes(),
        model.weights.tobytes(),
        model.bias,
        *_fit_platt_scaling(margins, labels),
    )
    yield [[field] for field in fields]


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept to smoothed labels using Newton's method."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(50):
        probabilities = _logistic(inputs @ params)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
        params += step / max(1, np.abs(step).max())
    return params
