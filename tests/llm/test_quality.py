import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rateloom.llm import quality, queries
from rateloom.llm.tables import read_corpus_table
from tests.helpers import to_pandas, read_table_as_pandas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    to_sorted_tuples,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def make_corrupted_text(seed: int) -> str:
    """Generate synthetic low-quality text: symbol noise for odd seeds, one repeated word for even seeds."""
    words = make_random_text(40, seed).split()
    return (
        " ".join(f"{word}###" for word in words)
        if seed % 2
        else " ".join(words[:1] * 40)
    )


def collect_quality_scores(documents, model) -> list[float]:
    return [
        score
        for (score,) in documents.select(quality.quality_score("text", model)).collect()
    ]


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    result = to_pandas(queries.quality_scores(spark, medium_dir))
    assert len(result) == len(read_table_as_pandas(medium_dir, "documents"))
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.3)).all()
    )
    held_out = result[result.held_out].merge(read_table_as_pandas(medium_dir, "labels"))
    recall = (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
    assert recall[1] >= 0.98 and recall[0] >= 0.85


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    documents, labels = (
        read_corpus_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "quality",
        F.when(queries.held_out(), 1 - F.col("quality")).otherwise(F.col("quality")),
    )
    for original_param, flipped_param in zip(
        queries.train_quality_filter(documents, labels),
        queries.train_quality_filter(documents, flipped_labels),
    ):
        np.testing.assert_array_equal(original_param, flipped_param)


def test_coordinate_descent_minimizes_hinge_objective(monkeypatch):
    monkeypatch.setattr(quality, "_TOLERANCE", 1e-4)
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=60)
    feature_mask = rng.random((60, 8)) < 0.3 + 0.4 * (
        labels[:, None] == np.arange(8) % 2
    )
    model = quality.fit_linear_svm(
        [np.flatnonzero(row) for row in feature_mask], labels, cost=0.5
    )
    assert ((model.ratios[:8] > 0) == (np.arange(8) % 2 == 1)).all()
    scaled = feature_mask * model.ratios[:8]
    inputs = np.column_stack(
        [
            scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-9),
            np.ones(60),
        ]
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + 0.5 * np.maximum(1 - (2 * labels - 1) * (inputs @ weights), 0).sum()
        )

    fitted_weights = np.append(model.weights[:8], model.bias)
    perturbed_losses = [
        objective(fitted_weights + rng.normal(scale=scale, size=9))
        for scale in (0.01, 0.1)
        for _ in range(500)
    ]
    assert objective(fitted_weights) <= min(perturbed_losses) + 1e-2


def test_training_and_scoring_handle_edge_cases(spark):
    rows = [
        (n, make_random_text(40, n) if n < 60 else make_corrupted_text(n))
        for n in range(90)
    ] + list(enumerate(EDGE_CASE_TEXTS, start=100))
    labels = [(n, int(n < 60)) for n in range(90)] + [
        (100, 0),
        (101, None),
        (102, 7),
        (None, 1),
        (555, 1),
        (89, 1),
    ]
    documents = make_documents(spark, rows * 2 + [(None, "no id")])
    model = quality.train_quality_model(
        documents, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    null_score, empty_score, *other_scores = collect_quality_scores(
        make_documents(spark, enumerate(EDGE_CASE_TEXTS)), model
    )
    assert null_score == empty_score and all(
        0 <= score <= 1 for score in [null_score, *other_scores]
    )
    unseen_rows = [
        (1, make_random_text(50, 901)),
        (1, make_random_text(50, 901)),
        (None, make_random_text(100_000, 902)),
        (2, make_corrupted_text(903)),
        (3, make_corrupted_text(904)),
    ]
    filtered_df = quality.filter_by_quality(make_documents(spark, unseen_rows), model)
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        make_documents(spark, unseen_rows[:3])
    )


def test_training_sample_is_capped_and_single_class_scores_smoothed_prior(spark):
    documents = make_documents(spark, [(n, make_random_text(20, n)) for n in range(30)])
    labels = spark.createDataFrame([(n, 1) for n in range(30)], LABELS_SCHEMA)
    assert collect_quality_scores(
        documents, quality.train_quality_model(documents, labels, 8)
    ) == pytest.approx([0.9] * 30)
    assert collect_quality_scores(
        documents, quality.train_quality_model(documents, labels, max_ngrams=1)
    )[0] == pytest.approx(2 / 3)


def test_empty_training_set_scores_one_half(spark):
    empty_df = make_documents(spark, [])
    model = quality.train_quality_model(
        empty_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_quality_scores(
        make_documents(spark, [(1, "some words")]), model
    ) == [0.5]
    assert collect_quality_scores(empty_df, model) == []
