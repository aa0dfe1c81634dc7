import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelwright.llm import jobs
from funnelwright.llm.quality import (
    BIAS_FEATURE,
    fit_linear_svm,
    fit_quality_model,
    log_count_ratios,
    ngram_features,
    score_quality,
)
from funnelwright.llm.support.batches import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    with_conflicting_columns,
)


def make_corrupted_text(seed: int, num_words: int = 40) -> str:
    """Generate deliberately corrupted text to use as a low-quality example."""
    return prose(seed, num_words).upper().replace(" ", "!! ")


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        prose(seed, 40) if seed % 2 else make_corrupted_text(seed) for seed in range(80)
    ]
    return documents(spark, texts), make_labels_df(
        spark, [(seed, seed % 2) for seed in range(80)]
    )


def test_accuracy_on_held_out_documents(spark, typical_data):
    predictions = jobs.document_quality(spark, typical_data)
    predictions = predictions.join(
        jobs.read_table(spark, typical_data, "labels"), "doc_id", "left"
    ).toPandas()
    assert (
        predictions.score.between(0, 1).all()
        and (predictions.predicted == (predictions.score >= 0.7)).all()
    )
    held_out = predictions[predictions.held_out].dropna(subset="quality")
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


def test_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "a b", "b a b a", "Stop! Stop!"]
    features, offsets = ngram_features(Texts.of(pa.array(texts)))
    for text, text_features in zip(
        texts, np.split(features, offsets[1:-1]), strict=True
    ):
        assert np.array_equal(
            text_features, ngram_features(Texts.of(pa.array([text], pa.string())))[0]
        )
    words = re.findall(r"\w+", prose(3, 60))
    distinct_words = list(dict.fromkeys(words))
    # Expect n unigrams, n - 1 bigrams and one word-shape trigram.
    assert len(
        ngram_features(Texts.of(pa.array([" ".join(distinct_words)])))[0]
    ) == 2 * len(distinct_words)


@settings(deadline=None)
@given(
    st.lists(st.text("aaB1é.!  ", max_size=60), min_size=1, max_size=4),
    st.integers(1, 20),
)
def test_features_are_independent_of_block_size(texts, block_bytes):
    batch = Texts.of(pa.array(texts))
    np.testing.assert_equal(ngram_features(batch, block_bytes), ngram_features(batch))


@pytest.mark.parametrize(
    "passage", [prose(0, 50_000), "y" * 400_000], ids=["prose", "one word"]
)
def test_peak_memory_is_small_multiple_of_text_size(passage):
    text = Texts.of(pa.array([passage * 40]))
    tracemalloc.start()
    ngram_features(text)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 * len(text.data)


def test_log_count_ratios_match_hand_computed_values():
    ratios = log_count_ratios(
        [np.array([0, 1]), np.array([0]), np.array([2])], np.array([1, 1, -1]), 3
    )
    assert ratios == pytest.approx(
        np.log(np.array([4.4 / 1.6, 3.4 / 1.6, 2.4 / 2.6]) * 5.8 / 10.2)
    )


def test_coordinate_descent_converges_to_same_minimum_as_gradient_descent():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((200, 12)) < 0.3
    ratios = rng.normal(size=12)
    inputs = np.column_stack([feature_mask * ratios, np.full(200, BIAS_FEATURE)])
    labels = np.sign(inputs[:, :12] @ rng.normal(size=12) + rng.normal(0.5, 0.5, 200))

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + 0.1 * np.maximum(1 - labels * (inputs @ weights), 0).sum()
        )

    reference_weights = np.zeros(13)
    for step in range(1, 100_000):
        reference_weights -= (
            reference_weights
            - 0.1 * (labels * (labels * (inputs @ reference_weights) < 1)) @ inputs
        ) / step
    weights, bias = fit_linear_svm(
        [np.flatnonzero(row) for row in feature_mask],
        labels,
        ratios,
        cost=0.1,
        max_epochs=2000,
    )
    assert objective(np.append(weights / ratios, bias / BIAS_FEATURE)) == pytest.approx(
        objective(reference_weights), rel=0.02
    )


def test_handles_edge_case_rows_in_training_and_scoring(spark, training):
    docs_df, labels_df = training
    docs_df = docs_df.union(docs_df.limit(5)).union(
        documents(spark, [None, "no id"], [500, None])
    )
    labels_df = labels_df.union(
        make_labels_df(
            spark, [(1, 1), (None, 1), (3, None), (5, 7), (500, 0), (999, 1)]
        )
    )
    model = fit_quality_model(
        with_conflicting_columns(docs_df, "id", "label", "turn", "quality"),
        with_conflicting_columns(labels_df, "text"),
    )
    texts = [
        make_corrupted_text(200, 3),
        make_corrupted_text(201, 30_000),
        prose(202, 30),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_quality(
        with_conflicting_columns(documents(spark, texts), "score"), model
    )
    scores = [score for _, score in collect_sorted(scored_df, "doc_id", "score")]
    assert (
        max(scores[:2]) < 0.5
        and min(scores[2], scores[-1]) > 0.7
        and all(0 <= score <= 1 for score in scores)
    )
    assert scores[3] == scores[4] == scores[5]
    assert score_quality(docs_df.limit(0), model).count() == 0


def test_training_respects_sample_limits_and_handles_missing_classes(training):
    docs_df, labels_df = training
    positive_labels_df = labels_df.where("quality = 1")
    assert fit_quality_model(
        docs_df, positive_labels_df, max_documents=9
    ).bias == pytest.approx(np.log(10))
    assert (
        0
        < fit_quality_model(docs_df, positive_labels_df, max_ngrams=400).bias
        < np.log(8)
    )
    assert set(
        collect_sorted(
            score_quality(docs_df, fit_quality_model(docs_df.limit(0), labels_df)),
            "score",
        )
    ) == {(0.5,)}
