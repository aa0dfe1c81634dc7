from dataclasses import replace

import numpy as np
import pytest

from funnelwright.llm import jobs
from funnelwright.llm.language_id import (
    WINDOW_BYTES,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    collect_sorted,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def labelled(spark):
    languages = [*SYLLABLES] * 40
    texts = [prose(seed, 30, language) for seed, language in enumerate(languages)]
    return documents(
        spark, [*texts, None, "123", "unlabelled"], lang=[*languages, "zz", "zz", None]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, steps=150)


def test_accuracy_on_held_out_documents(spark, typical_data):
    labels_df = jobs.read_table(spark, typical_data, "documents").select(
        "doc_id", "lang"
    )
    predictions = (
        jobs.document_languages(spark, typical_data)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == labels_df.count()
        and 0.28 < len(held_out) / len(predictions) < 0.39
    )
    assert (
        held_out.lang == held_out.lang_pred
    ).mean() > 0.98 and predictions.score.between(0, 1).all()


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    model = replace(
        model, banks=tuple(rng.normal(0, 0.1, bank.shape) for bank in model.banks)
    )
    windows = rng.integers(0, 256, (WINDOW_BYTES, 5))
    labels = rng.integers(0, 3, 5)

    def compute_loss(banks, weights, bias) -> float:
        pooled = [
            np.max(
                [
                    sum(bank[k][windows[offset + k]] for k in range(len(bank)))
                    for offset in range(65 - len(bank))
                ],
                axis=0,
            )
            for bank in banks
        ]
        logits = np.maximum(np.hstack(pooled), 0) @ weights + bias
        return (np.log(np.exp(logits).sum(axis=1)) - logits[range(5), labels]).mean()

    parameters = [
        values.astype(float) for values in (*model.banks, model.weights, model.bias)
    ]
    for index, gradient in enumerate(model.gradients(windows, labels)):
        perturbed = list(parameters)
        step = 1e-7 * rng.normal(size=gradient.shape)
        perturbed[index] = perturbed[index] + step
        loss_delta = compute_loss(perturbed[:-2], *perturbed[-2:]) - compute_loss(
            parameters[:-2], *parameters[-2:]
        )
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = prose(900, 2000, "aa") + " " + prose(901, 6000, "bb")
    [row] = identify_languages(documents(spark, [text]), model).collect()
    assert row.lang_pred == "bb" and 0.7 < row.score < 0.85


def test_handles_edge_case_texts(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "score", "lang_pred", "_prediction"
    )
    predictions = [
        row[1:]
        for row in collect_sorted(
            identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
        )
    ]
    assert model.languages == ("aa", "bb", "cc")
    assert predictions[:4] == [("und", 0.0)] * 4 and predictions[-1][0] == "aa"
    assert all(
        language in model.languages and 0 < score <= 1
        for language, score in predictions[4:]
    )
    filtered_df = filter_by_language_score(docs_df, model, min_score=0)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.count() == len(EDGE_CASE_TEXTS) - 4
    )
    assert identify_languages(docs_df.limit(0), model).count() == 0


def test_filters_out_text_with_ambiguous_language(spark, model):
    mixed_text = " ".join(
        prose(5, 4000, language).encode()[:8000].decode(errors="ignore")
        for language in SYLLABLES
    )
    assert collect_sorted(
        filter_by_language_score(documents(spark, [mixed_text, prose(6, 20)]), model),
        "doc_id",
    ) == [(1,)]


def test_capped_sample_keeps_rare_languages_regardless_of_partitioning(spark):
    languages = ["aa"] * 2000 + ["cc"] * 20
    docs_df = documents(
        spark,
        [prose(seed, 10, language) for seed, language in enumerate(languages)],
        lang=languages,
    )
    model_a, model_b = (
        fit_language_model(
            docs_df.repartition(num_partitions), max_documents=100, steps=20
        )
        for num_partitions in (2, 5)
    )
    assert model_a.languages == ("aa", "cc") and np.array_equal(
        model_a.weights, model_b.weights
    )


def test_handles_single_language_and_empty_training_sets(labelled):
    single_language_model = fit_language_model(labelled.where("lang = 'bb'"))
    assert set(
        collect_sorted(
            identify_languages(labelled, single_language_model), "lang_pred", "score"
        )
    ) == {("bb", 1.0), ("und", 0.0)}
    empty_model = fit_language_model(labelled.limit(0))
    assert set(
        collect_sorted(identify_languages(labelled, empty_model), "lang_pred")
    ) == {("und",)}
    assert (
        filter_by_language_score(labelled, empty_model).count() == labelled.count() - 2
    )
