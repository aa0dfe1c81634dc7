"""Language identification with a small byte-level convolutional network.

Each text is split into fixed-size windows of UTF-8 bytes. Each window goes through convolution filters of several
widths, max pooling and a softmax layer. A text's probabilities are the average over all its windows. The network is
trained with NumPy on a bounded sample, and inference runs in batches on the executors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    regexp_like,
    struct,
    substr,
    try_element_at,
    when,
    xxhash64,
)

from funnelwright.functions.columns import unique_column_name
from funnelwright.llm.support.batches import (
    Texts,
    map_texts,
    lengths_to_offsets,
    sum_runs,
    unnest_indices,
)

UNDETERMINED = "und"
WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 4)
EXCERPT_CHARS = 512
MAX_LANGUAGES = 2000
# Windows overlap just enough for the widest filter to cover every position in the text.
_WINDOW_OVERLAP = max(FILTER_WIDTHS) - 1
_WINDOWS_PER_BATCH = 128
_LEARNING_RATE = 0.02


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one zero-padded column per window. ``data`` must extend at least a full window past each start."""
    windows = sliding_window_view(data, WINDOW_BYTES)[starts] * (
        np.arange(WINDOW_BYTES) < lengths[:, None]
    )
    return np.ascontiguousarray(windows.T, np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """Byte-level CNN. Inputs are one-hot, so each filter bank is a lookup table indexed by (offset, byte, filter)."""

    languages: tuple[str, ...]
    banks: tuple[np.ndarray, ...]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: Texts) -> pa.Array:
        """Return the most likely language of each text and its probability."""
        stride = WINDOW_BYTES - _WINDOW_OVERLAP
        sizes = np.diff(texts.offsets)
        window_counts = np.maximum(-(-(sizes - _WINDOW_OVERLAP) // stride), 1)
        text_idx, window_idx = unnest_indices(window_counts)
        starts = texts.offsets[text_idx] + window_idx * stride
        lengths = np.minimum(sizes[text_idx] - window_idx * stride, WINDOW_BYTES)
        data = np.pad(texts.data, (0, WINDOW_BYTES))
        pooled = []
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            feature_maps = self._convolve(
                _extract_windows(data, starts[batch], lengths[batch])
            )
            pooled.append(
                np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
            )
        scores = sum_runs(
            self._softmax(np.vstack(pooled)) * np.maximum(lengths, 1.0)[:, None],
            lengths_to_offsets(window_counts),
        )
        predicted = pa.array(self.languages).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted, scores.max(axis=1) / scores.sum(axis=1)], ["language", "score"]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss for each filter bank, the weights and the bias."""
        feature_maps = self._convolve(windows)
        window_idx = np.arange(len(labels))
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        logit_grads = self._softmax(pooled)
        logit_grads[window_idx, labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(
            logit_grads @ self.weights.T * (pooled > 0), len(self.banks)
        )
        bank_grads = [np.zeros_like(bank) for bank in self.banks]
        for bank_grad, feature_map, pooled_grad in zip(
            bank_grads, feature_maps, pooled_grads, strict=True
        ):
            max_idx = feature_map.argmax(axis=0)
            for offset, table in enumerate(bank_grad):
                np.add.at(
                    table,
                    (
                        windows[max_idx + offset, window_idx[:, None]],
                        np.arange(table.shape[1]),
                    ),
                    pooled_grad,
                )
        return [
            *bank_grads,
            np.maximum(pooled, 0).T @ logit_grads,
            logit_grads.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per filter bank, indexed by (position, window, filter)."""
        feature_maps = []
        for bank in self.banks:
            num_positions = WINDOW_BYTES - len(bank) + 1
            feature_map = bank[0].take(windows[:num_positions], axis=0)
            for offset in range(1, len(bank)):
                feature_map += bank[offset].take(
                    windows[offset : offset + num_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _train(
    texts: Texts, label_names: list[str], filters: int, steps: int, seed: int
) -> LanguageModel:
    """Train on random windows using Adam with learning rate decay. Some windows are truncated to mimic short texts."""
    rng, (languages, labels) = np.random.default_rng(seed), np.unique(
        np.array(label_names, object), return_inverse=True
    )
    model = LanguageModel(
        languages=tuple(languages),
        banks=tuple(
            rng.normal(0, 0.1, (width, 256, filters)).astype(np.float32)
            for width in FILTER_WIDTHS
        ),
        weights=rng.normal(
            0, 0.1, (len(FILTER_WIDTHS) * filters, len(languages))
        ).astype(np.float32),
        bias=np.zeros(len(languages), np.float32),
    )
    parameters = [*model.banks, model.weights, model.bias]
    data = np.pad(texts.data, (0, WINDOW_BYTES))
    moments = [np.zeros((2, *param.shape), np.float32) for param in parameters]
    sizes = np.diff(texts.offsets)
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        text_idx = rng.integers(len(texts), size=_WINDOWS_PER_BATCH)
        lengths = np.minimum(
            rng.integers(4, 3 * WINDOW_BYTES, len(text_idx)),
            np.minimum(sizes[text_idx], WINDOW_BYTES),
        )
        windows = _extract_windows(
            data,
            texts.offsets[text_idx] + rng.integers(sizes[text_idx] - lengths + 1),
            lengths,
        )
        learning_rate = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        gradients = model.gradients(windows, labels[text_idx])
        for param, (first_moment, second_moment), gradient in zip(
            parameters, moments, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
    return model


def _has_letter(text: Column | str) -> Column:
    return coalesce(regexp_like(text, lit(r"\p{L}")), lit(False))


def fit_language_model(
    labelled: DataFrame,
    max_documents: int = 20_000,
    filters: int = 16,
    steps: int = 800,
    seed: int = 0,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a network with ``filters`` filters per width on the labelled rows whose text contains a letter.

    Training uses one random excerpt of ``EXCERPT_CHARS`` characters from each of at most ``max_documents`` distinct
    texts. Sampling is hash-based, so it does not depend on partitioning. Each language is sampled in proportion to the
    square root of its row count, so that rare languages are learned too. If no rows qualify, the model has no
    languages.
    """
    examples = labelled.select(
        col(text_column).alias("text"),
        col(label_column).cast("string").alias("language"),
    )
    examples = examples.filter("language IS NOT NULL")
    counts = dict(examples.groupBy("language").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} has over {MAX_LANGUAGES} different values, which cannot all be languages"
        )
    scale = max_documents / math.fsum(map(math.sqrt, counts.values() or [1]))
    fractions = create_map(
        *[
            lit(value)
            for lang, count in counts.items()
            for value in (lang, scale / math.sqrt(count))
        ]
    )
    text_hash = pmod(xxhash64(lit(seed), "text"), lit(1 << 52))
    start = 1 + text_hash % greatest(length("text") - EXCERPT_CHARS + 1, lit(1))
    sample_key = (
        text_hash
        / (1 << 52)
        / try_element_at(fractions.cast("map<string, double>"), col("language"))
    )
    excerpts = examples.filter((sample_key < 1) & _has_letter("text")).select(
        sample_key.alias("turn"),
        "language",
        substr("text", start, lit(EXCERPT_CHARS)).alias("excerpt"),
    )
    sample = (
        excerpts.distinct().orderBy("turn", "language").limit(max_documents).toArrow()
    )
    return _train(
        Texts.of(sample["excerpt"].combine_chunks()),
        sample["language"].to_pylist(),
        filters,
        steps,
        seed,
    )


def _prediction(text_column: str, model: LanguageModel) -> Column:
    undetermined = struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    if not model.languages:
        return undetermined
    predicted = map_texts(text_column, model.predict, "language string, score double")
    return when(_has_letter(text_column), predicted).otherwise(undetermined)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or overwrite ``lang_pred`` and its probability ``score``, predicted only from each row's full text.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the model has no
    languages. Ties are broken by language name. No rows are dropped, and empty input produces empty output.
    """
    temp_column = unique_column_name(documents, "prediction")
    predicted = documents.withColumn(temp_column, _prediction(text_column, model))
    return predicted.withColumns(
        {"lang_pred": col(temp_column)["language"], "score": col(temp_column)["score"]}
    ).drop(temp_column)


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    text_column: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows whose text contains a letter and has a language score of at least ``min_score``.

    A model with no languages cannot score texts, so in that case every text that contains a letter is kept.
    """
    if not model.languages:
        return documents.filter(_has_letter(text_column))
    return documents.filter(
        _has_letter(text_column)
        & (_prediction(text_column, model)["score"] >= min_score)
    )
