"""Text quality classification with NBSVM, an SVM on naive Bayes features (Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features, scaled by their log-count ratio between good and bad texts.
A linear model with hinge loss is trained on these features by dual coordinate descent (Hsieh et al., 2008). Platt
scaling, fitted on cross-validated margins, converts margins to probabilities.

The features are token unigrams, token bigrams and token shape trigrams. A token is a run of alphanumeric characters or
of punctuation. Shape features let all-caps text, repeated words and symbol noise be detected even for unseen words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, size, xxhash64

from funnelwright.llm.support.batches import (
    BATCH_BYTES,
    Texts,
    count_values_per_text,
    map_texts,
    splitmix64_hash,
    sum_runs,
)
from funnelwright.storage.scratch import ScratchDir

FEATURE_BITS = 22
_FOLDS = 3
_TOLERANCE = 0.05
_PSEUDO_COUNT = 4
# Roughly the norm of a text's feature vector. With a smaller value, common words would act as a proxy for the bias,
# penalizing short texts that lack them.
BIAS_FEATURE = 20

_SPACE, _PUNCTUATION, _LOWER, _UPPER, _DIGIT = range(5)
_BYTE_KINDS = np.full(256, _PUNCTUATION, np.uint8)
_BYTE_KINDS[: ord(" ") + 1] = _SPACE
_BYTE_KINDS[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_KINDS[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_KINDS[ord("a") : ord("z") + 1] = _BYTE_KINDS[0x80:] = _LOWER
_BASE = 0x9E3779B97F4A7C15


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, block_bytes: int
) -> np.ndarray:
    """Compute polynomial hashes of sorted byte spans, using a prefix sum over each block of the data."""
    hashes = np.zeros(len(starts), np.uint64)
    for block_start in range(starts[0], ends[-1], block_bytes):
        block = data[block_start : min(block_start + block_bytes, ends[-1])]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.full(len(block), _BASE, np.uint64)) * block,
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(
            np.full(len(block), pow(_BASE, -1, 1 << 64), np.uint64)
        )
        block_spans = slice(
            np.searchsorted(ends, block_start, "right"),
            np.searchsorted(starts, block_start + len(block)),
        )
        low = np.maximum(starts[block_spans] - block_start, 0)
        high = np.minimum(ends[block_spans] - block_start, len(block))
        terms = (prefix_sums[high] - prefix_sums[low]) * inverse_powers[low]
        # The first span may have started in an earlier block.
        terms[:1] *= np.uint64(
            pow(_BASE, max(block_start - int(starts[block_spans.start]), 0), 1 << 64)
        )
        hashes[block_spans] += terms
    return splitmix64_hash(hashes)


def _token_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the tokens in a batch."""
    kinds = np.minimum(_BYTE_KINDS, _LOWER)[texts.data]
    is_boundary = np.diff(kinds, prepend=np.uint8(_SPACE), append=np.uint8(_SPACE)) != 0
    is_boundary[texts.offsets] = True
    is_in_token = kinds != _SPACE
    return (
        np.flatnonzero(is_boundary[:-1] & is_in_token),
        np.flatnonzero(is_boundary[1:] & is_in_token) + 1,
    )


def _iter_ngram_features(
    texts: Texts,
    starts: np.ndarray,
    ends: np.ndarray,
    context_size: int,
    block_bytes: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield feature ids and text indices per n-gram type. No n-gram starts in the first ``context_size`` tokens."""
    text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    tokens = _hash_spans(texts.data, starts, ends, block_bytes)
    is_repeat = np.zeros(len(tokens), bool)
    is_repeat[1:] = (tokens[1:] == tokens[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    first_kinds = _BYTE_KINDS[texts.data[starts]]
    last_kinds = _BYTE_KINDS[texts.data[ends - 1]]
    shapes = (
        np.where(first_kinds == _PUNCTUATION, tokens, 16 * first_kinds + 2 * last_kinds)
        + is_repeat
    )
    tokens = tokens[context_size:]
    shapes = shapes[context_size:]
    text_indices = text_indices[context_size:]
    for values, n in ((tokens, 1), (tokens, 2), (shapes, 3)):
        count = max(len(values) - n + 1, 0)
        ngrams = np.full(count, n, np.uint64)
        for offset in range(n):
            ngrams = (ngrams + values[offset : offset + count]) * np.uint64(_BASE)
        within_text = text_indices[:count] == text_indices[n - 1 :]
        yield (ngrams[within_text] >> np.uint64(64 - FEATURE_BITS)).view(
            np.int64
        ), text_indices[:count][within_text]


def ngram_features(
    texts: Texts, block_bytes: int = BATCH_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature ids of each text as a flat array, along with per-text offsets.

    Long texts are processed in overlapping blocks. The block size limits memory usage and does not affect the result.
    """
    (starts, ends), block_tokens = _token_spans(texts), max(block_bytes // 4, 1)
    features = np.empty(0, np.int64)
    offsets = np.zeros(len(texts) + 1, np.int64)
    for block_start in range(0, len(starts), block_tokens):
        # Include one token before the block to detect a repeated first token, and two after it to complete trigrams.
        block = slice(max(block_start - 1, 0), block_start + block_tokens + 2)
        accumulated = features, np.repeat(np.arange(len(texts)), np.diff(offsets))
        block_features = _iter_ngram_features(
            texts, starts[block], ends[block], block_start - block.start, block_bytes
        )
        features, _, offsets = count_values_per_text(
            *map(np.concatenate, zip(accumulated, *block_features, strict=True)),
            len(texts),
        )
    return features, offsets


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier: the log-odds that a text is good are ``bias`` plus the ``weights`` of its ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: Texts) -> pa.Array:
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[self.features] = self.weights
        features, offsets = ngram_features(texts)
        return pa.array(
            _sigmoid(
                self.bias + sum_runs(weights[features].astype(np.float64), offsets)
            )
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def log_count_ratios(
    texts: list[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in good texts to that in bad texts.

    The pseudo-count is split in proportion to class size, so rare features are not biased towards the minority class.
    """
    positive_prior = ((labels > 0).sum() + 1) / (len(labels) + 2)
    pos_counts, neg_counts = (
        np.full(num_features, _PSEUDO_COUNT * prior)
        for prior in (positive_prior, 1 - positive_prior)
    )
    for features, label in zip(texts, labels, strict=True):
        (pos_counts if label > 0 else neg_counts)[features] += 1
    return np.log(pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum()))


def fit_linear_svm(
    texts: list[np.ndarray],
    labels: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    max_epochs: int = 30,
) -> tuple[np.ndarray, float]:
    """Fit an SVM by dual coordinate descent on binary features scaled by ``ratios``, plus a constant ``BIAS_FEATURE``.

    Labels are +1 or -1. Returns the weights and the bias. The weights include the scaling, so a margin is a plain sum.
    """
    squared_ratios = ratios**2
    weights = np.zeros(len(ratios))
    bias = 0.0
    hessian_diag = [
        BIAS_FEATURE**2 + squared_ratios[features].sum() for features in texts
    ]
    duals = [0.0] * len(texts)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_update = 0.0
        for row in rng.permutation(len(texts)).tolist():
            features, label = texts[row], labels[row]
            gradient = label * (weights[features].sum() + bias) - 1
            if (
                step := min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
                - duals[row]
            ):
                duals[row] += step
                weights[features] += step * label * squared_ratios[features]
                bias += step * label * BIAS_FEATURE**2
                max_update = max(max_update, abs(step) * hessian_diag[row])
        if max_update < _TOLERANCE:
            break
    return weights, bias


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to log-odds, using Newton's method.

    A prior that assigns 98% probability to a text on the margin regularizes the fit when there are few labelled texts.
    """
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([4.0, 0.0])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = _sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (probabilities - (labels > 0)) + coefficients - prior
        coefficients -= np.linalg.solve(
            inputs.T * (probabilities * (1 - probabilities)) @ inputs + np.eye(2),
            gradient,
        )
    return coefficients if coefficients[0] > 0 else prior


def _fit(texts: list[np.ndarray], labels: np.ndarray, cost: float) -> QualityModel:
    num_positive = int((labels > 0).sum())
    if num_positive in (0, len(labels)):
        return QualityModel(
            np.empty(0, int),
            np.empty(0),
            math.log((num_positive + 1) / (len(labels) - num_positive + 1)),
        )

    def fit_subset(rows: np.ndarray) -> tuple[np.ndarray, float]:
        subset = [texts[row] for row in rows]
        return fit_linear_svm(
            subset,
            labels[rows],
            log_count_ratios(subset, labels[rows], 1 << FEATURE_BITS),
            cost,
        )

    rows = np.argsort(labels, kind="stable")
    margins = np.zeros(len(labels))
    for fold in range(_FOLDS):
        validation_rows = rows[fold::_FOLDS]
        weights, bias = fit_subset(np.setdiff1d(rows, validation_rows))
        margins[validation_rows] = [
            weights[texts[row]].sum() + bias for row in validation_rows
        ]
    (weights, bias), (slope, intercept) = fit_subset(rows), _calibrate(margins, labels)
    active_features = np.flatnonzero(weights)
    return QualityModel(
        active_features,
        (slope * weights[active_features]).astype(np.float32),
        slope * bias + intercept,
    )


def _feature_lists(texts: Texts) -> pa.Array:
    features, offsets = ngram_features(texts)
    return pa.ListArray.from_arrays(offsets, features.astype(np.int32))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_ngrams: int = 10_000_000,
    cost: float = 0.01,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a model to the documents that ``labels`` marks as good (1) or bad (0). Other labels are ignored.

    Labelled documents are sampled in id hash order, up to ``max_documents`` documents or ``max_ngrams`` total features.
    Only the sampled ids are broadcast, so no text is shuffled. Duplicate ids count as one example with the lowest
    label. With fewer than two classes, the model scores every text with the smoothed fraction of good labels.
    """
    labels_df = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    labels_df = labels_df.filter("id IS NOT NULL AND label IN (0, 1)").withColumn(
        "turn", xxhash64("id")
    )
    texts_df = documents.select(
        col(id_column).alias("id"), col(text_column).alias("text")
    )
    with ScratchDir(documents.sparkSession, "quality") as scratch:
        labels_df = (
            labels_df.groupBy("id", "turn")
            .agg(F.min("label").alias("label"))
            .join(texts_df, "id", "left_semi")
        )
        labels_df = scratch.materialize(labels_df, "labelled")
        # Hashes are uniformly distributed, so this prefilter limits the sort to about twice the rows needed.
        fraction = (2 * max_documents + 100) / max(labels_df.count(), 1)
        candidates_df = labels_df.filter(col("turn") / 2.0**64 + 0.5 <= fraction)
        sampled_df = scratch.materialize(
            candidates_df.orderBy("turn").limit(max_documents), "chosen"
        )
        examples_df = texts_df.join(broadcast(sampled_df), "id").select(
            "turn",
            "label",
            map_texts("text", _feature_lists, "array<int>").alias("features"),
        )
        examples_df = examples_df.groupBy("turn", "label").agg(
            F.max("features").alias("features")
        )
        examples_df = scratch.materialize(
            examples_df.withColumn("size", size("features")), "examples"
        )
        sizes = examples_df.select("turn", "size").toArrow().sort_by("turn")
        selected_hashes = sizes["turn"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) <= max_ngrams
        ]
        sample = examples_df.filter(
            col("turn") <= int(selected_hashes[-1])
            if len(selected_hashes)
            else lit(False)
        ).toArrow()
    order = np.argsort(sample["turn"].to_numpy())
    feature_arrays = [row.values.to_numpy() for row in sample["features"]]
    return _fit(
        [feature_arrays[row] for row in order],
        2.0 * sample["label"].to_numpy()[order] - 1,
        cost,
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the predicted probability that a document is good, based only on its full text.

    Null, empty and blank texts have no features, so their score depends only on the model's bias. All rows are
    preserved, identical texts get identical scores, and empty input returns an empty DataFrame.
    """
    return documents.withColumn("score", map_texts(text_column, model.score, "double"))
