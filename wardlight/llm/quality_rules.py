"""Quality filters that apply fixed thresholds to exact text statistics and a calibrated logistic regression."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlight.llm.batches import map_texts
from wardlight.llm.corpus import SampleLimits, sample_labelled_texts
from wardlight.llm.features import HashedNgrams, SparseVector, sigmoid

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_TYPE = pa.struct(
    [*((name, pa.int64()) for name in _COUNT_COLUMNS), ("probability", pa.float64())]
)
# Scaled down because every example updates the intercept in full, while weight updates scale with small feature values.
_INTERCEPT_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeated_percent: int = 20
    min_probability: float = 0.5


@dataclass(frozen=True)
class LogisticModel:
    """Weights per n-gram bucket and an intercept, with the calibration already applied to both."""

    features: HashedNgrams
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return sigmoid(self.features.average(texts, self.weights) + self.intercept)


def train_logistic_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample: SampleLimits = SampleLimits(),
    features: HashedNgrams = HashedNgrams(),
    updates: int = 20_000,
    learning_rate: float = 100.0,
    seed: int = 0,
) -> LogisticModel:
    """Train on a sample of ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1), limited by ``sample``.

    The weights are fitted with stochastic gradient descent on 75% of the sample and calibrated on the remaining
    25%. Duplicate rows count once. If there are no labelled documents, every probability is 0.5.
    """
    texts, targets = sample_labelled_texts(docs, labels, sample)
    vectors = list(features.vectors(texts))
    is_positive = targets > 0
    train_size = len(vectors) - len(vectors) // 4
    weights = np.zeros(features.buckets, np.float32)
    intercept = 0.0

    train_indices = (
        np.random.default_rng(seed).integers(train_size, size=updates)
        if train_size
        else []
    )
    for lr, idx in zip(np.linspace(learning_rate, 0, updates), train_indices):
        buckets, feature_values = vectors[idx]
        active_weights = weights.take(buckets)
        step = float(
            lr
            * (sigmoid(active_weights @ feature_values + intercept) - is_positive[idx])
        )
        weights[buckets] = active_weights - step * feature_values
        intercept -= _INTERCEPT_LEARNING_RATE * step

    slope, offset = _calibrate(
        vectors[train_size:], is_positive[train_size:], weights, intercept
    )
    return LogisticModel(features, slope * weights, slope * intercept + offset)


def _calibrate(
    vectors: Sequence[SparseVector],
    is_positive: np.ndarray,
    weights: np.ndarray,
    intercept: float,
) -> list[float]:
    """Fit the Platt scaling slope and offset that map margins to the label frequencies of held-out examples.

    A weak prior keeps them near 1 and 0 when there are few examples. Each step maximises a quadratic bound on the
    likelihood (Böhning and Lindsay, 1988), so it cannot overshoot.
    """
    design = np.array(
        [(weights[buckets] @ values + intercept, 1) for buckets, values in vectors],
        float,
    ).reshape(-1, 2)
    smoothed_targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    params = prior = np.array([1.0, 0.0])
    inv_hessian_bound = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    for _ in range(2000):
        params = params - inv_hessian_bound @ (
            design.T @ (sigmoid(design @ params) - smoothed_targets) + params - prior
        )
    return params.tolist()


def apply_rules(
    docs: DataFrame, model: LogisticModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute quality metrics and flags for each row of ``docs`` (doc_id, text), in a single pass without a shuffle.

    Null texts are treated as empty.

    - ``n_words`` and ``word_chars``: number of words, split on ASCII whitespace, and their total code points.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a five-word window that occurs more than once.
    - ``base_failed``: the document has too few words, or too many repeated words.
    - ``kept``: ``base_failed`` is false and the model's ``probability`` meets the threshold.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        counts = map(_compute_counts, texts.cast(pa.large_binary()).to_pylist())
        return pa.array(
            [(*row, prob) for row, prob in zip(counts, model.probabilities(texts))],
            _METRICS_TYPE,
        )

    n_words = col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeated_percent * n_words
    )
    passed = ~base_failed & (col("probability") >= thresholds.min_probability)
    return (
        docs.select(
            "doc_id",
            map_texts(compute_metrics, "text", _METRICS_TYPE).alias("measures"),
        )
        .select("doc_id", "measures.*")
        .select(
            "doc_id",
            *_COUNT_COLUMNS,
            base_failed.alias("base_failed"),
            passed.alias("kept"),
            "probability",
        )
    )


def _compute_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())
