"""A fastText-style quality classifier based on supervised subword embeddings (Joulin et al., EACL 2017).

Each hashed word and character n-gram has a learned embedding. A document is represented by the mean of its n-gram
embeddings, and a softmax layer classifies it as low or high quality.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from wardlight.llm.batches import map_texts
from wardlight.llm.corpus import SampleLimits, sample_labelled_texts
from wardlight.llm.features import HashedNgrams, sigmoid

ACCEPT_THRESHOLD = 0.3

_MAX_EPOCHS = 30
# Scaled down because every example updates the bias, while only a few update any given embedding.
_BIAS_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class SubwordClassifier:
    """An embedding per n-gram bucket, plus the weights and bias of the softmax layer over labels 0 and 1."""

    features: HashedNgrams
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for the full text. Null or empty texts are scored by the bias alone.

        Mean pooling and the output layer are both linear, so tasks receive one scalar per bucket instead of a vector.
        """
        features = self.features
        bias = float(self.bias[1] - self.bias[0])
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        return map_texts(
            lambda texts: pa.array(sigmoid(features.average(texts, margins) + bias)),
            text,
            pa.float64(),
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample: SampleLimits = SampleLimits(),
    features: HashedNgrams = HashedNgrams(),
    dimensions: int = 8,
    updates: int = 12_000,
    learning_rate: float = 2.0,
    seed: int = 0,
) -> SubwordClassifier:
    """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1) with stochastic gradient descent.

    Training uses a random sample limited by ``sample``, one document per update, and a learning rate that decays
    linearly to zero. Duplicate rows count once. If there are no labelled documents, every text scores 0.5.
    """
    texts, targets = sample_labelled_texts(docs, labels, sample)
    vectors = list(features.vectors(texts))
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((features.buckets, dimensions), np.float32)
    output_weights = rng.standard_normal((dimensions, 2), np.float32)
    bias = np.zeros(2, np.float32)

    train_indices = np.concatenate(
        [rng.permutation(len(vectors)) for _ in range(_MAX_EPOCHS)]
    )[:updates]
    for lr, idx in zip(
        np.linspace(learning_rate, 0, len(train_indices), dtype=np.float32),
        train_indices,
    ):
        buckets, feature_values = vectors[idx]
        ngram_embeddings = embeddings.take(buckets, axis=0)
        doc_embedding = feature_values @ ngram_embeddings
        logits = doc_embedding @ output_weights + bias
        gradient = np.exp(logits - np.logaddexp(*logits))
        gradient[int(targets[idx] > 0)] -= 1
        gradient *= lr
        embeddings[buckets] = ngram_embeddings - np.outer(
            feature_values, output_weights @ gradient
        )
        output_weights -= np.outer(doc_embedding, gradient)
        bias -= _BIAS_LEARNING_RATE * gradient
    return SubwordClassifier(features, embeddings, output_weights, bias)
