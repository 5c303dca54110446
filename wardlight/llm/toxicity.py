"""Toxicity severity grading with cumulative-link ordinal regression (McCullagh, 1980).

A text's features are its distinct terms: its words and their four-letter stems, which inflected forms share. Each
term has one weight shared across all grades, and ordered thresholds map the summed weights (the score) to grades:
P(grade > k) = sigmoid(score - threshold[k]).
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    log,
    xxhash64,
    zeroifnull,
)

from wardlight.llm.batches import Words, map_texts
from wardlight.llm.corpus import TERM_PATTERN, deduplicate_labels
from wardlight.llm.features import sigmoid
from wardlight.llm.runtime import steps
from wardlight.operators.dedup import keep_first
from wardlight.operators.skew import bloom_prefilter

# Minimum log-likelihood ratio for a term to be selected as a feature.
_MIN_LOG_LIKELIHOOD_RATIO = 4.0
_STEM_LENGTH = 4


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: the selected ``terms``, their ``weights``, and the ascending ``thresholds`` between grades."""

    terms: list[str]
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade > k), with one row per text and one column per threshold."""
        text_indices, term_indices = _find_term_occurrences(
            _extract_terms(texts), self.terms
        )
        return sigmoid(
            np.bincount(text_indices, self.weights[term_indices], len(texts))[:, None]
            - self.thresholds
        )


@dataclass(frozen=True)
class _TrainingExamples:
    """A sparse binary feature matrix in coordinate format (``example``, ``term``), and each example's grade."""

    terms: list[str]
    example: np.ndarray
    term: np.ndarray
    grades: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.example, weights[self.term], len(self.grades))


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    split_toxic_into: int = 1,
    max_terms: int = 4096,
    max_examples: int = 50_000,
    l1_penalty: float = 0.15,
) -> SeverityModel:
    """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, label), where 0 is non-toxic and higher is more severe.

    Spark counts terms over all labelled documents after exact deduplication, and selects the ``max_terms`` most
    significantly overrepresented in toxic ones. The regression is fitted on a random sample of at most
    ``max_examples`` documents. ``l1_penalty`` drives the weights of redundant terms to zero.

    For binary labels, ``split_toxic_into`` derives finer grades: an initial fit learns the term weights, and the
    toxic documents are then ranked by score and bucketed into that many equal-sized grades.
    If there are no toxic examples, the model predicts every text as non-toxic.
    """
    examples = _collect_examples(
        docs, deduplicate_labels(labels), max_terms, max_examples
    )
    weights, thresholds = _fit(examples, l1_penalty)
    if split_toxic_into > 1 and (is_toxic := examples.grades > 0).any():
        scores = examples.sums(weights)
        quantiles = np.quantile(
            scores[is_toxic], np.arange(1, split_toxic_into) / split_toxic_into
        )
        weights, thresholds = _fit(
            replace(examples, grades=is_toxic * (1 + quantiles.searchsorted(scores))),
            l1_penalty,
        )
    nonzero_indices = np.flatnonzero(weights)
    return SeverityModel(
        [examples.terms[i] for i in nonzero_indices],
        weights[nonzero_indices],
        thresholds,
    )


def predict_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return one prediction per row of ``docs`` (doc_id, text), without a shuffle. A null or empty text has no terms.

    ``severity`` is the expected grade and ``grade`` is the median grade. ``toxic`` is true if the median is above 0,
    and ``toxic_probability`` is P(grade > 0).
    """
    prediction_type = pa.struct(
        [
            ("severity", pa.float64()),
            ("grade", pa.int32()),
            ("toxic_probability", pa.float64()),
        ]
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        exceedance = model.exceedance(texts)
        columns = [
            exceedance.sum(axis=1),
            (exceedance > 0.5).sum(axis=1, dtype=np.int32),
            exceedance[:, 0],
        ]
        return pa.StructArray.from_arrays(columns, fields=list(prediction_type))

    predictions = docs.select(
        "doc_id", map_texts(predict_batch, "text", prediction_type).alias("rating")
    )
    return predictions.select(
        "doc_id", (col("rating.grade") > 0).alias("toxic"), "rating.*"
    )


def _extract_terms(texts: pa.Array) -> pa.ListArray:
    words = Words(pc.utf8_lower(texts), TERM_PATTERN)
    full_words = words.strings()
    words_and_stems = pa.concat_arrays(
        [full_words, pc.utf8_slice_codeunits(full_words, 0, _STEM_LENGTH)]
    )
    interleaved_indices = np.arange(len(words_and_stems)).reshape(2, -1).T.ravel()
    return pa.ListArray.from_arrays(
        2 * words.offsets.astype(np.int32), words_and_stems.take(interleaved_indices)
    )


def _extract_distinct_terms(texts: pa.Array) -> pa.ListArray:
    term_lists = _extract_terms(texts)
    vocabulary = pc.unique(term_lists.flatten())
    text_indices, term_indices = _find_term_occurrences(term_lists, vocabulary)
    return pa.ListArray.from_arrays(
        text_indices.searchsorted(range(len(texts) + 1)).astype(np.int32),
        vocabulary.take(term_indices),
    )


def _find_term_occurrences(
    term_lists: pa.ListArray, vocabulary: list[str] | pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (list index, vocabulary index) pairs as two arrays, skipping out-of-vocabulary terms."""
    term_indices = pc.index_in(term_lists.flatten(), pa.array(vocabulary, pa.string()))
    list_indices = (
        pc.list_parent_indices(term_lists).filter(term_indices.is_valid()).to_numpy()
    )
    packed_pairs = np.sort(list_indices << 32 | term_indices.drop_null().to_numpy())
    return np.divmod(packed_pairs[np.diff(packed_pairs, prepend=-1) != 0], 1 << 32)


def _collect_examples(
    docs: DataFrame, labels: DataFrame, max_terms: int, max_examples: int
) -> _TrainingExamples:
    with steps(docs.sparkSession) as materialize:
        labels = materialize(labels.withColumn("doc_id", col("doc_id").cast("long")))
        texts = bloom_prefilter(
            docs.select(col("doc_id").cast("long"), "text"), labels, ["doc_id"]
        )
        texts = texts.withColumn("digest", xxhash64("text"))
        deduped_labels = keep_first(
            texts.drop("text").join(labels, "doc_id"),
            ["digest"],
            desc("label"),
            "doc_id",
        )
        # Labels grow with the corpus, so use a sort-merge join. Its shuffle is also used to drop duplicate rows.
        join_keys = ["doc_id", "digest"]
        deduped_docs = keep_first(
            texts.join(deduped_labels.hint("merge"), join_keys), join_keys, "label"
        )
        terms = map_texts(_extract_distinct_terms, "text", pa.list_(pa.string()))
        labelled_docs = materialize(
            deduped_docs.select("digest", "label", terms.alias("terms"))
        )

        vocabulary = _select_predictive_terms(labelled_docs, max_terms)
        sample = (
            labelled_docs.select("digest", "label")
            .orderBy("digest")
            .limit(max_examples)
        )
        vocabulary_df = docs.sparkSession.createDataFrame(
            pa.table({"term": pa.array(vocabulary, pa.string())})
        )
        matched_terms = (
            labelled_docs.select("digest", explode("terms").alias("term"))
            .join(broadcast(vocabulary_df), "term")
            .groupBy("digest")
            .agg(collect_list("term").alias("terms"))
        )
        sample_table = (
            sample.join(matched_terms, "digest", "left").toArrow().sort_by("digest")
        )
    grades = np.maximum(sample_table["label"].to_numpy(), 0)
    return _TrainingExamples(
        vocabulary,
        *_find_term_occurrences(sample_table["terms"].combine_chunks(), vocabulary),
        grades,
    )


def _select_predictive_terms(labelled_docs: DataFrame, max_terms: int) -> list[str]:
    """Return the top terms that at least double the odds of toxicity, by descending binomial log-likelihood ratio."""
    is_toxic = (col("label") > 0).cast("int")
    base_rate = labelled_docs.agg(avg(is_toxic)).first()[0]
    if base_rate in (None, 0, 1):
        return []
    share = col("share")
    kl_divergence = share * log(share / base_rate) + (1 - share) * zeroifnull(
        log((1 - share) / (1 - base_rate))
    )
    ranked_terms = (
        labelled_docs.select(explode("terms").alias("term"), "label")
        .groupBy("term")
        .agg(count("*").alias("documents"), avg(is_toxic).alias("share"))
        .withColumn("evidence", col("documents") * kl_divergence)
        .filter(
            (share >= 2 * base_rate / (1 + base_rate))
            & (col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
        )
        .orderBy(desc("evidence"), "term")
    )
    return [row.term for row in ranked_terms.take(max_terms)]


def _fit(
    examples: _TrainingExamples, l1_penalty: float, iterations: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the penalised likelihood with projected Adam, and return the weights and thresholds.

    The parameters are the weights, the first threshold and the gaps between consecutive thresholds. Weights are
    constrained to be non-negative so that benign words cannot offset toxic ones. Gaps are constrained to be
    positive so that the thresholds stay ordered.
    """
    num_terms = len(examples.terms)
    grades = examples.grades
    num_thresholds = grades.max(initial=1)
    lower_bounds = np.concatenate(
        [np.zeros(num_terms), [-np.inf], np.full(num_thresholds - 1, 1e-3)]
    )
    params = np.concatenate([np.zeros(num_terms), np.full(num_thresholds, 3.0)])
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step, learning_rate in enumerate(np.linspace(0.5, 0, iterations), start=1):
        scores = examples.sums(params)
        edges = np.concatenate([[-np.inf], np.cumsum(params[num_terms:]), [np.inf]])
        cdf_lower = sigmoid(edges[grades] - scores)
        cdf_upper = sigmoid(edges[grades + 1] - scores)
        # Factor the likelihood, cdf_upper - cdf_lower, as cdf_upper * (1 - cdf_lower) * (1 - exp(-gap)) to avoid underflow.
        gap_term = (1 / np.expm1(np.diff(edges)))[grades]
        upper_edge_grad = np.bincount(
            grades, cdf_upper - 1 - gap_term, num_thresholds + 1
        )[:-1]
        lower_edge_grad = np.bincount(grades, cdf_lower + gap_term, num_thresholds + 1)[
            1:
        ]
        weight_grad = (
            np.bincount(
                examples.term, (1 - cdf_upper - cdf_lower)[examples.example], num_terms
            )
            + l1_penalty
        )
        gradient = np.concatenate(
            [weight_grad, np.cumsum((upper_edge_grad + lower_edge_grad)[::-1])[::-1]]
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        params = np.maximum(
            params
            - learning_rate * moment1 / np.sqrt(moment2 * (1 - 0.9**step) + 1e-8),
            lower_bounds,
        )
    return params[:num_terms], np.cumsum(params[num_terms:])
