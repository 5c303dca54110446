"""Tests for the quality classifier and the quality rules."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    random_words,
    read_sample_rows,
    table,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples
from wardlight.llm.corpus import (
    SampleLimits,
    sample_labelled_texts,
    select_training_labels,
)
from wardlight.llm.features import HashedNgrams
from wardlight.llm.quality_classifier import train_classifier
from wardlight.llm.quality_rules import apply_rules, train_logistic_model
from wardlight.llm.queries import run_quality_rules, run_quality_scores


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def held_out_labels(data_dir):
    label_rows = read_sample_rows(data_dir, "labels", "doc_id", "quality")
    return {doc_id: quality for doc_id, quality in label_rows if is_held_out(doc_id)}


def reference_metrics(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_features_are_independent_of_other_texts_in_batch():
    features = HashedNgrams()
    texts = ["go go", "go on", *(text or "" for text in EDGE_CASE_TEXTS), ""]
    weights = np.random.default_rng(0).standard_normal(features.buckets)
    unbatched_vectors = [next(features.vectors(pa.array([text]))) for text in texts]
    expected = [
        weights[buckets] @ frequencies for buckets, frequencies in unbatched_vectors
    ]
    assert features.average(pa.array(texts), weights) == pytest.approx(
        expected, abs=1e-6
    )


def test_classifier_is_accurate_on_held_out_documents(spark, sample_dir):
    rows = {row.doc_id: row for row in run_quality_scores(spark, sample_dir).collect()}
    assert len(rows) == len(read_sample_rows(sample_dir, "documents", "doc_id"))
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in rows.values()
    )
    for label in (0, 1):
        predictions = [
            rows[doc_id].predicted
            for doc_id, quality in held_out_labels(sample_dir).items()
            if quality == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_classifier_scores_full_text_and_handles_edge_cases(spark):
    good_texts, bad_texts = (
        [f"{marker} ".join(random_words(seed, 60)) for seed in range(30)]
        for marker in ("", "$$$")
    )
    docs = documents(
        spark,
        [
            *enumerate(good_texts + bad_texts + EDGE_CASE_TEXTS),
            (0, good_texts[0]),
            (None, "no id"),
        ],
    )
    labels_df = labels(
        spark,
        [
            *((n, int(n < 30)) for n in range(60)),
            (0, 1),
            (1, None),
            (None, 0),
            (60, 1),
            (999, 0),
        ],
    )
    model = train_classifier(docs, labels_df)
    scores = [score for (score,) in docs.select(model.score()).collect()]
    assert len(scores) == docs.count() and all(0 <= score <= 1 for score in scores)

    good_prefix = " ".join(random_words(100, 20_000))
    test_docs = documents(
        spark,
        [
            (1, good_prefix),
            (2, good_prefix + "$$$ ".join(random_words(101, 200_000))),
            (3, None),
            (4, ""),
        ],
    )
    score_by_id = dict(test_docs.select("doc_id", model.score()).collect())
    assert (
        score_by_id[1] > 0.9
        and score_by_id[2] < 0.3
        and score_by_id[3] == score_by_id[4]
    )


def test_both_models_return_neutral_score_without_training_data(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, [(1, "a b c d e f g h i j")])
    classifier, logistic = (
        train(empty_docs, labels(spark, []))
        for train in (train_classifier, train_logistic_model)
    )
    assert docs.select(classifier.score()).first()[0] == 0.5
    assert collect_tuples(apply_rules(docs, logistic), "kept", "probability") == [
        (True, 0.5)
    ]
    assert (
        empty_docs.select(classifier.score()).collect()
        == apply_rules(empty_docs, logistic).collect()
        == []
    )


def test_held_out_labels_are_excluded_from_training(spark):
    all_labels = table(
        spark, [(n, 1) for n in range(-20, 50)], doc_id=pa.int64(), quality=pa.int32()
    )
    training_ids = {
        row.doc_id for row in select_training_labels(all_labels, "quality").collect()
    }
    assert training_ids == {n for n in range(-20, 50) if not is_held_out(n)}


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = documents(spark, [(n, f"{n:010}") for n in range(99)])
    labels_df = labels(spark, [(n, 1) for n in range(99)])
    row_limited, _ = sample_labelled_texts(docs, labels_df, SampleLimits(rows=40))
    byte_limited, _ = sample_labelled_texts(
        docs.repartition(7), labels_df, SampleLimits(rows=40, text_bytes=250)
    )
    assert (len(row_limited), byte_limited.to_pylist()) == (
        40,
        row_limited.to_pylist()[:25],
    )


def test_metrics_match_reference_on_edge_cases(spark):
    repeated_ngram = "a b c d e " * 2
    boundary_texts = [
        repeated_ngram + " ".join(map(str, range(padding))) for padding in (39, 40)
    ] + ["1 2 3 4 5 6 7 8 9", "la " * 6]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *boundary_texts,
                " ".join(random_words(1, 100_000, vocabulary=30)),
            ]
        ),
        (3, "one"),
        (None, "a b"),
    ]
    docs = documents(spark, rows)
    result = apply_rules(
        docs,
        train_logistic_model(
            docs, labels(spark, [(0, 1), (3, 1), (3, None), (None, 0)])
        ),
    )
    assert_same_rows(
        result.drop("kept", "probability").collect(),
        [(n, *reference_metrics(text)) for n, text in rows],
    )


def test_rules_keep_good_documents_with_calibrated_probabilities(spark, sample_dir):
    rows = {row.doc_id: row for row in run_quality_rules(spark, sample_dir).collect()}
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        assert rows[doc_id][1:7] == reference_metrics(text)
    ground_truth = held_out_labels(sample_dir)
    assert (
        np.mean(
            [
                rows[n].kept == (bool(quality) and not rows[n].base_failed)
                for n, quality in ground_truth.items()
            ]
        )
        >= 0.97
    )
    assert (
        np.mean(
            [
                (rows[n].probability - quality) ** 2
                for n, quality in ground_truth.items()
            ]
        )
        < 0.02
    )
