"""Toxicity severity grading with ordinal regression. The toxic words here are synthetic."""

import random
import zlib

import numpy as np

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    random_words,
    read_sample_rows,
)
from wardlight.llm.queries import run_toxicity
from wardlight.llm.toxicity import predict_severity, train_severity_model

TOXIC_WORDS_BY_GRADE = [[], ["Snerk!", "blorp"], ["grunk,", "FLEB"], ["zarg.", "quorg"]]


def make_graded_text(doc_id):
    toxic_words = TOXIC_WORDS_BY_GRADE[doc_id % 4]
    return " ".join(
        random_words(doc_id, 40)
        + random.Random(doc_id).sample(toxic_words, len(toxic_words) // 2)
    )


def test_grades_are_learned_with_shared_weights_and_ordered_thresholds(spark):
    docs_df = documents(
        spark,
        [
            *((n, make_graded_text(n)) for n in range(400)),
            (0, make_graded_text(0)),
            (400, None),
            (None, ""),
        ],
    )
    labels_df = labels(
        spark,
        [*((n, n % 4) for n in range(300)), (1, None), (None, 3), (400, 0), (4, 0)],
    )
    model = train_severity_model(docs_df, labels_df)
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()

    toxic_suffix_text = " ".join([*random_words(0, 100_000, vocabulary=3), "zarg"])
    holdout_docs = [
        *((n, make_graded_text(n)) for n in range(300, 400)),
        (403, toxic_suffix_text),
        *((0, t) for t in EDGE_CASE_TEXTS),
    ]
    predictions = predict_severity(documents(spark, holdout_docs), model).collect()
    assert len(predictions) == len(holdout_docs)
    for row in predictions:
        assert (row.grade, row.toxic) == (row.doc_id % 4, row.doc_id % 4 > 0)
        assert abs(row.severity - row.grade) < 0.25


def test_model_trained_without_labels_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    model = train_severity_model(empty_df, labels(spark, []), split_toxic_into=3)
    assert predict_severity(empty_df, model).collect() == []
    assert not predict_severity(documents(spark, [(None, "zarg")]), model).first().toxic


def test_toxic_sample_documents_are_detected_and_graded(spark, data_root):
    sample_dir = str(data_root / "sf0.1")
    predictions = {row.doc_id: row for row in run_toxicity(spark, sample_dir).collect()}
    label_rows = read_sample_rows(sample_dir, "labels", "doc_id", "toxic", "quality")
    holdout = [
        (predictions[n].toxic, toxic, quality)
        for n, toxic, quality in label_rows
        if zlib.crc32(str(n).encode()) % 5 == 0
    ]
    # Some low-quality documents are labelled toxic even though corruption removed all their offensive words.
    assert (
        np.mean(
            [predicted for predicted, toxic, quality in holdout if toxic and quality]
        )
        >= 0.95
    )
    assert np.mean([predicted for predicted, toxic, _ in holdout if toxic]) >= 0.85
    assert np.mean([predicted for predicted, toxic, _ in holdout if not toxic]) <= 0.01
    assert {row.grade for row in predictions.values()} == {0, 1, 2, 3}
