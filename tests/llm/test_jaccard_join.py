"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    edited,
    random_words,
    read_sample_rows,
    split_words,
)
from tests.support import assert_same_rows
from wardlight.llm.batches import lengths_to_offsets
from wardlight.llm.jaccard_join import jaccard_components
from wardlight.llm.queries import run_near_duplicates
from wardlight.llm.size_aware import (
    candidates,
    find_optimal_size_boundary,
    merge_similar_sets,
)


def reference_components(sets, percent):
    labels = {key: key for key in sets}
    for (a, set_a), (b, set_b) in combinations(sets.items(), 2):
        if set_a and 100 * min(len(set_a), len(set_b)) >= percent * max(
            len(set_a), len(set_b)
        ):
            if labels[a] != labels[b] and 100 * len(set_a & set_b) >= percent * len(
                set_a | set_b
            ):
                low, high = sorted((labels[a], labels[b]))
                labels = {
                    key: low if label == high else label
                    for key, label in labels.items()
                }
    return labels


def brute_force_components(rows, shingle_size, percent):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(ascii_lower(text))
        shingles[doc_id] = {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    return [
        (doc_id, len(shingles[doc_id]), label)
        for doc_id, label in reference_components(shingles, percent).items()
    ]


def test_subset_enumeration_and_inverted_lists_find_same_candidates():
    rng = random.Random(1)
    prefixes = [np.array(sorted(rng.sample(range(40), i // 6)), int) for i in range(60)]
    expected = [
        [b for b in range(a) if len(set(prefixes[a]) & set(prefixes[b])) >= 2]
        for a in range(60)
    ]
    for boundary in (0, 25, 60, None):
        assert [
            sorted(candidate_ids) for candidate_ids in candidates(prefixes, boundary)
        ] == expected


def test_size_boundary_separates_small_and_large_sets():
    prefixes = [np.arange(length) for length in (2, 3, 4, 200, 300)]
    assert (
        find_optimal_size_boundary(prefixes, np.bincount(np.concatenate(prefixes))) == 3
    )


@pytest.mark.parametrize("percent", [51, 80, 90])
def test_merge_similar_sets_matches_brute_force(percent):
    rng = random.Random(percent)
    base_sets = [rng.sample(range(2 * size), size) for size in (2, 5, 10, 40, 300)]
    sets = list(
        {frozenset(x for x in base if rng.random() > 0.08) for base in base_sets * 40}
        - {frozenset()}
    )
    values = np.array([x for members in sets for x in members])
    offsets = lengths_to_offsets(list(map(len, sets)))
    merged = merge_similar_sets(values, offsets, np.arange(len(sets)), percent)
    assert dict(enumerate(merged)) == reference_components(
        dict(enumerate(sets)), percent
    )


def test_split_canopies_and_edge_cases_match_brute_force(shuffling_spark):
    edit_chain = [random_words(1, 120)]
    shared_prefix = random_words(2, 100)
    number_words = list(map(str, range(12)))
    for step in range(25):
        edit_chain.append(edited(edit_chain[-1], step, 2))
    texts = [
        *edit_chain,
        *(edited(random_words(3, 90), seed, seed % 7) for seed in range(200)),
        *(shared_prefix + random_words(seed, seed % 20) for seed in range(100, 160)),
        *[random_words(4, 30)] * 150,
        *(number_words[:length] for length in (12, 11, 10)),
        *(edited(random_words(5, 30_000), seed, 300) for seed in range(2)),
    ]
    rows = list(
        zip(
            random.Random(0).sample(range(-500, 2000), 999),
            [*map(" ".join, texts), *EDGE_CASE_TEXTS * 2],
        )
    )
    docs = documents(
        shuffling_spark,
        [*rows, rows[0], (rows[1][0], "zzz sorts later"), (None, "one")],
    )
    result = jaccard_components(docs, shingle_words=3, percent=90, block_shingles=500)
    assert_same_rows(
        result.collect(), [*brute_force_components(rows, 3, 90), (None, 1, None)]
    )


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = brute_force_components(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 3, 90
    )
    assert_same_rows(run_near_duplicates(spark, sample_dir).collect(), expected)
