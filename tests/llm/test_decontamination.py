"""Tests for the positional index and benchmark n-gram search, checked against brute-force scans."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_words,
    read_sample_rows,
    table,
)
from tests.support import assert_same_rows, collect_tuples
from wardlight.llm.decontamination import find_contamination
from wardlight.llm.positional_index import PositionalIndex, Postings
from wardlight.llm.queries import run_decontamination


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(rows, items):
    items_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, terms(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            items_by_ngram[tuple(words[start : start + 10])].add(item_id)
    for doc_id, words in ((doc_id, terms(text)) for doc_id, text in rows):
        hit_positions, matched_items = set(), set()
        for size in set(map(len, items_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_items |= item_ids
        yield doc_id, len(words), len(hit_positions), bool(hit_positions), sorted(
            map(str, matched_items - {None})
        )


def benchmark(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.text("abc", max_size=30),
    st.text("abc", min_size=1, max_size=4),
    st.integers(0, 3),
)
def test_postings_intersection_matches_regex_search(text, phrase, slop):
    text += "abc"
    shortest_matches = (
        re.compile(".*?".join(phrase)).match(text, start) for start in range(len(text))
    )
    expected = [
        match.span()
        for match in shortest_matches
        if match and len(match[0]) <= len(phrase) + slop
    ]
    text_ids, phrase_ids = (
        np.array(["abc".index(letter) for letter in word]) for word in (text, phrase)
    )
    postings = Postings(
        np.sort(text_ids << 32 | np.arange(len(text))), np.bincount(text_ids)
    )
    assert list(zip(*postings.intersect(phrase_ids[None], slop)[1:])) == expected


def test_reopened_index_finds_exact_and_proximity_matches_within_documents(
    spark, tmp_path
):
    rows = list(
        enumerate(
            [
                "Red, green: BLUE",
                "a red and green blue",
                "red a b c green blue",
                "red",
                "green blue",
            ],
            1,
        )
    )
    PositionalIndex.build(
        documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id"),
        f"{tmp_path}/index",
    )
    phrases = table(
        spark,
        [("red green blue",), ("absent red",), ("a b",), (None,), ("",)],
        phrase=pa.string(),
    )
    matches = PositionalIndex.open(spark, f"{tmp_path}/index").search(
        phrases, slop=2, block_phrases=1
    )
    expected = [(1, 0, 3, True), (2, 1, 5, False), (3, 1, 3, True)]
    assert (
        sorted(collect_tuples(matches, "doc_id", "start", "end", "exact")) == expected
    )


def test_edge_cases_across_many_segments_match_brute_force(shuffling_spark, tmp_path):
    long_text = random_words(0, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(seed, 50, 20)) for seed in range(80)),
        " ".join(long_text),
        "la " * 40,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "Two, words")]
    items = [
        (n, " ".join(random_words(n, 50, 20)[n : 2 * n + 1]).upper())
        for n in range(1, 14)
    ]
    items += [
        (20, " ".join(long_text[-12:])),
        (21, "la " * 11),
        (22, None),
        (23, "?!"),
        (None, "one"),
        items[0],
    ]
    items += [(100, "two words"), (24, "two-words"), (25, "istanbul"), (26, "ΟΔΟΣ")]
    index = PositionalIndex.build(
        documents(shuffling_spark, rows), f"{tmp_path}/index", segment_bytes=1000
    )
    result = find_contamination(index, benchmark(shuffling_spark, items))
    assert_same_rows(
        result.drop("n_near").collect(), reference_contamination(rows, items)
    )
    assert (
        result.filter("n_near < n_hit").isEmpty()
        and not result.filter("n_near > n_hit").isEmpty()
    )
    assert find_contamination(index, benchmark(shuffling_spark, [])).filter(
        "NOT contaminated"
    ).count() == len(rows)


def test_empty_or_null_text_corpus_is_not_contaminated(spark, tmp_path):
    for rows in ([], [(1, None)]):
        index = PositionalIndex.build(documents(spark, rows), f"{tmp_path}/{len(rows)}")
        result = find_contamination(index, benchmark(spark, [(1, "word")]))
        assert collect_tuples(result) == [(1, 0, 0, False, [], 0)] * len(rows)


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            *counts,
            len(items),
            hashlib.sha256(",".join(items).encode()).hexdigest(),
            contaminated,
        )
        for *counts, contaminated, items in reference_contamination(
            rows, read_sample_rows(sample_dir, "benchmark", "item_id", "text")
        )
    ]
    assert_same_rows(
        run_decontamination(spark, sample_dir).drop("n_near").collect(), expected
    )
