"""Tests for line deduplication, checked against a brute-force comparison of each line with all earlier lines."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, split, transform, xxhash64

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    random_words,
    read_sample_rows,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan
from wardlight import workspace
from wardlight.llm import line_dedup
from wardlight.llm.line_dedup import remove_repeated_lines
from wardlight.llm.line_filters import (
    BITMAP_COLUMNS,
    POSTING_DTYPE,
    build_postings,
    filter_candidate_postings,
    compute_signatures,
)
from wardlight.llm.queries import run_line_dedup
from wardlight.llm.runtime import pack_small_files


def brute_force_line_dedup(rows, percent=80):
    seen = set()
    for doc_id, text in sorted(rows):
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        for line in lines:
            words = frozenset(split_words(line))
            matches = (
                (100 + percent) * len(words & other)
                >= percent * (len(words) + len(other))
                for other in seen
            )
            if not words or not any(matches):
                kept_lines.append(line)
            seen.add(words)
        yield doc_id, None if text is None else "\n".join(kept_lines), len(lines), len(
            lines
        ) - len(kept_lines)


@pytest.mark.parametrize("percent, lane_lines", [(80, 16), (55, 1024)])
def test_clusters_edit_chains_and_edge_cases_match_brute_force(
    shuffling_spark, percent, lane_lines
):
    rng = random.Random(percent)
    edit_chain = [random_words(0, 20)]
    for step in range(40):
        edit_chain.append(edited(edit_chain[-1], step, 3))
    base_lines = [random_words(size, size) for size in (1, 4, 9, 40, 110, 400)]
    variants = [
        edited(base, seed, seed % (2 + len(base) // 3))
        for base in base_lines
        for seed in range(150)
    ]
    lines = [
        " ".join(words)
        for words in [
            *edit_chain,
            *variants,
            *[["a", "shared", "footer"]] * 400,
            *[[]] * 20,
        ]
    ]
    rng.shuffle(lines)
    edge_cases = [
        "p q r s t\nt\ts r q q\np q r",
        " ".join(random_words(7, 50_000)),
        "\n".join(map(str, [*range(5000), 7])),
    ]
    texts = [
        *("\n".join(lines[start : start + 9]) for start in range(0, len(lines), 9)),
        *EDGE_CASE_TEXTS * 2,
        *edge_cases,
    ]
    rows = list(zip(rng.sample(range(-100, 900), 999), texts))
    docs = documents(shuffling_spark, [*rows, rows[0], (None, "one\none")])
    result = remove_repeated_lines(docs, percent, rarity_bits=10, lane_lines=lane_lines)
    assert_same_rows(
        result.collect(),
        [*brute_force_line_dedup(rows, percent), (None, "one\none", 2, 0)],
    )


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_candidate_filter_keeps_exactly_the_postings_in_a_pair_passing_all_filters(
    percent,
):
    base_lines = [
        random_words(size, size, vocabulary=400)
        for size in (1, 3, 10, 11, 12, 40, 45, 150)
    ]
    lines = [
        " ".join(edited(base, seed, seed % (2 + len(base) // 2)))
        for base in base_lines
        for seed in range(6)
    ]
    lines += lines[:9]
    signatures = pa.RecordBatch.from_struct_array(
        compute_signatures(pa.array(lines), np.zeros(1, np.int8), percent)
    )
    line_ids = pa.array(range(len(lines)))
    postings = build_postings(
        signatures.append_column("doc_id", line_ids).append_column("line_no", line_ids)
    )
    records = [dict(zip(POSTING_DTYPE.names, posting)) for posting in postings.tolist()]

    def passes_filters(left, right):
        total_size = left["size"] + right["size"]
        max_overlap = min(side["size"] - side["position"] for side in (left, right))
        hamming_distance = sum(
            ((left[name] ^ right[name]) % 2**64).bit_count() for name in BITMAP_COLUMNS
        )
        return (100 + percent) * max(
            hamming_distance, total_size - 2 * max_overlap
        ) <= (100 - percent) * total_size

    expected = [
        tuple(record.values())
        for record in records
        if any(
            other["token"] == record["token"]
            and other is not record
            and passes_filters(record, other)
            for other in records
        )
    ]
    assert 0 < len(expected) < len(records)
    assert sorted(filter_candidate_postings(postings, percent).tolist()) == sorted(
        expected
    )
    assert len(filter_candidate_postings(postings[:0], percent)) == 0


@pytest.mark.parametrize("percent", [20, 80, 100])
def test_lines_at_threshold_match_across_sizes_when_rarest_words_differ(spark, percent):
    rows = []
    for size in [*range(1, 45), 74, 75, 80, 155, 170, 4095, 4096, 4500]:
        for smaller_size in {
            size,
            -(-size * percent // 100),
            -(-size * (100 + percent) // 200),
        }:
            min_overlap = -(-percent * (size + smaller_size) // (100 + percent))
            for overlap in (min_overlap, min_overlap - 1):
                first_line = [f"{len(rows)}a{i}" for i in range(size)]
                second_line = [
                    *first_line[:overlap],
                    *(f"{len(rows)}b{i}" for i in range(smaller_size - overlap)),
                ]
                rows.append(
                    (len(rows), f"{' '.join(first_line)}\n{' '.join(second_line)}")
                )
    result = remove_repeated_lines(documents(spark, rows), percent).select(
        "doc_id", "n_removed"
    )
    assert_same_rows(result.collect(), [(doc_id, 1 - doc_id % 2) for doc_id, _ in rows])


def test_unrelated_lines_rarely_share_join_key_even_without_rare_words(spark):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(2000)]
    docs = documents(
        spark,
        [(doc_id, " ".join(rng.sample(vocabulary, 40))) for doc_id in range(4000)],
    )
    unique_lines = line_dedup._deduplicate_exact_lines(
        line_dedup._explode_lines(docs), line_dedup._build_token_ranker(docs, 12), 80
    )
    key_counts = (
        line_dedup._build_postings(workspace.materialize_as_table(unique_lines), 80)
        .groupBy("key")
        .count()
    )
    assert (
        key_counts.agg(F.sum(col("count") * (col("count") - 1))).first()[0] < 50 * 4000
    )


def test_no_step_runs_python_on_executors(spark, monkeypatch):
    plans, original_write = [], workspace.write_table

    def record_plan_and_write(df, path):
        plans.append(get_physical_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(workspace, "write_table", record_plan_and_write)
    docs = spark.range(3).select(
        col("id").alias("doc_id"), lit("the same line").alias("text")
    )
    plans.append(get_physical_plan(remove_repeated_lines(docs)))
    assert len(plans) > 1 and not [
        plan for plan in plans if "Python" in plan or "Arrow" in plan
    ]


def test_bitmaps_include_each_word_once(spark):
    docs = documents(
        spark, [(size, " ".join(map(str, range(size)))) for size in (1, 70, 71, 600)]
    )
    unique_lines = line_dedup._deduplicate_exact_lines(
        line_dedup._explode_lines(docs), line_dedup._build_token_ranker(docs, 12), 80
    )
    hashed = docs.select(
        "doc_id", transform(split("text", " "), lambda word: xxhash64(word))
    )
    expected = []
    for size, hashes in hashed.collect():
        quarters = np.zeros(4, np.int64)
        for word_hash in hashes:
            quarters[(word_hash >> 62) + 2] ^= np.int64(1) << (word_hash & 63)
        upper_quarters = quarters[1:].tolist() if size > 70 else [None] * 3
        expected.append((size, int(np.bitwise_xor.reduce(quarters)), *upper_quarters))
    assert_same_rows(
        unique_lines.select(
            "size", "bits", *line_dedup._QUARTER_BITMAP_COLUMNS
        ).collect(),
        expected,
    )


def test_hashes_skip_dictionary_encoding_and_text_rebuild_avoids_sort_merge_join(
    shuffling_spark, monkeypatch
):
    has_dictionary = []
    original_write = workspace.write_table

    def write_and_record_encoding(df, path):
        written_df = original_write(df, path)
        for fragment in pq.ParquetDataset(path).fragments:
            row_groups = map(
                fragment.metadata.row_group, range(fragment.num_row_groups)
            )
            has_dictionary.extend(
                row_group.column(0).has_dictionary_page for row_group in row_groups
            )
        return written_df

    monkeypatch.setattr(workspace, "write_table", write_and_record_encoding)
    result = remove_repeated_lines(
        documents(shuffling_spark, [(1, "\n".join(map(str, range(500))))]),
        rarity_bits=10,
    )
    assert has_dictionary and not any(has_dictionary)
    assert shuffling_spark.conf.get("parquet.enable.dictionary", None) is None
    assert "SortMergeJoin" not in get_physical_plan(result)


def test_quarters_are_sliced_outside_lambdas_and_group_bits_are_precomputed(spark):
    docs = documents(spark, [(1, " ".join(map(str, range(100))))])
    unique_lines = line_dedup._deduplicate_exact_lines(
        line_dedup._explode_lines(docs), line_dedup._build_token_ranker(docs, 12), 80
    )
    plan = get_physical_plan(unique_lines)
    assert "aggregate(" in plan and "aggregate(slice(" not in plan
    assert unique_lines.select("size", "group_bits").collect() == [(100, 15)]


def test_removes_near_duplicates_across_pages_without_materializing_posting_pairs(
    spark, monkeypatch
):
    schemas = []
    original_write = workspace.write_table

    def record_schema_and_write(df, path):
        schemas.append(df.schema.simpleString())
        return original_write(df, path)

    monkeypatch.setattr(workspace, "write_table", record_schema_and_write)
    near_duplicate_indices = {0, 63, 64, *range(128, 192), 256}
    lines = [
        f"a b c d e f g h {i}" if i in near_duplicate_indices else str(i)
        for i in range(257)
    ]
    rows = [(1, "a b c d e f g h"), (2, "\n".join(lines))]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows), rarity_bits=10).collect(),
        brute_force_line_dedup(rows),
    )
    assert max(schema.count("quarter_1") for schema in schemas) == 1


def test_packs_small_files_into_one_partition_with_low_max_partition_bytes(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    files = workspace.materialize_as_table(
        session.range(12, numPartitions=12)
    ).inputFiles()
    with pack_small_files(session):
        assert session.read.parquet(*files).rdd.getNumPartitions() == 1
    assert session.read.parquet(*files).rdd.getNumPartitions() == 12


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, []), rarity_bits=10).collect() == []


def test_sample_documents_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = brute_force_line_dedup(
        read_sample_rows(data_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(run_line_dedup(spark, data_dir).collect(), expected)
