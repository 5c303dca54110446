"""Tests for source mixing: per-source targets, shard assignment by recursive splitting, and sampling."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    table,
    split_words,
)
from tests.support import collect_tuples
from wardlight.llm.mixing import (
    assign_cyclic_weights,
    assign_blocks_to_shards,
    sample_hypergeometric,
    mix_sources,
)
from wardlight.llm.queries import build_production_mix, run_source_mix


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source in weights
            if scale * weights[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            source: weights[source] for source in weights if source not in capped
        }


def assert_meets_targets(result, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (n, len(split_words(text))) for n, text, _ in rows
    )
    for row in result:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 + 1e-6
        for source, target in targets.items()
    )
    assert (
        max(
            Counter(
                row.source for row in result if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


@pytest.mark.parametrize(
    "population, marked, draws", [(10, 7, 6), (900, 300, 450), (5, 5, 2), (8, 3, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    sample_col = sample_hypergeometric(
        *(lit(n).cast("long") for n in (population, marked, draws)), col("id")
    )
    observed = dict(
        spark.range(5000).groupBy(sample_col.alias("outcome")).count().collect()
    )
    combination_counts = [
        math.comb(marked, k) * math.comb(population - marked, draws - k)
        for k in range(draws + 1)
    ]
    pmf = [count / math.comb(population, draws) for count in combination_counts]
    assert all(pmf[outcome] > 0 for outcome in observed)
    assert (
        np.abs(
            np.cumsum(
                [
                    observed.get(k, 0) / 5000 - probability
                    for k, probability in enumerate(pmf)
                ]
            )
        ).max()
        < 0.025
    )


def test_assigns_each_block_once_to_balanced_well_mixed_shards(spark):
    quotas = {"a": 5000, "b": 2000, "c": 99, "d": 1, "e": 0}
    sources = table(spark, list(quotas.items()), key=pa.string(), quota=pa.int64())
    assignments = collect_tuples(
        assign_blocks_to_shards(sources, shard_blocks=100, seed=0)
    )
    assert sorted(row[:2] for row in assignments) == [
        (key, slot) for key, quota in quotas.items() for slot in range(quota)
    ]
    assert Counter(shard for *_, shard in assignments) == dict.fromkeys(range(71), 100)
    blocks_per_shard = list(
        Counter(shard for key, _, shard in assignments if key == "b").values()
    )
    assert np.std(blocks_per_shard) == pytest.approx(
        math.sqrt(100 * 20 / 71 * 51 / 71), rel=0.3
    )


def test_mix_with_edge_cases_meets_targets_and_is_deterministic(spark, shuffling_spark):
    sources = ["hot", "hot", "hot", None, "", "Z", "\U0001f600", "￮"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("word " * (n % 50) for n in range(400)),
        "long " * 3000,
    ]
    rows = [
        *((n, text, sources[n % 8]) for n, text in enumerate(texts)),
        (None, "no id", "Z"),
        (-1, None, "silent"),
    ]
    settings = {
        "total_ratio": 1.5,
        "max_epochs": 2,
        "block_words": 64,
        "shard_blocks": 40,
    }
    mixes = [
        mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)), **settings)
        for docs in (
            documents(spark, rows),
            documents(shuffling_spark, [*reversed(rows), rows[30]]),
        )
    ]
    assert_meets_targets(mixes[1].documents.collect(), rows)
    assert set(collect_tuples(mixes[0].draws)) == set(collect_tuples(mixes[1].draws))
    positions_by_shard = defaultdict(list)
    for shard, position in collect_tuples(mixes[0].draws, "shard", "position"):
        positions_by_shard[shard].append(position)
    assert len(positions_by_shard) > 4 and all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_empty_input_returns_empty_mix(spark):
    assert [df.collect() for df in build_production_mix(documents(spark, []))] == [
        [],
        [],
    ]


def test_sample_documents_meet_targets(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(run_source_mix(spark, sample_dir).collect(), rows)
