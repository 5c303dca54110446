"""Weighted source mixing and shuffled shard assignment, implemented with Spark expressions only.

Each source's documents are concatenated in a random order, once per epoch, until its target is reached. That stream
is split into blocks of roughly equal size. A binary tree then distributes each source's exact block count across
the shards: each node assigns a multivariate hypergeometric sample of its blocks to its left child. Shards are
therefore equal in size and have the same composition as after a global shuffle, without requiring a global sort.

All randomness comes from hashing the seed and ids, so reruns and task retries are deterministic.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    nullifzero,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wardlight.llm.corpus import WORD_PATTERN, deduplicate_documents, text_or_empty
from wardlight.operators.ranking import rank_with_running_total
from wardlight.operators.skew import get_salt_bucket_count, get_shuffle_partitions
from wardlight.workspace import materialize_as_table

# A tree node stores its sources in a single array. Above this limit, sources are split across multiple trees.
_SOURCES_PER_TREE = 1024
# A prime larger than any block count, so that modular multiplication by it permutes the blocks.
_STRIDE = 2**61 - 1


class MixResult(NamedTuple):
    """The output of :func:`mix_sources`.

    ``documents`` has one row per document: ``doc_id``, its ``size`` in words, its source's ``source_size`` and
    ``target``, the total words ``taken`` from it, and its ``source``. ``draws`` has one row for each time a document
    is sampled: its ``shard``, its ``position`` in that shard, ``doc_id``, ``size``, ``epoch`` and the words ``taken``.
    """

    documents: DataFrame
    draws: DataFrame


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin to sources in code point order, null last."""
    sources = docs.select("source").distinct().withColumn("one", lit(1))
    ranked = rank_with_running_total(sources, [asc_nulls_last("source")], "one")
    weight = lit([float(value) for value in weights])[
        ((col("rank") - 1) % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    total_ratio: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 2048,
    shard_blocks: int = 512,
    seed: int = 0,
) -> MixResult:
    """Sample ``total_ratio`` times the word count of ``docs`` (doc_id, text, source) by ``weights`` (source, weight).

    Each source is capped at ``max_epochs`` times its size; the excess is redistributed by weight. Each source meets
    its target to the nearest word, and only its last sampled document may be truncated to achieve this.

    A null source is treated as a separate source, and sources without a positive weight are not sampled. Null texts
    and texts without words are never sampled. Rows are deduplicated by id, including null, keeping the text that
    sorts first.
    """
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    docs = deduplicate_documents(docs.select("doc_id", "text", "source"))
    doc_sizes = materialize_as_table(
        docs.select("doc_id", "source", _source_join_key(), word_count)
    )
    sources = _compute_targets(doc_sizes, weights, total_ratio, max_epochs)
    sources = sources.withColumn("words", F.round("target").cast("long"))
    sources = sources.withColumn(
        "quota", _int_div(col("words") + block_words - 1, block_words)
    )
    doc_offsets = _assign_offsets(doc_sizes, sources, seed)

    start = col("epoch") * col("source_size") + col("offset")
    block = _int_div(start, block_words).cast("decimal(18,0)")
    slot = pmod(block * _STRIDE + xxhash64(lit(seed), "key"), nullifzero("quota")).cast(
        "long"
    )
    taken = least("size", col("words") - start)
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "epoch", "doc_id"), "doc_id", "epoch"
    )
    draws = (
        doc_offsets.withColumn(
            "epoch", explode(sequence(lit(0), lit(max(math.ceil(max_epochs) - 1, 0))))
        )
        .filter(taken > 0)
        .select(
            "key", slot.alias("slot"), "doc_id", "size", "epoch", taken.alias("taken")
        )
        .join(assign_blocks_to_shards(sources, shard_blocks, seed), ["key", "slot"])
        .select(
            "shard",
            (row_number().over(shard_window) - 1).alias("position"),
            "doc_id",
            "size",
            "epoch",
            "taken",
        )
    )
    draws = materialize_as_table(draws)
    totals = draws.groupBy(col("doc_id").alias("drawn_id")).agg(
        F.sum("taken").alias("taken")
    )
    documents = doc_offsets.join(
        totals, col("doc_id").eqNullSafe(col("drawn_id")), "left"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
    )
    return MixResult(documents, draws)


def _source_join_key() -> Column:
    """Return the source as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "key"
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_ratio: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight increase until the uncapped sources cover the shortfall of the capped ones.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    max_weights = (
        weights.select(_source_join_key(), "weight")
        .groupBy("key")
        .agg(F.max("weight").alias("weight"))
    )
    sources = materialize_as_table(source_sizes.join(max_weights, "key", "left"))
    cap = max_epochs * col("source_size")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size"))),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (total_ratio * total_size - max_epochs * (capped_size or 0))
            / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "key",
                "source_size",
                least(cap, level * weight).cast("double").alias("target"),
            )
        level = next_level


def _assign_offsets(doc_sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add each document's word ``offset`` in a random ordering of its source, plus the columns of ``sources``.

    The ordering is split into hash ranges. Each range computes its own running total and adds the total of the
    preceding ranges, so no single task has to process an entire source.
    """
    range_bits = get_salt_bucket_count(doc_sizes.sparkSession).bit_length()
    sort_key = xxhash64(lit(seed), "doc_id")
    bucketed = doc_sizes.withColumn("range", shiftright(sort_key, 64 - range_bits))
    range_cumsum = F.sum("range_size").over(Window.partitionBy("key").orderBy("range"))
    ranges = (
        bucketed.groupBy("key", "range")
        .agg(F.sum("size").alias("range_size"))
        .select(
            "key", "range", (range_cumsum - col("range_size")).alias("range_offset")
        )
        .join(sources, "key")
    )
    cumsum = F.sum("size").over(
        Window.partitionBy("key", "range").orderBy(sort_key, "doc_id")
    )
    return bucketed.join(ranges, ["key", "range"]).withColumn(
        "offset", col("range_offset") + cumsum - col("size")
    )


def assign_blocks_to_shards(
    sources: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to every ``slot`` in ``[0, quota)`` for each ``key`` in ``sources``.

    A tree node covers the shards in ``[low, high)`` and holds a contiguous slot range per source. Each range is split
    between the node's two children, so every slot is assigned exactly once.
    """
    sources = sources.filter(col("quota") > 0)
    source_count, block_count = sources.agg(
        F.count("*"), zeroifnull(F.sum("quota"))
    ).first()
    shard_count = math.ceil(block_count / shard_blocks) or 1
    tree_id = pmod(
        xxhash64("key"), lit(math.ceil(source_count / _SOURCES_PER_TREE) or 1)
    )
    full_range = _slot_range(col("key"), lit(0).cast("long"), col("quota"))
    nodes = (
        sources.groupBy(tree_id.alias("tree"))
        .agg(sort_array(collect_list(full_range)).alias("runs"))
        .withColumns({"low": lit(0), "high": lit(shard_count)})
    )
    left_counts = _sample_left_counts(seed)
    children = _child_nodes()
    for depth in range((shard_count - 1).bit_length()):
        if depth % 6 == 5:
            nodes = nodes.repartition(
                get_shuffle_partitions(sources.sparkSession), "tree", "low"
            )
        nodes = nodes.withColumn("left", left_counts).select("tree", inline(children))
    slot_ranges = nodes.select(col("low").alias("shard"), inline("runs"))
    slots = sequence("first", col("first") + col("length") - 1)
    # Force a sort-merge join: the optimizer estimates the leaves to be as small as the root and would broadcast them.
    return slot_ranges.select("key", explode(slots).alias("slot"), "shard").hint(
        "merge"
    )


def _slot_range(key: Column, first: Column, length: Column) -> Column:
    return struct(key.alias("key"), first.alias("first"), length.alias("length"))


def _shard_midpoint() -> Column:
    return shiftright(col("low") + col("high"), 1)


def _sample_left_counts(seed: int) -> Column:
    """Sample the left child's slot count for each range: a multivariate hypergeometric draw, one source at a time."""

    def make_state(remaining: Column, capacity: Column, counts: Column) -> Column:
        return struct(
            remaining.alias("remaining"), capacity.alias("room"), counts.alias("counts")
        )

    def sample_source(acc: Column, run: Column) -> Column:
        def update_state(count: Column) -> Column:
            return make_state(
                acc.remaining - run.length,
                acc.room - count,
                concat(acc.counts, array(count)),
            )

        seed_hash = xxhash64(lit(seed), "low", "high", run.key)
        return transform(
            array(
                sample_hypergeometric(acc.remaining, run.length, acc.room, seed_hash)
            ),
            update_state,
        )[0]

    total = aggregate("runs", lit(0).cast("long"), lambda acc, run: acc + run.length)
    # Stochastic rounding prevents the remainders of multiple trees from accumulating in the same shards.
    expected_left = (
        total * (_shard_midpoint() - col("low")) / (col("high") - col("low"))
    )
    capacity = floor(
        expected_left
        + _hash_to_uniform(lit(seed), col("tree"), col("low"), col("high"))
    )
    return aggregate(
        "runs", make_state(total, capacity, array().cast("array<long>")), sample_source
    ).counts


def _child_nodes() -> Column:
    def make_node(low: Column, high: Column, runs: Column) -> Column:
        return struct(
            low.alias("low"),
            high.alias("high"),
            F.filter(runs, lambda run: run.length > 0).alias("runs"),
        )

    left = zip_with(
        "runs", "left", lambda run, count: _slot_range(run.key, run.first, count)
    )
    right = zip_with(
        "runs",
        "left",
        lambda run, count: _slot_range(run.key, run.first + count, run.length - count),
    )
    children = array(
        make_node(col("low"), _shard_midpoint(), left),
        make_node(_shard_midpoint(), col("high"), right),
    )
    return F.filter(children, lambda node: size(node.runs) > 0)


def _hash_to_uniform(*keys: Column) -> Column:
    return shiftrightunsigned(xxhash64(*keys), 24) / float(1 << 40)


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed_hash: Column
) -> Column:
    """Sample how many of the ``successes`` in ``population`` appear among ``draws`` items, seeded by ``seed_hash``.

    Uses single-pass weighted reservoir sampling: each outcome replaces the current choice with a probability equal to
    its share of the cumulative mass. By Hoeffding's bound, the skipped tails have a total probability below 1e-13.
    """
    mean = successes * (draws / population)
    radius = 4 * sqrt(least(successes, draws))
    lower_bound = greatest(lit(0), draws + successes - population, floor(mean - radius))
    upper_bound = least(successes, draws, ceil(mean + radius))

    def update_reservoir(state: Column, k: Column) -> Column:
        choice = when(_hash_to_uniform(seed_hash, k) < state.share, k).otherwise(
            state.choice
        )
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        return struct(
            choice.alias("choice"),
            (1 - 1 / (1 + state.share * pmf_ratio)).alias("share"),
        )

    initial_state = struct(lower_bound.alias("choice"), lit(1.0).alias("share"))
    return aggregate(
        sequence(lower_bound, upper_bound), initial_state, update_reservoir
    ).choice
