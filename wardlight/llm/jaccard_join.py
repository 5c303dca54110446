"""Cluster near-duplicate documents using a Jaccard similarity join on word shingles, with no false negatives.

Spark groups the candidate sets, and the size-aware join in ``size_aware`` finds the matching pairs among them:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Prune sets that have too many unique shingles to match any other set. This removes most of a corpus.
3. Assign each remaining set to the *canopies* of its rarest shingles. Two matching sets always share a canopy.
4. Join each canopy in blocks of bounded size, emitting only the edges needed to span each connected component.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardlight.llm.batches import Words, map_texts, hash_ngrams, lengths_to_offsets
from wardlight.llm.corpus import deduplicate_documents
from wardlight.llm.runtime import Store, steps
from wardlight.llm.size_aware import merge_similar_sets
from wardlight.operators.components import connected_components
from wardlight.operators.skew import lookup, bloom_prefilter
from wardlight.workspace import materialize_as_table

_SHINGLE_SET_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("fingerprint", pa.binary()),
        ("shingles", pa.list_(pa.int64())),
    ]
)

# Step 2 samples a share of the hash space equal to the maximum share of unique shingles in a matching set,
# plus this many percentage points.
_PREFILTER_MARGIN = 15


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every document in ``docs`` (doc_id, text).

    A document's shingles are its distinct n-grams of ``shingle_words`` words after ASCII lowercasing; a shorter text
    is a single shingle. Two documents match if their Jaccard similarity is at least ``percent``. ``component_id`` is
    the smallest id in the connected component. A task holds about twice ``block_shingles`` shingles at a time.

    Rows with a null id, a null text or no words never match. Rows with the same id are deduplicated, keeping the
    text that sorts first.
    """
    if not 50 < percent <= 100:
        raise ValueError("The similarity must be above 50 percent, and at most 100.")
    docs = deduplicate_documents(docs.select(col("doc_id").cast("long"), "text"))
    with steps(docs.sparkSession) as store:
        sampled_sets = store(
            _build_shingle_sets(
                docs, shingle_words, min(100, 100 - percent + _PREFILTER_MARGIN)
            )
        )
        valid_sets = sampled_sets.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        by_fingerprint = valid_sets.groupBy("fingerprint", "n_shingles")
        distinct_sets = store(
            by_fingerprint.agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("copies")
            )
        )
        candidate_ids = store(_find_candidate_ids(distinct_sets, valid_sets, percent))
        candidate_docs = bloom_prefilter(docs, candidate_ids, ["doc_id"]).join(
            candidate_ids, "doc_id", "left_semi"
        )
        sets = store(
            _build_shingle_sets(candidate_docs, shingle_words, 100).drop("fingerprint")
        )
        labels = _link_canopies(
            store(_assign_canopies(sets, percent)), sets, percent, block_shingles, store
        )

        label = coalesce("label", "doc_id")
        components = distinct_sets.join(labels, "doc_id", "left").select(
            "fingerprint", label.alias("label")
        )
        labelled = lookup(
            sampled_sets.drop("shingles"), components, ["fingerprint"], row_id="doc_id"
        )
        component_id = when(col("doc_id").isNotNull(), label)
        return materialize_as_table(
            labelled.select("doc_id", "n_shingles", component_id.alias("component_id"))
        )


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, hash_percent: int
) -> DataFrame:
    """Return each set's size, fingerprint and the ``shingles`` in the lowest ``hash_percent`` of the hash space."""
    max_hash = np.uint64((2**64 - 1) * hash_percent // 100)

    def shingle_batch(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, shingle_words))
        samples = [
            shingles[: shingles.searchsorted(max_hash, "right")] for shingles in sets
        ]
        offsets = lengths_to_offsets([len(shingles) for shingles in samples]).astype(
            np.int32
        )
        columns = [
            pa.array(map(len, sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            pa.ListArray.from_arrays(offsets, np.concatenate(samples).view(np.int64)),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_SHINGLE_SET_TYPE))

    return docs.select(
        "doc_id", map_texts(shingle_batch, "text", _SHINGLE_SET_TYPE).alias("set")
    ).select("doc_id", "set.*")


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = hash_ngrams(hashes, words.offsets, shingle_words)
    for text_idx in range(len(texts)):
        word_hashes = hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
        if len(word_hashes) >= shingle_words:
            sorted_shingles = np.sort(shingles.of(text_idx))
            yield sorted_shingles[
                np.concatenate([[True], sorted_shingles[1:] != sorted_shingles[:-1]])
            ]
        else:
            yield np.array(
                [xxhash.xxh3_64_intdigest(word_hashes)] if len(word_hashes) else [],
                np.uint64,
            )


def _shingle_frequencies(sets: DataFrame) -> DataFrame:
    """Return the document frequency (``holders``) and smallest document id (``first``) of each ``shingle``."""
    postings = sets.select("doc_id", explode("shingles").alias("shingle"))
    return postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("doc_id").alias("first")
    )


def _find_candidate_ids(
    distinct_sets: DataFrame, sampled_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the ids of the sets that may share ``percent`` of their shingles with another set.

    A shingle is unique to a set if its document frequency equals the set's number of copies. Sampling the hash
    space can only undercount unique shingles, so pruning causes no false negatives.
    """
    unique_counts = (
        _shingle_frequencies(sampled_sets)
        .groupBy(col("first").alias("doc_id"), col("holders").alias("copies"))
        .count()
    )
    return (
        distinct_sets.join(unique_counts, ["doc_id", "copies"], "left")
        .filter(100 * zeroifnull("count") <= (100 - percent) * col("n_shingles"))
        .select("doc_id")
    )


def _assign_canopies(sets: DataFrame, percent: int) -> DataFrame:
    """Assign sets to canopies by prefix filtering, returning ``canopy``, ``doc_id`` and ``n_shingles``.

    Shingles are ordered by document frequency, then by the smallest id that contains them. In each of two matching
    sets, at least ``percent`` of the shingles sort at or after their rarest shared shingle, so both are assigned to
    the canopy of that shingle's smallest id. Keying canopies by document id rather than by shingle keeps the number
    of canopies per set small, regardless of its size.
    """
    postings = sets.select("doc_id", "n_shingles", explode("shingles").alias("shingle"))
    shared_shingles = _shingle_frequencies(sets).filter(col("holders") > 1)
    frequency_desc_window = Window.partitionBy("doc_id").orderBy(
        desc("holders"), desc("first")
    )
    return (
        lookup(postings, shared_shingles, ["shingle"], row_id="doc_id", how="inner")
        .groupBy("doc_id", "n_shingles", "holders", "first")
        .count()
        .withColumn("from_here_on", F.sum("count").over(frequency_desc_window))
        .filter(100 * col("from_here_on") >= percent * col("n_shingles"))
        .select(col("first").alias("canopy"), "doc_id", "n_shingles")
        .distinct()
    )


def _link_canopies(
    members: DataFrame, sets: DataFrame, percent: int, block_shingles: int, store: Store
) -> DataFrame:
    """Return the connected component ``label`` of every ``doc_id`` that has a match.

    Large canopies are split into blocks, and each member is hashed to up to two of them. This connects a large
    cluster of near-duplicates at linear cost. Only the outliers, the members outside the canopy's largest component,
    must then be compared with all its other members.
    """
    num_blocks = least(ceil(F.sum("n_shingles") / block_shingles), count("*"))
    canopy_sizes = members.groupBy("canopy").agg(
        num_blocks.alias("blocks"), count("*").alias("members")
    )
    canopies = store(canopy_sizes.filter(col("members") > 1).drop("members"))
    members = lookup(members, canopies, ["canopy"], row_id="doc_id", how="inner")
    block_ids = array_distinct(
        array(_assign_block("blocks"), _assign_block("blocks", seed=1))
    )
    assignments = members.select(
        "canopy",
        explode(block_ids).alias("block"),
        "doc_id",
        col("doc_id").alias("label"),
    )
    labels = _label_components(_find_spanning_edges(assignments, sets, percent), store)
    if canopies.filter(col("blocks") > 1).isEmpty():
        return labels

    split_members = members.filter(col("blocks") > 1).join(labels, "doc_id", "left")
    split_members = store(
        split_members.withColumn("label", coalesce("label", "doc_id"))
    )
    extra_edges = store(
        _find_spanning_edges(
            _assign_grid_blocks(split_members, num_blocks, store), sets, percent
        )
    )
    return (
        labels
        if extra_edges.isEmpty()
        else _label_components(labels.unionByName(extra_edges), store)
    )


def _assign_block(num_blocks_col: str, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "canopy", "doc_id"), col(num_blocks_col))


def _assign_grid_blocks(
    members: DataFrame, num_blocks: Column, store: Store
) -> DataFrame:
    """Partition each canopy into a grid of blocks, replicating outliers across a row and all members down a column."""
    component_sizes = members.groupBy("canopy", "label").count()
    largest_components = component_sizes.groupBy("canopy").agg(
        F.max(struct("count", "label")).label.alias("label")
    )
    outliers = store(
        lookup(
            members,
            largest_components,
            ["canopy", "label"],
            row_id="doc_id",
            how="left_anti",
        )
    )
    grids = outliers.groupBy("canopy").agg(num_blocks.alias("rows"))

    def replicate(
        df: DataFrame, start: Column, step: Column, count_col: str
    ) -> DataFrame:
        block = explode(sequence(start, start + step * (col(count_col) - 1), step))
        with_grid = lookup(df, grids, ["canopy"], row_id="doc_id", how="inner")
        return with_grid.select("canopy", block.alias("block"), "doc_id", "label")

    row_assignments = replicate(
        outliers, _assign_block("rows") * col("blocks"), lit(1).cast("long"), "blocks"
    )
    return row_assignments.union(
        replicate(members, _assign_block("blocks"), col("blocks"), "rows")
    )


def _find_spanning_edges(
    assignments: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Self-join the sets in each block, returning edges from old labels (``doc_id``) to their merged ``label``."""

    def join_block(block: pa.Table) -> pa.Table:
        shingles = block["shingles"].combine_chunks()
        labels = block["label"].to_numpy()
        offsets = lengths_to_offsets(shingles.value_lengths().to_numpy())
        merged = merge_similar_sets(
            shingles.flatten().to_numpy(), offsets, labels, percent
        )
        return pa.table(
            {"doc_id": labels[merged != labels], "label": merged[merged != labels]}
        )

    blocks = (
        assignments.join(sets, "doc_id")
        .select("canopy", "block", "label", "shingles")
        .groupBy("canopy", "block")
    )
    return blocks.applyInArrow(join_block, "doc_id long, label long")


def _label_components(edges: DataFrame, store: Store) -> DataFrame:
    return store(
        connected_components(edges, "doc_id", "label")
        .select("node", "smallest")
        .toDF("doc_id", "label")
    )
