"""A positional inverted index of a corpus, stored as Parquet, with phrase and proximity search.

The corpus is split into *segments* of a few megabytes, with term positions numbered consecutively within each. The
index has one row per segment and term, holding the term's positions in that segment. This keeps posting lists short
even for the most frequent terms, builds the index without a shuffle, and lets a search shuffle only the posting
lists of its query terms.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    translate,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardlight.llm.batches import Words, lengths_to_offsets, runs, slice_by_bytes
from wardlight.llm.corpus import TERM_PATTERN, sanitize_utf8
from wardlight.llm.runtime import ship_package, steps
from wardlight.llm.worker_memory import release_memory
from wardlight.operators.skew import lookup, bloom_prefilter
from wardlight.workspace import materialize_as_table

# Terms are never empty, so the empty string is a sentinel for the row that lists a segment's documents.
_DIRECTORY_TERM = ""
_INDEX_SCHEMA = pa.schema(
    [
        ("segment", pa.int64()),
        ("term", pa.string()),
        ("occurrences", pa.int64()),
        ("gaps", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
    ]
)
_CANDIDATES_PER_BATCH = 1 << 18
_MATCH_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("segment", "row", "doc_id", "start", "end")),
        ("phrase", pa.string()),
    ]
)


def extract_terms(text: Column | str) -> Column:
    """Tokenize a text into terms, using the same normalization as the index."""
    lowercased = translate(
        sanitize_utf8(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index. Each indexed row is identified by its ``segment`` and its ``row`` within that segment."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = 8 << 20
    ) -> "PositionalIndex":
        """Index all terms in ``docs`` (doc_id, text) into the new directory ``path``. Null texts have no terms."""
        ship_package(docs.sparkSession)

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segments = (
                batch[part]
                for batch in batches
                for part in slice_by_bytes(batch["text"], segment_bytes)
            )
            for segment_id, rows in enumerate(
                segments, start=TaskContext.get().partitionId() << 32
            ):
                release_memory()
                yield from _build_inverted_index(segment_id, rows)

        texts = docs.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))
        with steps(docs.sparkSession):
            postings = texts.mapInArrow(
                index_partition, from_arrow_schema(_INDEX_SCHEMA)
            )
            postings.write.option("parquet.enable.dictionary", False).parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index from ``path``."""
        ship_package(spark)
        return cls(spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``segment``, ``row``, ``doc_id`` and ``n_words`` for every indexed row."""
        doc_entries = posexplode(arrays_zip("doc_ids", "lengths")).alias("row", "doc")
        rows = self.postings.where(col("term") == _DIRECTORY_TERM).select(
            "segment", doc_entries
        )
        return rows.select("segment", col("row").cast("long"), "doc.*").toDF(
            "segment", "row", "doc_id", "n_words"
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_phrases: int = 500_000
    ) -> DataFrame:
        """Find all matches of each distinct ``phrase``, given as terms separated by single spaces.

        A match contains the terms in order, with at most ``slop`` other words between them in total. The result has
        its ``segment``, ``row``, ``doc_id``, ``phrase``, the word positions ``start`` and ``end`` (exclusive, the
        earliest possible), and whether it is ``exact``. Phrases are processed in blocks of about ``block_phrases``,
        and each is sent only to the segments that contain its rarest term.
        """
        phrases = phrases.select("phrase").where(col("phrase") != "").distinct()
        block = pmod(
            xxhash64("phrase"), lit(math.ceil(phrases.count() / block_phrases) or 1)
        )
        phrase_terms = phrases.select(
            block.alias("block"), "phrase", explode(split("phrase", " ")).alias("term")
        )
        query_terms = phrase_terms.select(
            "block", explode(array("term", lit(_DIRECTORY_TERM))).alias("term")
        ).distinct()

        def search_segment(postings: pa.Table, probes: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _search_segment(postings, probes["phrase"].combine_chunks(), slop),
                _MATCH_SCHEMA,
            )

        with steps(phrases.sparkSession) as materialize:
            postings = materialize(
                bloom_prefilter(self.postings, query_terms, ["term"]).join(
                    query_terms, "term"
                )
            )
            probes = _find_candidate_segments(phrase_terms, postings).toDF(
                "probed_segment", "probed_block", "phrase"
            )
            cogrouped = postings.groupBy("segment", "block").cogroup(
                probes.groupBy("probed_segment", "probed_block")
            )
            matches = materialize_as_table(
                cogrouped.applyInArrow(search_segment, from_arrow_schema(_MATCH_SCHEMA))
            )
        return matches.withColumn(
            "exact", col("end") - col("start") == size(split("phrase", " "))
        )


def _find_candidate_segments(phrase_terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each phrase with the segments that contain its rarest term, by corpus frequency."""
    frequencies = postings.groupBy("block", "term").agg(
        F.sum("occurrences").alias("frequency")
    )
    rarest_terms = (
        lookup(phrase_terms, frequencies, ["block", "term"], row_id="phrase")
        .groupBy("block", "phrase")
        .agg(F.min(struct(zeroifnull("frequency"), "term")).term.alias("term"))
    )
    return postings.join(rarest_terms, ["block", "term"]).select(
        "segment", "block", "phrase"
    )


def _build_inverted_index(
    segment_id: int, rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield a segment's document directory and postings. Positions are stored as 32-bit deltas, which compress well."""
    words = Words(pc.ascii_lower(rows["text"]), TERM_PATTERN)
    directory = {
        "doc_ids": rows["doc_id"].to_pylist(),
        "lengths": np.diff(words.offsets),
    }
    yield pa.RecordBatch.from_pylist(
        [{"segment": segment_id, "term": _DIRECTORY_TERM, **directory}], _INDEX_SCHEMA
    )

    encoded = words.strings().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    occurrences = np.bincount(term_ids)
    offsets = lengths_to_offsets(occurrences)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    buffers = [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(gaps)]
    term_count = len(occurrences)
    nulls = pa.nulls(len(occurrences), pa.list_(pa.int64()))
    packed_gaps = pa.Array.from_buffers(pa.binary(), term_count, buffers)
    yield pa.record_batch(
        [
            np.full(term_count, segment_id),
            encoded.dictionary,
            occurrences,
            packed_gaps,
            nulls,
            nulls,
        ],
        _INDEX_SCHEMA,
    )


class Postings(NamedTuple):
    """In-memory posting lists. ``keys`` is sorted, with the term id in the high 32 bits and the position in the low."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def decode(cls, table: pa.Table) -> "Postings":
        """Decode the stored posting lists of one segment. A term's id is its row index in ``table``."""
        counts = table["occurrences"].fill_null(0).to_numpy()
        cumsum = lengths_to_offsets(
            np.frombuffer(b"".join(table["gaps"].drop_null().to_pylist()), "<u4")
        )
        return cls(
            cumsum[1:]
            + np.repeat(
                (np.arange(len(counts)) << 32)
                - cumsum[lengths_to_offsets(counts)[:-1]],
                counts,
            ),
            counts,
        )

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a sentinel beyond any segment's end."""
        search_keys = term_ids << 32 | np.maximum(min_positions, 0)
        next_keys = self.keys.take(self.keys.searchsorted(search_keys), mode="clip")
        return np.where(
            (next_keys >= search_keys) & (next_keys >> 32 == term_ids),
            next_keys & 0xFFFFFFFF,
            1 << 31,
        )

    def intersect(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, start and end of every match of ``phrases``, a matrix with a row of term ids each.

        Subtracting a term's offset within its phrase converts its positions to candidate starts. The rarest term
        generates the candidates, and the remaining terms filter them in order of increasing frequency.
        """
        anchor_offsets, *other_offsets = np.argsort(self.counts[phrases], axis=1).T
        anchors = phrases[np.arange(len(phrases)), anchor_offsets]
        phrase_idx = np.repeat(np.arange(len(phrases)), self.counts[anchors])
        key_shifts = (
            lengths_to_offsets(self.counts)[anchors]
            - lengths_to_offsets(self.counts[anchors])[:-1]
        )
        starts = (
            self.keys[np.arange(len(phrase_idx)) + key_shifts[phrase_idx]] & 0xFFFFFFFF
        ) - anchor_offsets[phrase_idx]
        for offsets in other_offsets:
            expected = starts + offsets[phrase_idx]
            within_slop = (
                self.next_position(
                    phrases[phrase_idx, offsets[phrase_idx]], expected - slop
                )
                <= expected + slop
            )
            phrase_idx = phrase_idx[within_slop]
            starts = starts[within_slop]

        # Extra words before the rarest term shift the start earlier. Verify each start by matching the terms in order.
        candidate_starts = np.maximum(starts[:, None] - np.arange(slop + 1), 0)
        phrase_idx, starts = np.divmod(
            np.unique(phrase_idx[:, None] << 32 | candidate_starts), 1 << 32
        )
        first_term_matches = (
            self.next_position(phrases[phrase_idx, 0], starts) == starts
        )
        ends = starts
        for term_ids in phrases.T:
            ends = self.next_position(term_ids[phrase_idx], ends) + 1
        is_match = first_term_matches & (ends - starts <= phrases.shape[1] + slop)
        return phrase_idx[is_match], starts[is_match], ends[is_match]


def _search_segment(
    table: pa.Table, phrases: pa.Array, slop: int
) -> Iterator[pa.RecordBatch]:
    directory = table.filter(pc.field("term") == _DIRECTORY_TERM)
    segment_id, doc_ids, lengths = (
        directory[name][0] for name in ("segment", "doc_ids", "lengths")
    )
    postings = Postings.decode(table)
    doc_starts = lengths_to_offsets(lengths.values.to_numpy())
    for texts, term_ids in _encode_phrases(phrases, table["term"].combine_chunks()):
        for chunk in runs(postings.counts[term_ids].min(axis=1), _CANDIDATES_PER_BATCH):
            phrase_idx, starts, ends = postings.intersect(term_ids[chunk], slop)
            rows = doc_starts.searchsorted(starts, "right") - 1
            spans = starts - doc_starts[rows], ends - doc_starts[rows]
            columns = [
                pa.repeat(segment_id, len(rows)),
                rows,
                doc_ids.values.take(rows),
                *spans,
                texts[chunk].take(phrase_idx),
            ]
            yield pa.record_batch(columns, _MATCH_SCHEMA).filter(
                pa.array(ends <= doc_starts[rows + 1])
            )


def _encode_phrases(
    phrases: pa.Array, vocabulary: pa.Array
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """For each phrase length, yield the phrases whose terms are all in ``vocabulary`` and their term id matrix."""
    words = pc.split_pattern(phrases, " ")
    for length in pc.unique(words.value_lengths()):
        length_mask = pc.equal(words.value_lengths(), length)
        flat_ids = pc.index_in(
            words.filter(length_mask).flatten(), vocabulary
        ).fill_null(-1)
        term_ids = flat_ids.to_numpy().astype(np.int64).reshape(-1, length.as_py())
        in_vocabulary = (term_ids >= 0).all(axis=1)
        yield phrases.filter(length_mask).filter(in_vocabulary), term_ids[in_vocabulary]
