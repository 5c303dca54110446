"""Vectorized line signatures (prefixes and bitmaps) and candidate filters, run on batches inside Spark tasks."""

import numpy as np
import pyarrow as pa
import xxhash

from wardlight.llm.batches import Words, lengths_to_offsets

BITMAP_COLUMNS = [f"bits_{i}" for i in range(4)]
SIGNATURE_TYPE = pa.struct(
    [
        ("digest", pa.binary()),
        ("size", pa.int32()),
        *((name, pa.int64()) for name in BITMAP_COLUMNS),
        ("prefix", pa.binary()),
    ]
)
POSTING_DTYPE = np.dtype(
    [(name, "<i8") for name in ("token", "doc_id", *BITMAP_COLUMNS)]
    + [(name, "<i4") for name in ("line_no", "size", "position")]
)


def compute_signatures(
    lines: pa.Array, frequency_levels: np.ndarray, percent: int
) -> pa.Array:
    """Compute each line's ``digest`` and the ``size``, bitmap and ``prefix`` of its token set.

    A token is the frequency level of a word's bucket followed by 56 bits of its hash, so tokens sort from rare to
    common. Each token toggles one bit of the 256-bit bitmap.
    """
    words = Words(lines)
    hashes = words.hashes().view(np.int64)
    line_ids = np.repeat(np.arange(len(lines)), np.diff(words.offsets))
    tokens = (
        frequency_levels[hashes & len(frequency_levels) - 1].astype(np.int64) << 56
        | hashes & (1 << 56) - 1
    )
    token_order = np.argsort(tokens)
    tokens = tokens[
        token_order[
            np.sort(line_ids[token_order] << 32 | np.arange(len(tokens))) & 0xFFFFFFFF
        ]
    ]
    is_distinct = (np.diff(tokens, prepend=-1) | np.diff(line_ids, prepend=-1)) != 0
    tokens = tokens[is_distinct]
    line_ids = line_ids[is_distinct]

    sizes = np.bincount(line_ids, minlength=len(lines))
    bitmaps = np.zeros(len(BITMAP_COLUMNS) * len(lines), np.int64)
    np.bitwise_xor.at(
        bitmaps, (tokens >> 30 & 3) * len(lines) + line_ids, 1 << (tokens >> 24 & 63)
    )
    in_prefix = (
        100 * (lengths_to_offsets(sizes)[1:][line_ids] - np.arange(len(tokens)))
        >= percent * sizes[line_ids]
    )
    byte_offsets = 8 * lengths_to_offsets(
        np.bincount(line_ids[in_prefix], minlength=len(lines))
    ).astype(np.int32)
    prefixes = pa.Array.from_buffers(
        pa.binary(),
        len(lines),
        [None, *map(pa.py_buffer, (byte_offsets, tokens[in_prefix]))],
    )
    digests = pa.array(
        map(
            xxhash.xxh3_128_digest,
            lines.cast(pa.binary()).to_numpy(zero_copy_only=False),
        ),
        pa.binary(),
    )
    columns = [
        digests,
        sizes.astype(np.int32),
        *bitmaps.reshape(len(BITMAP_COLUMNS), -1),
        prefixes,
    ]
    return pa.StructArray.from_arrays(columns, fields=list(SIGNATURE_TYPE))


def unpack(packed: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Concatenate a binary column and decode it as a flat array of ``dtype``."""
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)


def build_postings(signatures: pa.RecordBatch) -> np.ndarray:
    """Build one ``POSTING_DTYPE`` record for each prefix token in a batch of line signatures."""
    prefix_lengths = (
        np.fromiter(map(len, signatures["prefix"].to_numpy(zero_copy_only=False)), int)
        // 8
    )
    line_records = np.zeros(len(signatures), POSTING_DTYPE)
    for name in ("doc_id", "line_no", "size", *BITMAP_COLUMNS):
        line_records[name] = signatures[name]
    postings = np.repeat(line_records, prefix_lengths)
    postings["token"] = unpack(signatures["prefix"], np.int64)
    postings["position"] = np.arange(len(postings)) - np.repeat(
        lengths_to_offsets(prefix_lengths)[:-1], prefix_lengths
    )
    return postings


def filter_candidate_postings(postings: np.ndarray, percent: int) -> np.ndarray:
    """Return the postings that pass the length, positional and bitmap filters with another posting of the same token.

    Each token's postings are sorted by size, so the candidates small enough for a posting's remaining tokens form a
    contiguous window right after it. Each iteration compares all postings with their neighbor at offset 1, 2, and so
    on, up to the end of their windows. Bitmaps XOR-folded to 64 bits prune almost all of these pairs, and the full
    filters run only on the rest.
    """
    order, sort_keys = _sort_by_token_and_size(postings)
    sizes = postings["size"][order].astype(np.int64)
    bitmaps = np.stack([postings[name][order] for name in BITMAP_COLUMNS]).view(
        np.uint64
    )
    folded_bitmaps = np.bitwise_xor.reduce(bitmaps)
    max_total_size = (sizes - postings["position"][order]) * (100 + percent) // percent
    window_sizes = (
        sort_keys.searchsorted(sort_keys + max_total_size - 2 * sizes, "right")
        - np.arange(len(order))
        - 1
    )

    window_order = np.argsort(-window_sizes)
    left_bitmaps = folded_bitmaps[window_order]
    max_hamming = max_total_size[window_order] * (100 - percent) // (100 + percent)
    active_counts = np.searchsorted(
        -window_sizes[window_order], -np.arange(window_sizes.max(initial=0))
    )
    is_candidate = np.zeros(len(order), bool)
    for offset, count in enumerate(active_counts, start=1):
        left = window_order[:count]
        left = left[
            np.bitwise_count(left_bitmaps[:count] ^ folded_bitmaps[offset:].take(left))
            <= max_hamming[:count]
        ]
        right = left + offset
        total_size = sizes[left] + sizes[right]
        hamming = np.bitwise_count(bitmaps.take(left, 1) ^ bitmaps.take(right, 1)).sum(
            axis=0, dtype=np.int64
        )
        passes_filters = (total_size <= max_total_size[right]) & (
            (100 + percent) * hamming <= (100 - percent) * total_size
        )
        is_candidate[left[passes_filters]] = is_candidate[right[passes_filters]] = True
    return postings[order[is_candidate]]


def _sort_by_token_and_size(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and the sorted keys, which pack each posting's token rank above its 32-bit size."""
    sort_keys = (
        np.unique(postings["token"], return_inverse=True)[1] << 32 | postings["size"]
    )
    order = np.argsort(sort_keys)
    return order, sort_keys[order]
