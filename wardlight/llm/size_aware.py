"""Size-aware overlap set similarity join (Deng, Tao and Li, SIGMOD 2018) over one bounded block of sets.

Two distinct sets with a Jaccard similarity above 0.5 share at least two elements. If both are sorted by ascending
element frequency, their prefixes also share at least two. Small sets find candidates by enumerating the two-element
subsets of their prefixes. Large sets have too many subsets, so they count overlaps using an inverted index instead.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from wardlight.llm.batches import lengths_to_offsets

# Cost of each operation, relative to counting one entry of an inverted list.
_COST_OF_SUBSET = 40
_COST_OF_COLLISION = 6
_COST_OF_LIST = 60
_COST_OF_SCAN = 2000


def merge_similar_sets(
    values: np.ndarray, offsets: np.ndarray, labels: np.ndarray, min_pct: int
) -> np.ndarray:
    """Transitively cluster sets with a Jaccard similarity of at least ``min_pct`` percent.

    Set ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and each set is assigned the smallest of the ``labels`` in
    its cluster. Sets that already share a label are not compared, so a cluster of near-duplicates costs one
    comparison per member rather than one per pair.
    """
    _, element_ids, counts = np.unique(values, return_inverse=True, return_counts=True)
    frequency_ranks = np.argsort(np.argsort(counts, kind="stable"))[element_ids]
    size_order = np.argsort(np.diff(offsets), kind="stable")
    sets = [np.sort(frequency_ranks[offsets[i] : offsets[i + 1]]) for i in size_order]
    sizes = np.diff(offsets)[size_order]
    labels = labels[size_order]
    num_singletons = np.count_nonzero(counts == 1)
    prefixes = [
        members[
            members.searchsorted(num_singletons) : len(members) * (100 - min_pct) // 100
            + 2
        ]
        for members in sets
    ]
    bitmaps = _parity_bitmaps(sets, words=int(sizes.mean()) // 32 + 1)

    in_current_set = np.zeros(len(counts), bool)
    for i, candidate_ids in enumerate(candidates(prefixes)):
        candidate_ids = candidate_ids[
            (labels[candidate_ids] != labels[i])
            & (100 * sizes[candidate_ids] >= min_pct * sizes[i])
        ]
        hamming_distances = np.bitwise_count(bitmaps[candidate_ids] ^ bitmaps[i]).sum(
            axis=1
        )
        candidate_ids = candidate_ids[
            (100 + min_pct) * hamming_distances
            <= (100 - min_pct) * (sizes[candidate_ids] + sizes[i])
        ]
        in_current_set[sets[i]] = True
        while len(candidate_ids):
            j = candidate_ids[0]
            candidate_ids = candidate_ids[1:]
            overlap = np.count_nonzero(in_current_set[sets[j]])
            if 100 * overlap >= min_pct * (sizes[i] + sizes[j] - overlap):
                min_label, max_label = sorted(labels[[i, j]])
                labels[labels == max_label] = min_label
                candidate_ids = candidate_ids[labels[candidate_ids] != min_label]
        in_current_set[sets[i]] = False
    return labels[np.argsort(size_order)]


def _parity_bitmaps(sets: Sequence[np.ndarray], words: int) -> np.ndarray:
    """Build one bitmap per set. Their Hamming distance is a lower bound on the size of the symmetric difference."""
    bits = [
        np.packbits(np.bincount(members % (64 * words), minlength=64 * words) & 1)
        for members in sets
    ]
    return np.array(bits).view(np.uint64)


def candidates(
    prefixes: Sequence[np.ndarray], boundary: int | None = None
) -> Iterator[np.ndarray]:
    """For each prefix, yield the indices of the earlier prefixes that share at least two elements with it.

    ``prefixes`` is ordered by ascending set size. The first ``boundary`` sets are treated as small. By default,
    the boundary with the lowest estimated cost is used.
    """
    elements = np.concatenate(prefixes)
    list_lengths = np.bincount(elements)
    if boundary is None:
        boundary = find_optimal_size_boundary(prefixes, list_lengths)

    sets_by_subset = defaultdict(list)
    for i, prefix in enumerate(prefixes[:boundary]):
        matches = set()
        for subset in combinations(prefix.tolist(), 2):
            matches.update(sets_by_subset[subset])
            sets_by_subset[subset].append(i)
        yield np.fromiter(matches, int, len(matches))

    postings = np.repeat(
        np.arange(len(prefixes)), [len(prefix) for prefix in prefixes]
    )[np.argsort(elements)]
    offsets = lengths_to_offsets(list_lengths).tolist()
    for i, prefix in enumerate(prefixes[boundary:], start=boundary):
        set_ids = np.concatenate(
            [
                postings[:0],
                *(
                    postings[offsets[elem] : offsets[elem + 1]]
                    for elem in prefix.tolist()
                ),
            ]
        )
        yield np.flatnonzero(np.bincount(set_ids)[:i] >= 2)


def find_optimal_size_boundary(
    prefixes: Sequence[np.ndarray], list_lengths: np.ndarray
) -> int:
    """Return how many of the smallest sets should use subset enumeration to minimise the total estimated cost."""
    prefix_lengths = np.array([len(prefix) for prefix in prefixes])
    scan_lengths = np.array([list_lengths[prefix].sum() for prefix in prefixes])
    collisions = (scan_lengths / np.maximum(prefix_lengths, 1)) ** 2 / len(prefixes)
    enumeration_costs = (
        prefix_lengths
        * (prefix_lengths - 1)
        / 2
        * (_COST_OF_SUBSET + _COST_OF_COLLISION * collisions)
    )
    scan_costs = _COST_OF_SCAN + _COST_OF_LIST * prefix_lengths + scan_lengths
    return int(
        np.argmin(np.concatenate([[0], np.cumsum(enumeration_costs - scan_costs)]))
    )
