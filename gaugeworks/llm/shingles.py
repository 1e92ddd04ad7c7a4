"""Word shingling, MinHash and similarity helpers for bounded inputs within a single task."""

import numpy as np
import xxhash

SIGNATURE_LENGTH = 64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.array(
    [[xxhash.xxh32_intdigest(b"", seed) | 1] for seed in range(SIGNATURE_LENGTH)],
    np.uint32,
)
_COLUMN_BATCH_SIZE = 4096


def hash_shingles(text: str, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's word shingles, ignoring case.

    A text with fewer than ``shingle_size`` words, including an empty one, yields a single shingle.
    """
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().encode().split()), np.uint64
    )
    shingles = np.zeros(max(len(hashes) - shingle_size + 1, 1), np.uint64)
    for position in range(min(shingle_size, len(hashes))):
        shingles += hashes[position : position + len(shingles)]
        shingles *= _HASH_MULTIPLIER
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a shingle set.

    Two signatures match at each position with probability equal to the sets' Jaccard similarity.
    """
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    starts = range(0, len(keys), _COLUMN_BATCH_SIZE)
    batch_minima = [
        (_MULTIPLIERS * keys[i : i + _COLUMN_BATCH_SIZE]).min(axis=1) for i in starts
    ]
    return np.minimum.reduce(batch_minima)


def compute_jaccard_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Return the exact pairwise Jaccard similarities of the sets as a square matrix."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = shingles.argsort()
    shingles, set_ids = shingles[order], np.repeat(np.arange(len(sets)), sizes)[order]
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersection_sizes = np.zeros((len(sets), len(sets)))
    for start in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros((len(sets), columns[batch][-1] - start + 1), np.float32)
        incidence[set_ids[batch], columns[batch] - start] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric boolean adjacency matrix with its component's lowest index."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]
