"""Build word shingle sets as sorted 64-bit hashes, and signatures that similar sets are guaranteed to share."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm import arrays


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a ragged array. A text under `shingle_size` words is one shingle."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = arrays.byte_lengths(tokens.values) > 0
    row_ids = pc.list_parent_indices(tokens).to_numpy()[non_empty]
    encoded = tokens.values.dictionary_encode()
    word_hashes = arrays.hash_rows(*arrays.flatten_bytes(encoded.dictionary))[
        encoded.indices.to_numpy()[non_empty]
    ]

    word_counts = np.bincount(row_ids, minlength=len(texts))
    words_remaining = np.cumsum(word_counts)[row_ids] - np.arange(len(row_ids))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for shift in range(shingle_size):
        hashes = np.where(
            words_remaining > shift,
            arrays.mix64(hashes + np.roll(word_hashes, -shift)),
            hashes,
        )
    is_complete = words_remaining >= np.minimum(word_counts, shingle_size)[row_ids]
    hashes = hashes[is_complete]
    row_ids = row_ids[is_complete]

    for start, end in pairwise(
        arrays.lengths_to_offsets(np.bincount(row_ids, minlength=len(texts)))
    ):
        hashes[start:end].sort()
    distinct_mask = arrays.run_start_mask(row_ids, hashes)
    return hashes[distinct_mask], arrays.lengths_to_offsets(
        np.bincount(row_ids[distinct_mask], minlength=len(texts))
    )


def compute_partition_signatures(
    hashes: np.ndarray, offsets: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute signatures for each set so that two sets with a Jaccard similarity of at least `percent` share one.

    Such sets differ in at most d shingles. If shingles are hashed into more than d partitions, at most
    d partitions can differ (Arasu, Ganti and Kaushik, 2006), and a matching partition is among the
    d + 1 largest of either set. The smaller set determines the partition count, a power of two, so each
    set emits signatures for every partition count that a similar set could require.
    """
    sizes = np.diff(offsets)

    def get_max_differences(size: np.ndarray) -> np.ndarray:
        return size * (100 - percent) // percent

    def get_level(size: np.ndarray) -> np.ndarray:
        """Return log2 of the partition count. A 25% surplus excludes the smallest partitions, which many sets would share."""
        return np.frexp(get_max_differences(size) * 5 // 4)[1].astype(np.int64)

    min_levels = get_level(-(-sizes * percent // 100))
    level_counts = np.where(sizes > 0, get_level(sizes) - min_levels + 1, 0)
    set_ids = arrays.row_indices(level_counts)
    partition_counts = 1 << arrays.concat_ranges(min_levels, level_counts)
    partition_offsets = arrays.lengths_to_offsets(partition_counts)

    shingle_hashes = hashes[arrays.concat_ranges(offsets[set_ids], sizes[set_ids])]
    partitioning_ids = arrays.row_indices(sizes[set_ids])
    partition_ids = partition_offsets[partitioning_ids] + (
        shingle_hashes.view(np.int64) & (partition_counts - 1)[partitioning_ids]
    )
    signatures = arrays.mix64(
        arrays.concat_ranges(partition_counts, partition_counts).view(np.uint64)
    )
    np.add.at(signatures, partition_ids, shingle_hashes)

    order_by_size_desc = np.lexsort(
        (
            -np.bincount(partition_ids, minlength=len(signatures)),
            arrays.row_indices(partition_counts),
        )
    )
    signature_counts = np.minimum(
        get_max_differences(sizes[set_ids]) + 1, partition_counts
    )
    selected = order_by_size_desc[
        arrays.concat_ranges(partition_offsets[:-1], signature_counts)
    ]
    return (
        signatures[selected],
        arrays.lengths_to_offsets(signature_counts)[
            arrays.lengths_to_offsets(level_counts)
        ],
    )


def match_signatures(
    signatures: np.ndarray, offsets: np.ndarray, digests: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flag the sets that share a signature with a set that has a different digest.

    Also returns the first occurrence of each signature, as a ragged array. These suffice for matching
    against other batches: a later set with the same signature either equals the first or is already flagged.
    """
    set_ids = arrays.row_indices(np.diff(offsets))
    _, first_indices, inverse = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    first_set_ids = set_ids[first_indices[inverse]]
    digest_differs = digests[set_ids] != digests[first_set_ids]
    has_match = np.zeros(len(digests), bool)
    has_match[set_ids[digest_differs]] = has_match[first_set_ids[digest_differs]] = True
    unique_indices = np.sort(first_indices)
    return (
        has_match,
        signatures[unique_indices],
        np.searchsorted(unique_indices, offsets),
    )
