"""Build signature trees over the sets in one task and find candidate pairs by dual-tree traversal."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from quayside.llm import arrays

_FAN_OUT = 4
_BITS_PER_TOKEN = 16
_WORD_BATCH_SIZE = 1 << 20


class Level(NamedTuple):
    """The nodes on one level of a tree. Each node summarizes all sets in its subtree."""

    #: Bitwise OR of the bitmaps in the subtree.
    bitmaps: np.ndarray
    #: Maximum number of bit collisions (tokens mapped to an already set bit) of any set in the subtree.
    hidden: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Level":
        group_starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        reducers = np.bitwise_or, np.maximum, np.minimum, np.maximum
        return Level(
            *(
                reducer.reduceat(field, group_starts)
                for reducer, field in zip(reducers, self)
            )
        )


class TokenSets:
    """Integer sets built from a ragged array, with tokens remapped to dense 0-based ids."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        _, self._tokens, self._uses = np.unique(
            values, return_inverse=True, return_counts=True
        )
        self._offsets = offsets
        self.sizes = np.diff(offsets)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of each pair of sets."""
        overlap_counts = np.zeros(len(left), np.int64)
        in_left_set = np.zeros(len(self._uses), bool)
        pair_indices = np.flatnonzero((self.sizes[left] > 0) & (self.sizes[right] > 0))
        pair_indices = pair_indices[np.argsort(left[pair_indices])]
        for start, end in pairwise(
            [
                *np.flatnonzero(arrays.run_start_mask(left[pair_indices])),
                len(pair_indices),
            ]
        ):
            left_id = left[pair_indices[start]]
            right_ids = right[pair_indices[start:end]]
            left_tokens = self._tokens[
                self._offsets[left_id] : self._offsets[left_id + 1]
            ]
            in_left_set[left_tokens] = True
            matches = in_left_set[
                self._tokens[
                    arrays.concat_ranges(
                        self._offsets[right_ids], self.sizes[right_ids]
                    )
                ]
            ]
            overlap_counts[pair_indices[start:end]] = arrays.row_sums(
                matches, arrays.lengths_to_offsets(self.sizes[right_ids]), np.int64
            )
            in_left_set[left_tokens] = False
        return overlap_counts

    def similar_pairs(
        self, left: np.ndarray, right: np.ndarray | None, percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs that pass the bitmap filter, self-joining `left` if `right` is None.

        The third array flags the pairs that the bitmaps also prove similar. Sets must not be empty.
        """
        is_self_join = right is None
        sides = [
            self._neighbourly(set_ids)
            for set_ids in ([left] if is_self_join else [left, right])
        ]
        leaves, is_lossless = self._leaves()
        trees = [[Level(*(field[side] for field in leaves))] for side in sides]
        while any(len(tree[-1].bitmaps) > 1 for tree in trees):
            for tree in trees:
                tree.append(tree[-1].parents())
        for left_leaves, right_leaves in _traverse(
            trees[0], trees[-1], percent, is_self_join
        ):
            yield sides[0][left_leaves], sides[-1][right_leaves], np.full(
                len(left_leaves), is_lossless
            )

    def _neighbourly(self, set_ids: np.ndarray) -> np.ndarray:
        """Sort sets by size bucket and then by smallest token (a min-hash) to keep nodes selective."""
        size_buckets = np.floor(4 * np.log2(self.sizes[set_ids]))
        return set_ids[np.lexsort((self._tokens[self._offsets[set_ids]], size_buckets))]

    def _leaves(self) -> tuple[Level, bool]:
        """Return one leaf per set, and whether the bitmaps are collision-free. Tokens unique to one set need no bit."""
        is_shared = self._uses > 1
        n_words = (
            1
            + min(int(is_shared.sum()), int(_BITS_PER_TOKEN * self.sizes.mean())) // 64
        )
        token_mask = is_shared[self._tokens]
        bits = np.zeros((len(self.sizes), 64 * n_words), bool)
        bits[
            arrays.row_indices(self.sizes)[token_mask],
            np.cumsum(is_shared)[self._tokens[token_mask]] % (64 * n_words),
        ] = True
        collisions = arrays.row_sums(token_mask, self._offsets, np.int64) - bits.sum(
            axis=1
        )
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        return (
            Level(bitmaps, collisions, self.sizes, self.sizes),
            is_shared.sum() <= 64 * n_words,
        )


def _traverse(
    left: list[Level], right: list[Level], percent: int, is_self_join: bool
) -> Iterator[np.ndarray]:
    """Traverse both trees depth-first in bounded batches and yield the leaf pairs that are not pruned."""
    child_offsets = np.indices((_FAN_OUT, _FAN_OUT)).reshape(2, 1, -1)
    batch_size = max(1, _WORD_BATCH_SIZE // left[0].bitmaps.shape[1] // _FAN_OUT)
    stack = [(len(left) - 1, np.zeros((2, 1), np.int64))]
    while stack:
        height, pairs = stack.pop()
        if is_self_join:
            pairs = pairs[:, pairs[0] <= pairs[1] if height else pairs[0] < pairs[1]]
        pairs = pairs[:, _may_be_similar(left[height], right[height], *pairs, percent)]
        if height == 0:
            yield pairs
            continue
        child_pairs = (pairs[:, :, None] * _FAN_OUT + child_offsets).reshape(2, -1)
        child_pairs = child_pairs[
            :,
            (child_pairs[0] < len(left[height - 1].bitmaps))
            & (child_pairs[1] < len(right[height - 1].bitmaps)),
        ]
        stack += [
            (height - 1, child_pairs[:, start : start + batch_size])
            for start in range(0, child_pairs.shape[1], batch_size)
        ]


def _may_be_similar(
    left: Level,
    right: Level,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Check whether each node pair's overlap upper bound meets the threshold for its smallest set sizes."""
    common_bits = np.bitwise_count(
        left.bitmaps[left_nodes] & right.bitmaps[right_nodes]
    ).sum(axis=1, dtype=np.int64)
    bitmap_bound = common_bits + np.minimum(
        left.hidden[left_nodes], right.hidden[right_nodes]
    )
    max_overlap = np.minimum(
        bitmap_bound, np.minimum(left.largest[left_nodes], right.largest[right_nodes])
    )
    return meets_jaccard_threshold(
        percent, max_overlap, left.smallest[left_nodes] + right.smallest[right_nodes]
    )


def meets_jaccard_threshold(
    percent: int, overlap: np.ndarray, size_sum: np.ndarray
) -> np.ndarray:
    """Check whether the intersection is at least `percent` of the union, using exact integer arithmetic."""
    return 100 * overlap >= percent * (size_sum - overlap)
