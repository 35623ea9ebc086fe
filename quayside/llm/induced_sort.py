"""External-memory suffix array and longest common prefix (LCP) construction by induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009) with the bucket array replaced by priority queues that
spill to disk (Bingmann, Fischer and Osipov, 2013). A suffix is L-type if it is larger than its
successor and S-type otherwise. An LMS (leftmost S-type) position is an S-type position preceded by
an L-type one. Given the sorted LMS suffixes, an ascending sweep induces the L-type suffixes and a
descending sweep induces the S-type suffixes. The LMS suffixes are sorted by ranking the LMS
substrings and recursively sorting the suffixes of the reduced text.

Each queue tuple holds a `key`, a suffix position and the LCP with the previous tuple. The LCP of
adjacent induced suffixes is one more than that of their successors (Fischer, 2011), so symbols are
compared directly only at boundaries between queue runs. Tuples are processed in batches, so memory
use depends on the batch size and the longest string rather than the total text size.
"""

from collections.abc import Iterator

import numpy as np

from quayside.llm.arrays import run_start_mask
from quayside.llm.spilling import SpillingArray, SpillingQueue, Workspace

SENTINEL = 0

_UP, _DOWN = 1, -1
_UNKNOWN_LCP = -1
# With at most _FEW_PAIRS pairs left, compare _LONG_STEP symbols at a time to amortize NumPy call overhead.
_FEW_PAIRS, _LONG_STEP = 64, 64

Batch = tuple[np.ndarray, np.ndarray, np.ndarray]


def iter_sorted_suffixes(
    text: np.ndarray, workspace: Workspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of positions in descending suffix order, with each suffix's LCP with the previous one.

    `text` is a concatenation of strings of positive symbols, each terminated by `SENTINEL`.
    Suffixes and common prefixes never extend past a sentinel.
    """
    lms_positions = _find_lms_positions(text, workspace)
    seeds = _create_queue(text, workspace)
    if len(lms_positions):
        for lms_idx, reduced_lcps in iter_sorted_suffixes(
            _rank_lms_substrings(text, lms_positions, workspace), workspace
        ):
            positions = lms_positions[lms_idx]
            tails = lms_positions[lms_idx[1:] + reduced_lcps[1:]]
            prev_tails = lms_positions[lms_idx[:-1] + reduced_lcps[1:]]
            lcps = tails - positions[1:] + _compute_lcps(text, tails, prev_tails)
            _seed_reversed(seeds, _UP, text, positions, lcps)
    for _, positions in _iter_chunks(lms_positions, workspace):
        _seed_unordered(seeds, text, positions[text[positions] == SENTINEL])
    for _, positions, lcps in _induce(text, seeds, workspace, complete=True):
        yield positions, lcps


def _find_lms_positions(text: np.ndarray, workspace: Workspace) -> np.ndarray:
    lms_positions = SpillingArray(workspace, np.int64)
    pending_descent = np.empty(0, np.int64)
    for start in range(1, len(text), workspace.batch):
        chunk = text[start - 1 : start + workspace.batch]
        run_starts = np.append(
            pending_descent, start + np.flatnonzero(chunk[1:] != chunk[:-1])
        )
        is_descent = text[run_starts] < text[run_starts - 1]
        lms_positions.append(run_starts[:-1][is_descent[:-1] & ~is_descent[1:]])
        pending_descent = run_starts[-1:][is_descent[-1:]]
    lms_positions.append(pending_descent)
    return lms_positions.finish()


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, workspace: Workspace
) -> np.ndarray:
    """Return the rank of the LMS substring at each LMS position, or `SENTINEL` at the end of a string."""
    seeds = _create_queue(text, workspace)
    rank_queue = _create_queue(text, workspace)
    for offset, positions in _iter_chunks(lms_positions, workspace):
        _seed_unordered(seeds, text, positions)
        sentinel_idx = offset + np.flatnonzero(text[positions] == SENTINEL)
        rank_queue.push(sentinel_idx, np.zeros_like(sentinel_idx))

    num_distinct, prev_idx = 0, np.empty(0, np.int64)
    for keys, positions, _ in _induce(text, seeds, workspace, complete=False):
        lms_batch = positions.compress(
            _is_induced(keys) & (text.take(positions - 1) > text.take(positions))
        )
        if not len(lms_batch):
            continue
        text_order = np.argsort(lms_batch)
        lms_idx = np.empty_like(lms_batch)
        lms_idx[text_order] = np.searchsorted(lms_positions, lms_batch[text_order])
        compare_idx = np.append(prev_idx, lms_idx)
        starts = lms_positions[compare_idx]
        lengths = lms_positions[compare_idx + 1] - lms_positions[compare_idx] + 1
        is_new = run_start_mask(lengths)
        is_new[1:] |= (
            _compute_lcps(text, starts[1:], starts[:-1], lengths[1:]) < lengths[1:]
        )
        ranks = num_distinct + np.cumsum(is_new[len(prev_idx) :])
        rank_queue.push(lms_idx[text_order], ranks[text_order])
        num_distinct = int(ranks[-1])
        prev_idx = lms_idx[-1:]

    reduced_text = SpillingArray(
        workspace, np.int32 if num_distinct < 1 << 31 else np.int64
    )
    while rank_queue:
        _, ranks = rank_queue.pop()
        reduced_text.append(np.where(ranks > 0, num_distinct + 1 - ranks, SENTINEL))
    return reduced_text.finish()


def _induce(
    text: np.ndarray, seeds: SpillingQueue, workspace: Workspace, complete: bool
) -> Iterator[Batch]:
    """Run both sweeps, yielding all suffixes with their LCPs if `complete`, otherwise at least the LMS suffixes."""
    l_type_queue = _create_queue(text, workspace)
    for keys, positions, lcps in _sweep(text, seeds, _UP, workspace, complete):
        # Ranking only needs LMS positions, so it can skip suffixes that induce nothing.
        seed_idx = np.flatnonzero(
            _is_induced(keys) & (complete or text.take(positions - 1) < keys >> 1)
        )
        if len(seed_idx):
            _seed_reversed(
                l_type_queue, _DOWN, text, positions[seed_idx], lcps[seed_idx[1:]]
            )
    yield from _sweep(text, l_type_queue, _DOWN, workspace, complete)


def _sweep(
    text: np.ndarray,
    queue: SpillingQueue,
    direction: int,
    workspace: Workspace,
    complete: bool,
) -> Iterator[Batch]:
    """Drain the queue in order, inducing each suffix's predecessor if it comes later in the sweep."""
    last_position = np.array([len(text) - 1])
    while queue:
        popped = queue.pop()
        while True:
            key_limit = popped[0, -1] if queue else np.iinfo(np.int64).max
            if chains := _induce_predecessors(
                text, popped, direction, key_limit, 8 * workspace.batch
            ):
                break
            popped, deferred = np.array_split(popped, 2, axis=1)
            queue.push(*deferred, ahead=True)

        keys, positions, successors = chains
        order = _compute_chain_order(keys, successors, popped.shape[1])
        lcps = np.full(len(order), _UNKNOWN_LCP)
        if complete:
            lcps[:1] = _compute_lcps(text, last_position, positions[:1])
            lcps[1:] = _compute_induced_lcps(text, chains, popped[2], order)
        num_ready = popped.shape[1] + np.count_nonzero(
            keys[popped.shape[1] :] < key_limit
        )
        keys, positions = keys[order], positions[order]
        queue.push(
            keys[num_ready:],
            positions[num_ready:],
            np.where(run_start_mask(keys[num_ready:]), _UNKNOWN_LCP, lcps[num_ready:]),
        )
        last_position = positions[num_ready - 1 : num_ready]
        yield keys[:num_ready], positions[:num_ready], lcps[:num_ready]


def _induce_predecessors(
    text: np.ndarray,
    popped: np.ndarray,
    direction: int,
    key_limit: int,
    max_tuples: int,
) -> Batch | None:
    """Return the keys, positions and successor indexes of the popped tuples, followed by all induced tuples.

    A tuple with a key below `key_limit` precedes everything still queued, so its own predecessor is
    induced immediately. Returns None if multiple tuples were popped and the total exceeds `max_tuples`.
    """
    keys = popped[0]
    positions = popped[1]
    indexes = np.arange(popped.shape[1])
    levels = [(keys, positions, indexes)]
    total = len(keys)
    while len(keys):
        prev_symbols = text.take(positions - 1)
        induced_keys = _build_induced_keys(prev_symbols, direction)
        inducible = np.flatnonzero((induced_keys >= keys) & (prev_symbols != SENTINEL))
        keys = induced_keys[inducible]
        positions = positions[inducible] - 1
        levels.append((keys, positions, indexes[inducible]))
        active = np.flatnonzero(keys < key_limit)
        keys = keys[active]
        positions = positions[active]
        indexes = total + active
        total = total + len(inducible)
        if total > max_tuples and popped.shape[1] > 1:
            return None
    return tuple(np.concatenate(field) for field in zip(*levels))


def _compute_chain_order(
    keys: np.ndarray, successors: np.ndarray, num_popped: int
) -> np.ndarray:
    """Return the order in which a queue would pop these tuples one at a time: by key, then by successor order."""
    order = np.argsort(
        keys.astype(np.int16) if np.abs(keys).max() < 1 << 15 else keys, kind="stable"
    )
    pending = np.arange(len(keys))
    ranks = np.empty(len(keys), np.int64)
    successors = successors.copy()
    is_run_start = run_start_mask(keys[order], np.minimum(order, num_popped))
    while len(pending):
        ranks[order[pending]] = np.maximum.accumulate(pending * is_run_start)
        pending = pending.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        tied = order[pending]
        tied_successors = successors[tied]
        sort_keys = ranks[tied] * len(keys) + ranks[tied_successors]
        refined_order = np.argsort(sort_keys)
        order[pending], is_run_start = tied[refined_order], run_start_mask(
            sort_keys[refined_order]
        )
        successors[tied] = successors[tied_successors]
    return order


def _compute_induced_lcps(
    text: np.ndarray, chains: Batch, popped_lcps: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Compute the LCP of each pair of adjacent tuples in `order` from the LCPs of the popped tuples."""
    keys, positions, successors = chains
    symbols, num_popped = keys >> 1, len(popped_lcps)
    unknown = 1 + np.flatnonzero(popped_lcps[1:] == _UNKNOWN_LCP)
    popped_lcps[unknown] = _compute_lcps(
        text, positions[unknown - 1], positions[unknown]
    )

    left = order[:-1].copy()
    right = order[1:].copy()
    lcps = np.zeros(len(order) - 1, np.int64)
    pairs = np.arange(len(lcps))
    active_left = left
    active_right = right
    length = 0
    while len(pairs):
        active = np.flatnonzero(
            (active_left >= num_popped)
            & (active_right >= num_popped)
            & (symbols[active_left] == symbols[active_right])
        )
        pairs = pairs[active]
        active_left = successors[active_left[active]]
        active_right = successors[active_right[active]]
        length = length + 1
        left[pairs], right[pairs], lcps[pairs] = active_left, active_right, length

    same_symbol = symbols[left] == symbols[right]
    both_popped = np.maximum(left, right) < num_popped
    known = np.flatnonzero(same_symbol & both_popped)
    unknown = np.flatnonzero(same_symbol & ~both_popped)
    lcps[known] += _range_minima(popped_lcps, left[known] + 1, right[known])
    lcps[unknown] += _compute_lcps(
        text, positions[left[unknown]], positions[right[unknown]]
    )
    return lcps


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    minima = values[ends]
    pending = np.flatnonzero(starts < ends)
    width = 1
    values = values.astype(np.min_scalar_type(-1 - values.max()))
    while len(pending):
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
        start, end = starts[pending], ends[pending]
        minima[pending] = np.minimum(values.take(start), values.take(end - width + 1))
        pending = pending.compress(end - start >= 2 * width)
    return minima


def _compute_lcps(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray | None = None,
) -> np.ndarray:
    """Compute the LCP of each suffix pair by direct comparison, which may stop early on reaching `limits`."""
    lcps, pairs, length = np.zeros(len(left), np.int64), np.arange(len(left)), 0
    while len(pairs):
        if len(pairs) > _FEW_PAIRS:
            symbols, step = text.take(left[pairs] + length), 1
            num_matched = (symbols == text.take(right[pairs] + length)) & (
                symbols != SENTINEL
            )
        else:
            offsets, step = np.arange(length, length + _LONG_STEP), _LONG_STEP
            left_symbols, right_symbols = (
                text.take(side[pairs, None] + offsets, mode="clip")
                for side in (left, right)
            )
            num_matched = np.logical_and.accumulate(
                (left_symbols == right_symbols) & (left_symbols != SENTINEL), axis=1
            ).sum(axis=1)
        lcps[pairs], length = length + num_matched, length + step
        pairs = pairs.compress(
            (num_matched == step) & (limits is None or limits[pairs] > length)
        )
    return lcps


def _build_induced_keys(symbols: np.ndarray, direction: int) -> np.ndarray:
    """Build even keys for induced tuples. Seeds use key + 1 to sort after those with the same first symbol."""
    return symbols.astype(np.int64) * (2 * direction)


def _is_induced(keys: np.ndarray) -> np.ndarray:
    return keys & 1 == 0


def _seed_unordered(
    queue: SpillingQueue, text: np.ndarray, positions: np.ndarray
) -> None:
    positions = positions[np.argsort(text[positions], kind="stable")]
    queue.push(
        _build_induced_keys(text[positions], _UP) + 1,
        positions,
        np.full(len(positions), _UNKNOWN_LCP),
    )


def _seed_reversed(
    queue: SpillingQueue,
    direction: int,
    text: np.ndarray,
    positions: np.ndarray,
    adjacent_lcps: np.ndarray,
) -> None:
    """Reverse and enqueue a batch of seeds and their `adjacent_lcps` from a stream sorted opposite to `direction`."""
    keys = _build_induced_keys(text[positions[::-1]], direction) + 1
    lcps = np.where(
        run_start_mask(keys), _UNKNOWN_LCP, np.append(adjacent_lcps, _UNKNOWN_LCP)[::-1]
    )
    queue.push(keys, positions[::-1], lcps, ahead=True)


def _create_queue(text: np.ndarray, workspace: Workspace) -> SpillingQueue:
    fits_int32 = max(len(text), int(text.max(initial=0))) < 1 << 30
    return SpillingQueue(workspace, np.int32 if fits_int32 else np.int64)


def _iter_chunks(
    values: np.ndarray, workspace: Workspace
) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (offset, values[offset : offset + workspace.batch])
        for offset in range(0, len(values), workspace.batch)
    )
