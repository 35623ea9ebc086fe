"""Forward-backward inference for a linear-chain conditional random field (Lafferty et al., 2001)."""

import numpy as np

from quayside.llm import arrays

# Prevents label probabilities from underflowing to zero in float32, even for extreme scores.
_MIN_LOG_ODDS = -30.0


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transition_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label posteriors and expected transition counts.

    `scores` has one row of log-potentials per position of the sequences delimited by `offsets`.
    `transition_scores[a, b]` is the log-potential of label b following a. Sequences are batched in
    time-major order, longest first, so each time step is a single matrix product.
    """
    packed_idx, step_offsets = _build_time_major_layout(offsets)
    emissions = np.empty(scores.shape, np.float32)
    transitions = _compute_potentials(transition_scores)
    emissions[packed_idx] = _compute_potentials(scores, axis=1)
    forward = _forward_pass(emissions, transitions, step_offsets)
    joint = forward.copy()
    _multiply_by_backward(joint, emissions, transitions, step_offsets)

    target_positions = np.setdiff1d(np.arange(len(packed_idx)), offsets)
    source = forward[packed_idx[target_positions - 1]]
    target = emissions[packed_idx[target_positions]]
    ones = _ones_column(transitions)
    expected_counts = transitions * source.T.dot(
        target / (source.dot(transitions) * target).dot(ones)
    )
    joint = joint[packed_idx]
    return joint / joint.dot(ones), expected_counts


def label_posteriors(
    scores: np.ndarray,
    ids: np.ndarray,
    offsets: np.ndarray,
    transition_scores: np.ndarray,
) -> np.ndarray:
    """Compute the `forward_backward` posteriors for `scores[ids]`, holding at most two arrays of that size.

    Skips the expected transition counts, which are only needed for training.
    """
    packed_idx, step_offsets = _build_time_major_layout(offsets)
    packed_ids = np.empty_like(ids)
    packed_ids[packed_idx] = ids
    emissions = _compute_potentials(scores, axis=1)[packed_ids]
    transitions = _compute_potentials(transition_scores)
    joint = _forward_pass(emissions, transitions, step_offsets)
    _multiply_by_backward(joint, emissions, transitions, step_offsets)
    del emissions
    joint = joint[packed_idx]
    joint /= joint.dot(_ones_column(transitions))
    return joint


def _build_time_major_layout(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return each position's index in the packed time-major layout, and the time step offsets."""
    lengths = np.diff(offsets)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    time_steps = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    step_offsets = arrays.lengths_to_offsets(np.bincount(time_steps))
    return (
        step_offsets[time_steps] + np.repeat(length_ranks, lengths),
        step_offsets.tolist(),
    )


def _get_step_slices(step_offsets: list[int], step: int) -> tuple[slice, slice]:
    """Return the previous and current time step slices for the sequences still active at `step`."""
    prev_start, start, end = step_offsets[step - 1 : step + 2]
    return slice(prev_start, prev_start + end - start), slice(start, end)


def _compute_potentials(scores: np.ndarray, axis: int | None = None) -> np.ndarray:
    potentials = np.exp(
        np.maximum(scores - scores.max(axis=axis, keepdims=True), _MIN_LOG_ODDS)
    )
    return potentials.astype(np.float32, copy=False)


def _ones_column(transitions: np.ndarray) -> np.ndarray:
    return np.ones((len(transitions), 1), np.float32)


def _forward_pass(
    emissions: np.ndarray, transitions: np.ndarray, step_offsets: list[int]
) -> np.ndarray:
    forward = emissions.copy()
    ones = _ones_column(transitions)
    for step in range(1, len(step_offsets) - 1):
        previous, current = _get_step_slices(step_offsets, step)
        unnormalized = forward[previous].dot(transitions) * emissions[current]
        forward[current] = unnormalized / unnormalized.dot(ones)
    return forward


def _multiply_by_backward(
    forward: np.ndarray,
    emissions: np.ndarray,
    transitions: np.ndarray,
    step_offsets: list[int],
) -> None:
    """Multiply `forward` and `emissions` in place by the backward messages, avoiding a separate backward array."""
    ones = _ones_column(transitions)
    for step in reversed(range(1, len(step_offsets) - 1)):
        previous, current = _get_step_slices(step_offsets, step)
        backward = emissions[current].dot(transitions.T)
        backward /= backward.dot(ones)
        forward[previous] *= backward
        emissions[previous] *= backward
