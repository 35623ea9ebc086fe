"""Benchmark decontamination using approximate string matching.

If an item occurs with at most k edits, at least one of its k + 1 pieces occurs exactly (the pigeonhole
principle). A single Aho-Corasick automaton finds exact hits for all pieces. Each hit is first checked
against a small group of neighbouring pieces, a prefilter that by the same principle has no false
negatives (Navarro and Baeza-Yates, 1999), and then verified against the whole item. Both checks use
the bit-parallel edit distance algorithm of Myers (1999).

Items are sent to tasks in size-bounded blocks, with one document scan per block. A single block needs
no shuffle. With multiple blocks, only the hits are written between scans, then joined back once at the end.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import arrays
from quayside.llm.corpus import document_key, store
from quayside.operators.columns import union_all
from quayside.scratch import frees_scratch

ERROR_PERCENT = 10
MIN_ITEM_CHARS = 20
BLOCK_CHARS = 2_000_000

_MATCHES_SCHEMA = "array<struct<item_id: long, distance: int>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "distance": pa.int32()})
)
_WORD_BITS = 64
_PIECES_PER_GROUP = 4
# The prefilter buckets code points modulo this value. Collisions can only lower the edit distance.
_SYMBOLS = 64
_HIT_BATCH_SIZE = 1 << 14
_UNSPACED_SCRIPTS = (
    "CJK",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)


@frees_scratch
def find_contamination(docs: DataFrame, items: DataFrame, **options: int) -> DataFrame:
    """Return `doc_id`, `contaminated` and `matches` (each `item_id` with its minimum `distance`) per document.

    Documents and items are lowercased, and each run of non-alphanumeric characters becomes one space.
    A row of `items` (`item_id`, `text`) matches if its character edit distance to some substring of the
    document is at most `error_percent` of the item's length. Items shorter than `min_item_chars` would
    produce false positives that way, so they must match exactly, and on word boundaries in scripts that
    use spaces. Null items and items with no alphanumeric characters never match. `block_chars` limits
    how much item text is held in memory at once and does not affect the result.

    Null and empty documents are never flagged, nor is any document if `items` is empty. Duplicate items
    are listed once. Rows are processed independently, so null IDs and duplicate rows are preserved.
    All other columns are dropped.
    """
    matched_df = _with_matches(docs.select("doc_id", "text"), items, **options)
    return matched_df.select(
        "row.doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


@frees_scratch
def drop_contaminated(docs: DataFrame, items: DataFrame, **options: int) -> DataFrame:
    """Return the rows of `docs` that `find_contamination` does not flag, preserving all columns."""
    return (
        _with_matches(docs, items, **options)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


def _with_matches(
    docs: DataFrame,
    items: DataFrame,
    *,
    error_percent: int = ERROR_PERCENT,
    min_item_chars: int = MIN_ITEM_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99.")
    block_matches = F.array().cast(_MATCHES_SCHEMA)
    stored_hits = []
    for block_idx, block in enumerate(_iter_item_blocks(items, block_chars)):
        if block_idx:
            stored_hits.append(
                store(
                    docs.select(document_key(), F.explode(block_matches).alias("match"))
                )
            )
        matcher = PigeonholeMatcher(block, error_percent, min_item_chars)
        block_matches = arrays.map_texts(matcher.search, F.col("text"), _MATCHES_SCHEMA)

    matched_df = docs.select(
        document_key(), F.struct("*").alias("row"), block_matches.alias("last")
    )
    matches = F.col("last")
    if stored_hits:
        hits_df = (
            union_all(stored_hits)
            .groupBy("document")
            .agg(F.collect_set("match").alias("earlier"))
        )
        matched_df = matched_df.join(store(hits_df), "document", "left")
        matches = F.concat(F.coalesce("earlier", F.array()), "last")
    return matched_df.select(
        "row", F.sort_array(F.array_distinct(matches)).alias("matches")
    )


def _iter_item_blocks(
    items: DataFrame, block_chars: int
) -> Iterator[list[tuple[int, str]]]:
    block, char_count = [], 0
    non_null_items = items.filter(F.col("text").isNotNull()).select(
        "item_id", F.make_valid_utf8("text")
    )
    for item_id, text in non_null_items.toLocalIterator():
        if block and char_count + len(text) > block_chars:
            yield block
            block, char_count = [], 0
        block.append((item_id, text))
        char_count += len(text)
    if block:
        yield block


class PigeonholeMatcher:
    """Finds approximate matches for one block of benchmark items."""

    def __init__(
        self, items: list[tuple[int, str]], error_percent: int, min_item_chars: int
    ):
        self._fold = arrays.CachedCharacterMap(_normalize_character)
        code_points, offsets = self._normalised(
            pa.array([text for _, text in items], pa.string())
        )
        texts = [
            arrays.code_points_to_text(code_points[start:end]).strip()
            for start, end in pairwise(offsets)
        ]
        self._items = [
            (item_id, text, len(text) * error_percent // 100)
            for (item_id, _), text in zip(items, texts)
            if len(text) >= max(min_item_chars, 1)
        ]
        self._short_items = _WholeWordMatcher(
            (item_id, text)
            for (item_id, _), text in zip(items, texts)
            if 0 < len(text) < min_item_chars
        )

        groups = []
        masks = []
        piece_occurrences = defaultdict(list)
        for item_idx, (_, text, max_edits) in enumerate(self._items):
            for piece_bounds in _split_into_piece_groups(len(text), max_edits + 1):
                for start, end in pairwise(piece_bounds):
                    piece_occurrences[text[start:end]].append(
                        (len(groups), end - piece_bounds[0])
                    )
                pattern = text[piece_bounds[0] : piece_bounds[-1]][:_WORD_BITS]
                groups.append(
                    (
                        item_idx,
                        len(text),
                        piece_bounds[0],
                        len(pattern),
                        len(piece_bounds) - 2,
                    )
                )
                masks.append(
                    _build_position_masks(
                        ord(character) % _SYMBOLS for character in pattern
                    )
                )
        self._groups = np.array(groups, np.int64)
        self._masks = np.array(
            [[mask.get(symbol, 0) for symbol in range(_SYMBOLS)] for mask in masks],
            np.uint64,
        )
        self._uses = np.array(
            [entry for entries in piece_occurrences.values() for entry in entries],
            np.int64,
        )
        self._first_use = arrays.lengths_to_offsets(
            [len(entries) for entries in piece_occurrences.values()]
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_idx, piece in enumerate(piece_occurrences):
            self._automaton.add_word(piece, piece_idx)
        self._automaton.make_automaton()

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the matching item IDs and their minimum edit distances for each text."""
        code_points, offsets = self._normalised(texts)
        batch_text = arrays.code_points_to_text(code_points)
        candidates = set()
        for group_ids, starts, hit_ends in self._piece_hits(batch_text):
            item_idx, item_length, group_offset, width, max_group_edits = self._groups[
                group_ids
            ].T
            is_candidate = (
                _compute_distance_lower_bounds(
                    self._masks,
                    group_ids,
                    width,
                    code_points,
                    starts - max_group_edits,
                    width + 2 * max_group_edits,
                )
                <= max_group_edits
            )
            rows = np.searchsorted(offsets, hit_ends, "right") - 1
            # Bucket estimated start positions by item length so hits in the same bucket are verified once.
            bucket_start = (starts - group_offset) // item_length * item_length
            candidates.update(
                zip(
                    rows[is_candidate].tolist(),
                    item_idx[is_candidate].tolist(),
                    bucket_start[is_candidate].tolist(),
                )
            )

        min_distances: list[dict[int, int]] = [{} for _ in range(len(texts))]
        for row, item_idx, bucket_start in candidates:
            _, pattern, max_edits = self._items[item_idx]
            start = max(bucket_start - max_edits, offsets[row])
            end = min(bucket_start + 2 * len(pattern) + max_edits, offsets[row + 1])
            if (
                distance := substring_distance(pattern, batch_text[start:end])
            ) <= min_distances[row].get(item_idx, max_edits):
                min_distances[row][item_idx] = distance
        results = [
            [
                (self._items[item_idx][0], distance)
                for item_idx, distance in distances.items()
            ]
            for distances in min_distances
        ]
        for matches, (start, end) in zip(results, pairwise(offsets)):
            matches.extend(
                (item_id, 0)
                for item_id in self._short_items.search(batch_text[start:end])
            )
        return pa.array(results, _MATCHES_ARROW_TYPE)

    def _normalised(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        code_points, offsets = arrays.flatten_code_points(texts)
        normalized = self._fold(code_points)
        repeated_spaces = (
            np.flatnonzero((normalized[1:] == ord(" ")) & (normalized[:-1] == ord(" ")))
            + 1
        )
        return np.delete(normalized, repeated_spaces), offsets - np.searchsorted(
            repeated_spaces, offsets
        )

    def _piece_hits(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of exact piece hits as (group IDs, estimated group starts, hit ends)."""
        for hits in batched(
            self._automaton.iter(text) if self._items else (), _HIT_BATCH_SIZE
        ):
            ends, piece_ids = np.array(hits).T
            counts = self._first_use[piece_ids + 1] - self._first_use[piece_ids]
            for chunk in arrays.bounded_slices(counts, _HIT_BATCH_SIZE):
                group_ids, end_offsets = self._uses[
                    arrays.concat_ranges(
                        self._first_use[piece_ids[chunk]], counts[chunk]
                    )
                ].T
                hit_ends = np.repeat(ends[chunk], counts[chunk])
                yield group_ids, hit_ends + 1 - end_offsets, hit_ends


class _WholeWordMatcher:
    """Finds exact matches of normalized items on word boundaries in normalized text."""

    def __init__(self, items: Iterable[tuple[int, str]]):
        ids_by_pattern = defaultdict(list)
        for item_id, text in items:
            ids_by_pattern[
                f"{_word_boundary(text[0])}{text}{_word_boundary(text[-1])}"
            ].append(item_id)
        self._ids = list(ids_by_pattern.values())
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_idx, pattern in enumerate(ids_by_pattern):
            self._automaton.add_word(pattern, pattern_idx)
        self._automaton.make_automaton()

    def search(self, text: str) -> list[int]:
        """Return the IDs of the items found in `text`."""
        matched_indices = (
            {pattern_idx for _, pattern_idx in self._automaton.iter(f" {text} ")}
            if self._ids
            else ()
        )
        return [
            item_id
            for pattern_idx in matched_indices
            for item_id in self._ids[pattern_idx]
        ]


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from a non-empty `pattern` of any length to a substring of `text`."""
    masks = _build_position_masks(pattern)
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for character in text:
        v_pos, v_neg, h_pos, h_neg = _myers_step(
            masks.get(character, 0), v_pos & full_mask, v_neg & full_mask
        )
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
    return min_distance


def _compute_distance_lower_bounds(
    masks: np.ndarray,
    pattern_ids: np.ndarray,
    pattern_lengths: np.ndarray,
    code_points: np.ndarray,
    starts: np.ndarray,
    spans: np.ndarray,
) -> np.ndarray:
    """Compute a lower bound on `substring_distance` per pattern and window. Patterns must fit a machine word."""
    v_pos = np.full(len(starts), ~np.uint64(0))
    v_neg = np.zeros(len(starts), np.uint64)
    min_distance = distance = pattern_lengths.astype(np.uint64)
    last_bit = distance - 1
    mask_offsets = pattern_ids * _SYMBOLS
    for step in range(spans.max()):
        match_mask = masks.take(
            mask_offsets + code_points.take(starts + step, mode="clip") % _SYMBOLS
        )
        v_pos, v_neg, h_pos, h_neg = _myers_step(match_mask, v_pos, v_neg)
        distance = distance + (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        min_distance = np.minimum(min_distance, distance)
    return min_distance


def _myers_step[Bits: (int, np.ndarray)](
    match_mask: Bits, v_pos: Bits, v_neg: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Advance the edit distance matrix one column and return the vertical and horizontal +1/-1 delta bit vectors."""
    diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
    h_pos = v_neg | ~(diag_zero | v_pos)
    h_neg = v_pos & diag_zero
    return (
        (h_neg << 1) | ~(diag_zero | (h_pos << 1)),
        (h_pos << 1) & diag_zero,
        h_pos,
        h_neg,
    )


def _build_position_masks[Symbol](pattern: Iterable[Symbol]) -> dict[Symbol, int]:
    masks: dict[Symbol, int] = {}
    for position, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << position
    return masks


def _split_into_piece_groups(length: int, pieces: int) -> list[list[int]]:
    """Return the boundaries of near-equal pieces, in balanced groups that fit a machine word if the pieces do."""
    piece_bounds = [length * i // pieces for i in range(pieces + 1)]
    pieces_per_group = min(
        _PIECES_PER_GROUP, max(1, _WORD_BITS // -(-length // pieces))
    )
    num_groups = -(-pieces // pieces_per_group)
    group_bounds = [pieces * i // num_groups for i in range(num_groups + 1)]
    return [piece_bounds[first : last + 1] for first, last in pairwise(group_bounds)]


def _word_boundary(character: str) -> str:
    return "" if unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS) else " "


def _normalize_character(character: str) -> int:
    return ord(character.lower()[0] if character.isalnum() else " ")
