"""Exact substring deduplication (Lee et al., 2022) using sharded suffix arrays.

Identical windows have the same anchor (minimizer): the minimum hash of their n-grams. Texts are split
into overlapping pieces whose windows share an anchor, and pieces are sharded by anchor, so all
occurrences of a window land in the same shard. Within a shard, a window is a duplicate if its suffix
has a long enough common prefix with an adjacent entry in the suffix array, which `induced_sort` builds
in external memory.

Two lossless optimizations keep shards small. Pieces are counted and deduplicated by anchor and digest,
and an anchor is suffix-sorted only if it has several distinct pieces, at least one of which occurs just
once. Skewed anchors that still exceed the shard size are split again using longer n-grams, up to the
full window.

A passage of many short words can fall below the byte threshold for removal. To flag these too, texts are
split the same way into word-level windows, which are compared by 64-bit hash.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quayside.llm import arrays
from quayside.llm.corpus import (
    document_key,
    let,
    hint_shuffle_join,
    store,
    text_or_empty,
)
from quayside.llm.induced_sort import SENTINEL, iter_sorted_suffixes
from quayside.llm.spilling import SpillingArray, SpillingQueue, Workspace
from quayside.scratch import frees_scratch, create_scratch_folder

MIN_BYTES = 400

_PIECE_KEY_COLUMNS = ["anchor", "digest"]
_CUTS_SCHEMA = "array<struct<start: int, length: int, anchor: long, digest: long>>"
# Number of n-grams per window at each split level.
_GRAMS_PER_WINDOW = (256, 16, 1)
_CHUNK_BYTES = 1 << 16
# Small shards sort fastest, but Spark cannot track millions of shuffle partitions.
_SHARDS_PER_TASK = 32
_HASH_BASE = 0x9E3779B97F4A7C15


@frees_scratch
def remove_repeats(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_BYTES,
    passage_words: int | None = None,
    shard_bytes: int = 4 << 20,
    batch: int = Workspace.batch,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes and matches never cross document boundaries. Duplicates are
    detected on the original input and all occurrences are removed, including overlapping ones and those
    within a single document. Returns one row per document: `doc_id`, `n_bytes`, `n_removed`, `n_spans`,
    the maximal removed `spans` as [`start`, `end`) ranges, and `kept`, the remaining bytes, which may
    contain partial UTF-8 characters.

    If `passage_words` is set, a `shares_passage` column flags documents that share that many consecutive
    words with another document (one with a different id or text), regardless of byte length. Words are
    split on ASCII whitespace and are case-sensitive. This does not affect what is removed.

    Null and empty texts have zero bytes, and null ids pass through. Duplicate rows count as ordinary
    duplicates and each produces an output row. Other columns are dropped. `shard_bytes` and `batch` (the
    number of suffixes a task holds in memory) do not affect results. Tasks spill to the shared folder.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be positive.")
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("data"))
    spans = F.coalesce("spans", F.array())
    n_removed = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    repeated_spans = _find_repeated_spans(texts, min_bytes, shard_bytes, batch)
    annotated = texts.join(hint_shuffle_join(repeated_spans), "document", "left")
    flag_columns = []
    if passage_words is not None:
        flagged_docs = _find_docs_with_shared_passages(texts, passage_words).withColumn(
            "shares", F.lit(True)
        )
        annotated = annotated.join(hint_shuffle_join(flagged_docs), "document", "left")
        flag_columns = [F.col("shares").isNotNull().alias("shares_passage")]
    return annotated.select(
        "document.doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        spans.alias("spans"),
        F.when(F.size(spans) > 0, _remove_spans(F.col("data"), spans))
        .otherwise(F.col("data"))
        .alias("kept"),
        *flag_columns,
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, shard_bytes: int, batch: int
) -> DataFrame:
    spark = texts.sparkSession
    occurrences, pieces, anchors_to_sort = _build_pieces(texts, window, shard_bytes)
    total_bytes = anchors_to_sort.agg(F.sum("bytes")).first()[0] or 0
    n_tasks, shards_per_task = plan_shard_layout(
        total_bytes, shard_bytes, spark.sparkContext.defaultParallelism
    )
    space = Workspace(create_scratch_folder(spark).uri, batch)

    representatives = pieces.join(
        hint_shuffle_join(anchors_to_sort), "anchor", "left_semi"
    ).select(*_PIECE_KEY_COLUMNS, "example.*", "length")
    suffix_matches = (
        store(
            _with_document_bytes(representatives, texts).select(
                *_PIECE_KEY_COLUMNS, "data"
            )
        )
        .repartition(n_tasks, "anchor")
        .withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards_per_task)))
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_sort_shards, window, space),
            "anchor long, digest long, first int, end int",
        )
    )
    duplicate_pieces = pieces.filter(F.col("copies") > 1).select(
        *_PIECE_KEY_COLUMNS, F.lit(0).alias("first"), F.col("length").alias("end")
    )
    repeats = store(
        store(suffix_matches)
        .join(hint_shuffle_join(duplicate_pieces), _PIECE_KEY_COLUMNS, "left_anti")
        .unionByName(duplicate_pieces)
    )

    span = F.struct(
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("end")).alias("end"),
    )
    doc_spans = (
        occurrences.join(hint_shuffle_join(repeats), _PIECE_KEY_COLUMNS)
        .groupBy("document")
        .agg(F.collect_set(span).alias("spans"))
    )
    return store(
        doc_spans.select(
            "document", let(F.sort_array("spans"), _merge_spans).alias("spans")
        )
    )


def plan_shard_layout(
    total_bytes: int, shard_bytes: int, cores: int
) -> tuple[int, int]:
    """Return the number of tasks and shards per task needed to sort `total_bytes`."""
    n_shards = max(1, -(-total_bytes // shard_bytes))
    n_tasks = max(cores, -(-n_shards // _SHARDS_PER_TASK))
    return n_tasks, -(-n_shards // n_tasks)


@frees_scratch
def _build_pieces(
    texts: DataFrame, window: int, shard_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the occurrences of pieces with a shared anchor, the distinct pieces, and the anchors to sort."""
    first_level, *finer_levels = (
        min(grams, -(-2 * window // 3)) for grams in _GRAMS_PER_WINDOW
    )
    occurrences = _split_on_shared_anchors(
        texts.withColumn("start", F.lit(0)), cut_pieces, window, first_level
    )
    while True:
        pieces = store(
            occurrences.groupBy(*_PIECE_KEY_COLUMNS, "length").agg(
                F.count("*").alias("copies"),
                F.min(F.struct("document", "start")).alias("example"),
            )
        )
        needs_sort = (F.count("*") > 1) & (F.min("copies") == 1)
        anchor_stats = pieces.groupBy("anchor").agg(
            needs_sort.alias("undecided"), F.sum("length").alias("bytes")
        )
        anchors_to_sort = store(
            anchor_stats.filter("undecided").select("anchor", "bytes")
        )
        skewed_anchors = anchors_to_sort.filter(F.col("bytes") > shard_bytes)
        if not finer_levels or skewed_anchors.isEmpty():
            return occurrences, pieces, anchors_to_sort
        skewed_pieces = _with_document_bytes(
            occurrences.join(hint_shuffle_join(skewed_anchors), "anchor", "left_semi"),
            texts,
        )
        resplit_pieces = _split_on_shared_anchors(
            skewed_pieces, cut_pieces, window, finer_levels.pop(0)
        )
        occurrences = store(
            occurrences.join(
                hint_shuffle_join(skewed_anchors), "anchor", "left_anti"
            ).unionByName(resplit_pieces)
        )


@frees_scratch
def _split_on_shared_anchors(
    sources: DataFrame, cut: Callable[..., pa.Array], window: int, grams: int
) -> DataFrame:
    """Split `data`, located at offset `start` in `document`, and keep the pieces whose anchor is not unique."""
    pieces = arrays.map_bytes(
        partial(cut, window=window, grams=grams), F.col("data"), _CUTS_SCHEMA
    )
    occurrences = store(
        sources.select(
            "document", F.col("start").alias("origin"), F.inline(pieces)
        ).select(
            "document",
            (F.col("origin") + F.col("start")).alias("start"),
            "length",
            *_PIECE_KEY_COLUMNS,
        )
    )
    shared_anchors = store(
        occurrences.groupBy("anchor")
        .count()
        .filter(F.col("count") > 1)
        .select("anchor")
    )
    return store(
        occurrences.join(hint_shuffle_join(shared_anchors), "anchor", "left_semi")
    )


def cut_pieces(values: pa.Array, window: int, grams: int) -> pa.Array:
    """Split each value so that every window is in exactly one piece and no piece has duplicate windows."""
    data, offsets = arrays.flatten_bytes(values)
    powers = np.cumprod(np.full(_CHUNK_BYTES + window, _HASH_BASE, np.uint64))
    inverses = np.cumprod(
        np.full(len(powers), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    ) * np.uint64(_HASH_BASE)
    boundaries = np.union1d(offsets, offsets - window + 1)

    chunk_pieces = [np.empty((3, 0), np.int64)]
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_BYTES):
        chunk = data[chunk_start : chunk_start + _CHUNK_BYTES + window - 1]
        gram_size = window - grams + 1
        prefix_sums = np.cumulative_sum(
            chunk * powers[: len(chunk)], include_initial=True
        )
        hashes = (prefix_sums[gram_size:] - prefix_sums[:-gram_size]) * inverses[
            : len(prefix_sums) - gram_size
        ]
        anchors = _sliding_window_min(hashes, grams)
        split_mask = arrays.run_start_mask(anchors)
        # Also split when the anchor leaves the window: in periodic text an identical n-gram replaces it.
        split_mask[1:] |= hashes[: len(anchors) - 1] == anchors[:-1]
        split_mask[
            boundaries[
                (boundaries >= chunk_start)
                & (boundaries < chunk_start + len(split_mask))
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(split_mask)
        lengths = np.diff(starts, append=len(split_mask)) + window - 1
        chunk_pieces.append(
            np.array([chunk_start + starts, lengths, anchors[starts].view(np.int64)])
        )

    pieces = np.concatenate(chunk_pieces, axis=1)
    rows = np.searchsorted(offsets, pieces[0], "right") - 1
    in_bounds = pieces[0] + pieces[1] <= offsets[rows + 1]
    (starts, lengths, anchors), view = pieces[:, in_bounds], memoryview(data)
    digests = [
        xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]
    piece_structs = arrays.to_struct_array(
        start=(starts - offsets[rows[in_bounds]]).astype(np.int32),
        length=lengths.astype(np.int32),
        anchor=anchors,
        digest=np.array(digests, np.uint64).view(np.int64),
    )
    return arrays.to_list_array(piece_structs, np.searchsorted(starts, offsets))


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _with_document_bytes(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each occurrence's bytes as `data`, returning it once per matching document row in `texts`."""
    doc_pieces = occurrences.groupBy("document").agg(
        F.collect_set(F.struct("start", "length", *_PIECE_KEY_COLUMNS)).alias("wanted")
    )

    def extract_pieces(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda piece: piece.withField(
                "data", F.substring(data, piece["start"] + 1, piece["length"])
            ),
        )

    return texts.join(hint_shuffle_join(store(doc_pieces)), "document").select(
        "document", F.inline(let(F.col("data"), extract_pieces))
    )


def _sort_shards(
    window: int, space: Workspace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply `_sort_shard` to each shard in `batches`, which must be sorted by `shard`."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [
                *np.flatnonzero(arrays.run_start_mask(batch["shard"].to_numpy())),
                len(batch),
            ]
        )
    )
    for _, shard_batches in groupby(
        slices, key=lambda batch_slice: batch_slice["shard"][0].as_py()
    ):
        yield from _sort_shard(window, space, shard_batches)


def _sort_shard(
    window: int, space: Workspace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort a shard and yield the [`first`, `end`) ranges of each piece covered by duplicate windows."""
    columns = [
        SpillingArray(space, dtype)
        for dtype in (np.uint16, np.int64, np.int64, np.int64)
    ]
    n_symbols = 0
    for batch in batches:
        data, offsets = arrays.flatten_bytes(batch["data"])
        symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], SENTINEL)
        starts = n_symbols + offsets[:-1] + np.arange(len(batch))
        for column, values in zip(
            columns,
            (symbols, starts, batch["anchor"].to_numpy(), batch["digest"].to_numpy()),
        ):
            column.append(values)
        n_symbols += len(symbols)
    text, starts, anchors, digests = (column.finish() for column in columns)

    match_queue = SpillingQueue(space, np.int64)
    previous_position = [0]
    for positions, lcp in iter_sorted_suffixes(text, space):
        matches_previous = lcp >= window
        matches_adjacent = np.append(matches_previous, False) | np.append(
            False, matches_previous
        )
        match_queue.push(
            np.sort(np.append(previous_position, positions)[matches_adjacent])
        )
        previous_position = positions[-1:]

    while match_queue:
        (positions,) = match_queue.pop()
        piece_indices = np.searchsorted(starts, positions, "right") - 1
        is_run_start = arrays.run_start_mask(piece_indices) | (
            np.diff(positions, prepend=0) > 1
        )
        run_starts = positions[is_run_start]
        run_ends = positions[np.roll(is_run_start, -1)]
        piece_indices = piece_indices[is_run_start]
        yield pa.record_batch(
            {
                "anchor": anchors[piece_indices],
                "digest": digests[piece_indices],
                "first": (run_starts - starts[piece_indices]).astype(np.int32),
                "end": (run_ends - starts[piece_indices] + window).astype(np.int32),
            }
        )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. No two share a window, so sorting by start also sorts by end."""
    first_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            F.get(spans, i - 1)["end"] < span["start"], F.lit(True)
        ),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            span["end"] < F.get(spans, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract_gaps(doc_bytes: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(doc_bytes))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(doc_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    # Only strings can be concatenated in linear time; casting between binary and string preserves the bytes.
    return F.concat_ws("", let(data, extract_gaps)).cast("binary")


@frees_scratch
def _find_docs_with_shared_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return each `document` that shares `window` consecutive words with another document.

    Most are found by matching whole pieces. For the remaining documents, the distinct pieces under their
    anchors are compared window by window.
    """
    occurrences = _split_on_shared_anchors(
        texts.withColumn("start", F.lit(0)), _cut_passages, window, -(-3 * window // 4)
    )
    matched_docs = store(_find_docs_with_shared_key(occurrences, _PIECE_KEY_COLUMNS))
    unresolved_anchors = store(
        occurrences.join(hint_shuffle_join(matched_docs), "document", "left_anti")
        .select("anchor")
        .distinct()
    )
    representatives = (
        occurrences.join(hint_shuffle_join(unresolved_anchors), "anchor", "left_semi")
        .groupBy(*_PIECE_KEY_COLUMNS)
        .agg(F.min(F.struct("document", "start", "length")).alias("example"))
        .select(*_PIECE_KEY_COLUMNS, "example.*")
    )
    hashes = arrays.map_bytes(
        partial(_hash_passages, window=window), F.col("data"), "array<long>"
    )
    passages = store(
        _with_document_bytes(representatives, texts).select(
            "document", F.explode(hashes).alias("passage")
        )
    )
    return store(
        matched_docs.union(_find_docs_with_shared_key(passages, ["passage"])).distinct()
    )


def _find_docs_with_shared_key(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return each `document` that matches another document on `key_columns`."""
    key_stats = df.groupBy(*key_columns).agg(
        (F.min("document") != F.max("document")).alias("several")
    )
    shared_keys = store(key_stats.filter("several").select(*key_columns))
    return (
        df.join(hint_shuffle_join(shared_keys), key_columns, "left_semi")
        .select("document")
        .distinct()
    )


def _cut_passages(values: pa.Array, window: int, grams: int) -> pa.Array:
    """Split like `cut_pieces`, but with word-level windows. Starts and lengths are still in bytes."""
    words = _WordIndex(values)
    gram_size = window - grams + 1
    start_indices, offsets = words.windows(window)
    hashes = words.run_hashes(np.arange(len(words.starts) - gram_size + 1), gram_size)
    anchors = _sliding_window_min(hashes, grams)[start_indices]
    split_mask = arrays.run_start_mask(anchors, arrays.row_indices(np.diff(offsets)))
    split_mask[1:] |= hashes[start_indices[:-1]] == anchors[:-1]
    split_indices = np.flatnonzero(split_mask)
    start_indices = start_indices[split_indices]
    word_counts = np.diff(split_indices, append=len(split_mask)) + window - 1
    piece_structs = arrays.to_struct_array(
        start=words.starts[start_indices].astype(np.int32),
        length=(
            words.ends[start_indices + word_counts - 1] - words.starts[start_indices]
        ).astype(np.int32),
        anchor=anchors[split_indices],
        digest=words.run_hashes(start_indices, word_counts),
    )
    return arrays.to_list_array(piece_structs, np.searchsorted(split_indices, offsets))


def _hash_passages(values: pa.Array, window: int) -> pa.Array:
    """Hash every sequence of `window` consecutive words in each value."""
    words = _WordIndex(values)
    start_indices, offsets = words.windows(window)
    return arrays.to_list_array(words.run_hashes(start_indices, window), offsets)


class _WordIndex:
    """Index of words, numbered across all binary values. `starts` and `ends` are per-value byte offsets."""

    def __init__(self, values: pa.Array):
        data, offsets = arrays.flatten_bytes(values)
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        is_boundary = np.append(arrays.run_start_mask(is_space), True)
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
        ends = np.flatnonzero(is_boundary[1:] & ~is_space) + 1
        self._offsets = np.searchsorted(starts, offsets)
        base_offsets = np.repeat(offsets[:-1], np.diff(self._offsets))
        self.starts = starts - base_offsets
        self.ends = ends - base_offsets

        encoded = arrays.to_binary_array(
            data[~is_space], arrays.lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        hashes = arrays.mix64(
            arrays.hash_rows(*arrays.flatten_bytes(encoded.dictionary))
        )[encoded.indices.to_numpy()]
        powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.cumulative_sum(hashes * powers, include_initial=True)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every `width`-word window in each value, as a ragged array."""
        counts = np.maximum(np.diff(self._offsets) - width + 1, 0)
        return arrays.concat_ranges(
            self._offsets[:-1], counts
        ), arrays.lengths_to_offsets(counts)

    def run_hashes(
        self, start_indices: np.ndarray, word_counts: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit hash of the `word_counts` words starting at each of `start_indices`."""
        return (
            (self._sums[start_indices + word_counts] - self._sums[start_indices])
            * self._inverses[start_indices]
        ).view(np.int64)
