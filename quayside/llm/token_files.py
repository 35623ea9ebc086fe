"""Read and write a corpus as flat files of token ids that can be memory-mapped for training.

A dataset is a folder containing a Parquet `manifest` and little-endian files for each shard in `shards`:

    <name>.tokens    concatenated token ids of its documents; uint16, or uint32 for larger vocabularies
    <name>.offsets   uint64: each document's start offset in `.tokens`, followed by the final end offset
    <name>.doc_ids   int64: document ids; documents with a null id come last and have no entry

The manifest columns are `shard` (the sort key), `name`, `dtype`, `n_docs`, `n_tokens` and `base` (the
token count of all preceding shards). Each task attempt writes to unique file names and the manifest is
committed last, so files from failed or speculative attempts are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.filesystem import Location
from quayside.llm import arrays, flat_files
from quayside.llm.byte_level import ByteLevelEncoder
from quayside.llm.corpus import store, text_or_empty
from quayside.scratch import frees_scratch

_SHARD_BITS = 20
_PARTITIONS_PER_GROUP = 1024


@frees_scratch
def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: ByteLevelEncoder,
    *,
    end_id: int,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize each full text, append `end_id`, and write the tokens in ascending `doc_id` order.

    Texts are range-partitioned by `doc_id` in a single shuffle, then encoded and streamed into shards of
    about `shard_tokens` tokens. Null and empty texts produce only `end_id`. Null ids sort last, ties on
    id are broken by text hash, and duplicate rows are preserved. Empty input produces an empty manifest.
    `folder` must be accessible to all executors and must not already contain a dataset.
    """
    target = Location(docs.sparkSession, folder)
    if (target / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files.")
    if not 0 <= end_id < 1 << 31:
        raise ValueError("end_id must be a non-negative 32-bit integer.")
    shard_folder = (target / "shards").uri
    dtype = "<u2" if max(encoder.id_count - 1, end_id) < 1 << 16 else "<u4"

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        shard_id = TaskContext.get().partitionId() << _SHARD_BITS
        tokens_in_shard = 0
        for batch in batches:
            for row_slice in arrays.bounded_slices(
                arrays.byte_lengths(batch["text"]), arrays.SLICE_BYTES
            ):
                token_ids, offsets = arrays.flatten_lists(
                    encoder.encode(batch["text"][row_slice])
                )
                terminated_ids = np.insert(token_ids, offsets[1:], end_id).astype(dtype)
                yield shard_id, batch["doc_id"][row_slice], terminated_ids, np.diff(
                    offsets
                ) + 1
                tokens_in_shard += len(terminated_ids)
                if tokens_in_shard >= shard_tokens:
                    shard_id, tokens_in_shard = shard_id + 1, 0

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, chunks in groupby(
            encode_batches(batches), key=lambda chunk: chunk[0]
        ):
            name = f"{shard_id:012x}-{uuid.uuid4().hex}"
            counts = _write_shard(
                f"{shard_folder}/{name}", (chunk[1:] for chunk in chunks)
            )
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, "name": name, "dtype": dtype, **counts}]
            )

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    shards = (
        docs.select(
            F.col("doc_id").cast("long"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_shards,
            "shard long, name string, dtype string, n_docs long, n_tokens long",
        )
    )
    _with_shard_offsets(store(shards)).write.parquet((target / "manifest").path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `packed_ids`.

    `packed_ids` holds the token ids, including the end id, as little-endian uint32 regardless of file dtype.
    """
    shard_folder = (Location(spark, folder) / "shards").uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            yield from _read_shard(
                f"{shard_folder}/{shard['name']}", shard["dtype"], shard["base"]
            )

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartitionByRange(max(manifest.count(), 1), "shard").mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, packed_ids binary"
    )


def _with_shard_offsets(shards: DataFrame) -> DataFrame:
    """Add `base` using a two-level prefix sum of `n_tokens`, so no single task holds the full shard list."""
    grouped = shards.withColumn(
        "group", F.floor(F.shiftright("shard", _SHARD_BITS) / _PARTITIONS_PER_GROUP)
    )
    group_totals = grouped.groupBy("group").agg(F.sum("n_tokens").alias("total"))
    group_offset = F.sum("total").over(Window.orderBy("group")) - F.col("total")
    offset_in_group = F.sum("n_tokens").over(
        Window.partitionBy("group").orderBy("shard")
    ) - F.col("n_tokens")
    return grouped.join(
        group_totals.select("group", group_offset.alias("before")), "group"
    ).select(*shards.columns, (F.col("before") + offset_in_group).alias("base"))


def _write_shard(
    path_prefix: str, chunks: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]]
) -> dict[str, int]:
    n_docs = n_tokens = 0
    with (
        flat_files.create(f"{path_prefix}.tokens") as token_file,
        flat_files.create(f"{path_prefix}.offsets") as offset_file,
        flat_files.create(f"{path_prefix}.doc_ids") as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8").tobytes())
        for doc_ids, tokens, lengths in chunks:
            token_file.write(tokens.tobytes())
            offset_file.write((n_tokens + np.cumsum(lengths)).astype("<u8").tobytes())
            id_file.write(doc_ids.drop_null().to_numpy().astype("<i8").tobytes())
            n_docs, n_tokens = n_docs + len(lengths), n_tokens + len(tokens)
    return {"n_docs": n_docs, "n_tokens": n_tokens}


def _read_shard(
    path_prefix: str, dtype: str, base_offset: int
) -> Iterator[pa.RecordBatch]:
    tokens = flat_files.map_file(f"{path_prefix}.tokens", dtype)
    offsets = flat_files.map_file(f"{path_prefix}.offsets", "<u8").view(np.int64)
    non_null_ids = pa.array(flat_files.map_file(f"{path_prefix}.doc_ids", "<i8"))
    doc_ids = pa.concat_arrays(
        [non_null_ids, pa.nulls(len(offsets) - 1 - len(non_null_ids), pa.int64())]
    )
    for row_slice in arrays.bounded_slices(np.diff(offsets), arrays.SLICE_BYTES):
        bounds = offsets[row_slice.start : row_slice.stop + 1]
        token_bytes = tokens[bounds[0] : bounds[-1]].astype("<u4").view(np.uint8)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[row_slice],
                "start": base_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "packed_ids": arrays.to_binary_array(
                    token_bytes, 4 * (bounds - bounds[0])
                ).cast(pa.binary()),
            }
        )
