"""Checksums of files that are stored as one row per line (`line_id`, `line_text`)."""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.ranking import with_position

_BLOCK_BITS = 12

Digest = Callable[[Column | str], Column]


def sha256(value: Column | str) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return F.sha2(value, 256)


def combined_digest(line_hash: Column, position_col: str, digest_fn: Digest) -> Column:
    """Aggregate each line's hash and unique position in the file into a single `file_hash`.

    Position-dependent hashes are combined with XOR (Bellare and Micciancio, 1997), so unlike a
    sequential checksum, a large file is hashed in parallel. It detects changes but is not tamper-proof.
    """
    hash_words = [
        F.bit_xor(F.xxhash64(F.lit(salt), line_hash, position_col)) for salt in range(2)
    ]
    return digest_fn(F.concat_ws(":", F.count("*"), *hash_words)).alias("file_hash")


def compute_landed_digests(df: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Compute SHA-256 content digests from landed cell values and row order, ignoring IDs and file names."""
    row_json = F.to_json(
        F.struct(*(name for name in df.columns if name not in ("line_id", *file_key)))
    )
    return compute_content_digests(
        df.withColumn("line_text", row_json), file_key, sha256
    )


def compute_content_digests(
    lines: DataFrame, file_key: Sequence[str], digest_fn: Digest
) -> DataFrame:
    """Compute a `file_hash` per file that depends only on line content and order.

    Numbering the lines shuffles only their hashes, never their text.
    """
    hashed = lines.select(
        *file_key, "line_id", F.unhex(digest_fn("line_text")).alias("line_hash")
    )
    numbered = with_position(hashed, file_key, "line_id")
    return numbered.groupBy(*file_key).agg(
        combined_digest(F.col("line_hash"), "position", digest_fn)
    )


def compute_file_checksums(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute line count, size, MD5 and SHA-256 per `file_id`, matching `md5sum` and `sha256sum`.

    A file consists of its `header_line` followed by its lines, each terminated by a line feed. Both
    algorithms need the bytes in sequence, so lines are sorted and concatenated into bounded blocks
    in parallel. Only the hashing is sequential, streaming over a file's blocks in constant memory.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "line_text")))
    blocks = lines.groupBy(
        "file_id", F.shiftright("line_id", _BLOCK_BITS).alias("block")
    ).agg(
        F.count("*").alias("lines"),
        F.array_join(sorted_lines["line_text"], "\n").alias("text"),
    )
    header_blocks = headers.select("file_id", F.col("header_line").alias("text"))

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (block for batch in batches for block in batch.to_pylist())
        for file_id, file_blocks in groupby(stream, key=lambda block: block["file_id"]):
            md5 = hashlib.md5(usedforsecurity=False)
            sha = hashlib.sha256()
            line_count = size = 0
            for block in file_blocks:
                content = (block["text"] or "").encode() + b"\n"
                md5.update(content)
                sha.update(content)
                line_count += block["lines"] or 0
                size += len(content)
            yield pa.record_batch(
                {
                    "file_id": [file_id],
                    "line_count": [line_count],
                    "size_bytes": [size],
                    "md5_hex": [md5.hexdigest()],
                    "sha256_hex": [sha.hexdigest()],
                }
            )

    return (
        blocks.unionByName(header_blocks, allowMissingColumns=True)
        .repartition("file_id")
        .sortWithinPartitions("file_id", F.asc_nulls_first("block"))
        .mapInArrow(
            hash_files,
            "file_id long, line_count long, size_bytes long, md5_hex string, sha256_hex string",
        )
    )
