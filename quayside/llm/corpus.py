"""Shared DataFrame and column helpers for the corpus operators. All data processing stays in the JVM."""

import os
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.scratch import materialize

WHITE_SPACE = " \t\n\v\f\r"

_MATERIALIZATION_FLAGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
)

# Prefilter one side of a join before the shuffle, using a runtime Bloom filter of the keys that pass
# a comparison predicate on the other side. The filter is fixed at 8 MB, so its false positive rate
# keeps rising beyond eight million keys. It is skipped for tables large enough to saturate it.
BLOOM_FILTER_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "8g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "8000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": "8000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "64000000",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` in `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def store(df: DataFrame, extra_conf: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize `df` with skew join optimization enabled, regardless of the session config.

    By default Spark does not split a skewed join key if the next step groups by it. Shuffle file
    cleanup is also enabled, since those files are not needed once the table is written.
    `extra_conf` supplies additional overrides for the duration of the write.
    """
    conf = df.sparkSession.conf
    overrides = {**dict.fromkeys(_MATERIALIZATION_FLAGS, "true"), **(extra_conf or {})}
    original_conf = {key: conf.get(key) for key in overrides}
    for key, value in overrides.items():
        conf.set(key, value)
    try:
        return materialize(df)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a side that grows with the corpus is never broadcast and the plan is stable."""
    return df.hint("merge")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build `document`, a null-safe join key that distinguishes different texts with the same id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select the `document` key and pack all columns into a `row` struct to avoid name collisions in joins."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of once per element inside an array lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def sequence_from_one(stop: Column) -> Column:
    """Return the integers from 1 to `stop` inclusive, or an empty array if `stop` is less than 1."""
    return F.when(stop >= 1, F.sequence(F.lit(1), stop)).otherwise(
        F.array().cast("array<int>")
    )


def words(text: Column) -> Column:
    """Split the text into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITE_SPACE}]+"), 0)


def lines(text: Column) -> Column:
    """Split the text on line feeds, keeping empty lines."""
    return F.split(text, "\n")


def strip_whitespace(line: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(line, F.lit(WHITE_SPACE))


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the 1-based `line_numbers`, or return the text unchanged if the array is null."""

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_numbers = F.array_except(
            sequence_from_one(F.size(all_lines)), line_numbers
        )
        return F.array_join(
            F.transform(
                remaining_numbers, lambda number: F.element_at(all_lines, number)
            ),
            "\n",
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        let(lines(text), join_remaining_lines)
    )
