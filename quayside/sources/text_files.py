"""Number text file lines and assemble them into CSV records, processing file splits in parallel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.csv_records import has_unpaired_quote, count_delimiters
from quayside.operators.ranking import with_preceding_max, with_position
from quayside.scratch import materialize

_ROW_IN_TASK_BITS = 33
_SPLIT_KEY = ["file_id", "split_start"]
# Bin lines and spans into blocks of 2^6 lines so the range join runs as an equi-join.
_BLOCK_BITS = 6


def scanned_path() -> Column:
    """Return the URI of each row's source file, with Spark's URL encoding removed."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def scan_lines(text_df: DataFrame) -> DataFrame:
    """Select `path`, `split_start`, `line_text` and a `row` index that increments within each split."""
    return text_df.select(
        scanned_path().alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id()
        .bitwiseAND((1 << _ROW_IN_TASK_BITS) - 1)
        .alias("row"),
        F.col("value").alias("line_text"),
    )


def number_lines(scanned_df: DataFrame) -> DataFrame:
    """Return `file_id`, a one-based `line_no` and `line_text`, reading the input only once.

    Expects the output of `scan_lines` with a `file_id` column added.
    """
    lines_df = materialize(scanned_df.select(*_SPLIT_KEY, "row", "line_text"))
    offsets_df = materialize(
        lines_df.groupBy(_SPLIT_KEY).agg(_line_no_offset("file_id").alias("shift"))
    )
    return lines_df.join(offsets_df, _SPLIT_KEY).select(
        "file_id", (F.col("row") + F.col("shift")).alias("line_no"), "line_text"
    )


def get_header_lines(lines_df: DataFrame) -> DataFrame:
    """Return each file's first line as `header_line`, given the output of `number_lines`."""
    return materialize(
        lines_df.filter(F.col("line_no") == 1).select(
            "file_id", F.col("line_text").alias("header_line")
        )
    )


def compute_file_hashes(scanned_df: DataFrame) -> DataFrame:
    """Compute an order-sensitive `file_hash` per `path` from `scan_lines`, shuffling one row per split.

    Each split aggregates its line hashes into a sum, a row-weighted sum and an XOR of row-rotated
    hashes. All three can be adjusted to absolute line numbers afterwards, so the result is
    independent of split boundaries. The hash detects changes but is not cryptographically secure.
    """
    line_hash = F.xxhash64("line_text")
    sum_type = "decimal(38,0)"
    split_hashes_df = scanned_df.groupBy("path", "split_start").agg(
        _line_no_offset("path").alias("shift"),
        F.sum(line_hash.cast(sum_type)).alias("plain"),
        F.sum(line_hash.cast(sum_type) * F.col("row")).alias("weighted"),
        F.bit_xor(_rotate_left(line_hash, "row")).alias("rotated"),
    )
    weighted_sum = F.col("weighted") + F.col("shift") * F.col("plain")
    checksums = (
        F.sum("plain"),
        F.sum(weighted_sum),
        F.bit_xor(_rotate_left(F.col("rotated"), "shift")),
    )
    return split_hashes_df.groupBy("path").agg(
        F.md5(F.concat_ws(":", *checksums)).alias("file_hash")
    )


def assemble_csv_records(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Assemble the non-header lines from `number_lines` into CSV records, each with a `line_count`.

    In file order, a line that ends inside quotes is concatenated with all lines through the closing
    one, at any distance, provided the result has as many cells as the header. Otherwise it remains
    a single-line record and does not affect how subsequent lines are parsed.
    """
    body_df = lines_df.filter(F.col("line_no") > 1).withColumn(
        "line_count", F.lit(1).cast("long")
    )
    unpaired_df = materialize(body_df.filter(has_unpaired_quote("line_text")))
    if unpaired_df.isEmpty():
        return body_df
    spans_df = _drop_overlapping_spans(
        _filter_valid_spans(_find_closed_spans(unpaired_df, headers_df), body_df)
    )
    ordered_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    multiline_df = (
        _range_join_spans(body_df, spans_df, "inner")
        .groupBy("file_id", F.col("first").alias("line_no"))
        .agg(
            F.array_join(ordered_lines, "\n").alias("line_text"),
            F.count("*").alias("line_count"),
        )
    )
    return _range_join_spans(body_df, spans_df, "left_anti").unionByName(multiline_df)


def _find_closed_spans(unpaired_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Find spans where one line opens a quoted cell and the next line with an unpaired quote closes it.

    `position` indexes the lines with an unpaired quote. `missing` is the number of delimiters the
    inner lines must contain to match the header.
    """
    opening_line = F.struct(
        "line_no", count_delimiters("line_text", ends_quoted=True).alias("commas")
    )
    closing_delimiters = count_delimiters("line_text", starts_quoted=True)
    boundaries_df = unpaired_df.select(
        "file_id",
        "line_no",
        opening_line.alias("opening"),
        closing_delimiters.alias("commas"),
    )
    numbered_df = materialize(with_position(boundaries_df, ["file_id"], "line_no"))
    missing_delimiters = F.col("wanted") - F.col("before.commas") - F.col("commas")
    return materialize(
        with_preceding_max(
            numbered_df, ["file_id"], "line_no", "before", F.col("opening")
        )
        .join(
            headers_df.select(
                "file_id", count_delimiters("header_line").alias("wanted")
            ),
            "file_id",
        )
        .withColumns(
            {
                "first": F.col("before.line_no"),
                "last": F.col("line_no"),
                "missing": missing_delimiters,
            }
        )
        .filter(F.col("missing") >= 0)
        .select("file_id", "position", "first", "last", "missing")
    )


def _filter_valid_spans(spans_df: DataFrame, body_df: DataFrame) -> DataFrame:
    """Keep spans whose inner lines are well formed and contain the expected number of delimiters.

    Lines are validated individually, so the text of an invalid span is never collected.
    """
    is_inner = (F.col("line_no") > F.col("first")) & (F.col("line_no") < F.col("last"))
    inner_delimiters = F.when(
        is_inner, count_delimiters("line_text", starts_quoted=True, ends_quoted=True)
    ).otherwise(0)
    return materialize(
        _range_join_spans(body_df, spans_df, "inner")
        .withColumn("commas", inner_delimiters)
        .groupBy(spans_df.columns)
        .agg(
            F.sum("commas").alias("found"),
            F.bool_and(F.isnotnull("commas")).alias("all_fit"),
        )
        .filter(F.col("all_fit") & (F.col("found") == F.col("missing")))
    )


def _drop_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Keep every other span in each chain of overlapping spans, as a sequential parser would.

    Spans overlap when one line can both close a span and open the next.
    """
    position = F.col("position")
    with_previous_df = with_preceding_max(
        spans_df, ["file_id"], "position", "previous", position
    )
    new_chain_start = F.when(~F.col("previous").eqNullSafe(position - 1), position)
    chains_df = with_preceding_max(
        with_previous_df, ["file_id"], "position", "chain_start", new_chain_start
    )
    is_even_offset = (position - F.coalesce(new_chain_start, "chain_start")) % 2 == 0
    return materialize(
        chains_df.filter(is_even_offset).select("file_id", "first", "last")
    )


def _range_join_spans(lines_df: DataFrame, spans_df: DataFrame, how: str) -> DataFrame:
    blocks = F.sequence(
        F.shiftright("first", _BLOCK_BITS), F.shiftright("last", _BLOCK_BITS)
    )
    span_blocks_df = spans_df.withColumnRenamed("file_id", "span_file").withColumn(
        "block", F.explode(blocks)
    )
    same_block = (F.col("file_id") == F.col("span_file")) & (
        F.shiftright("line_no", _BLOCK_BITS) == F.col("block")
    )
    return lines_df.join(
        span_blocks_df,
        same_block & F.col("line_no").between(F.col("first"), F.col("last")),
        how,
    )


def _line_no_offset(file_col: str) -> Column:
    """Build a per-split aggregate for the offset that converts `row` to a line number in the file."""
    return F.sum(F.count("*")).over(
        Window.partitionBy(file_col).orderBy("split_start")
    ) - F.max("row")


def _rotate_left(bits: Column, shift_col: str) -> Column:
    shift = F.pmod(shift_col, F.lit(64)).cast("int")
    return F.call_function("shiftleft", bits, shift).bitwiseOR(
        F.call_function("shiftrightunsigned", bits, 64 - shift)
    )
