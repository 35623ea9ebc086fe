"""Build the currency dimension and daily rates in baht from exchange-rate files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import parse_date
from quayside.functions.numbers import to_decimal, to_integer, remove_commas
from quayside.functions.text import (
    SPACE,
    blank_to_null,
    clean_text,
    lookup_value,
    trimmed,
)
from quayside.operators.columns import union_all, with_columns_no_pushdown
from quayside.operators.dedup import first_occurrences, first_per_key, last_per_key
from quayside.operators.integrity import load_coverage_aggs, with_membership_flag
from quayside.operators.reshape import pivot_first

KEY = ["rate_date", "currency_code"]
RATES = ["buying_sight_bill", "buying_transfer", "selling"]
# Deduplication keeps the last row in this order. Long-format history rows are null here and sort first.
VERSION_ORDER = ["is_monthly", "file_name", "line_id"]

# Maps each label in the long-format history file to its rate column.
RATE_BY_LABEL = {
    "ซื้อตั๋วเงิน": "buying_sight_bill",
    "ซื้อเงินโอน": "buying_transfer",
    "ซื้อเงินโอน 1/": "buying_transfer",
    "ซื้อ": "buying_transfer",
    "ขาย": "selling",
}
WIDE_RATE_COLUMNS = ["sight_text", "transfer_text", "selling_text"]

# Match the unit note and trailing code in a label like "country : name (1,000 name) (ABC)".
_LEADING_SPACE_PATTERN = f"(?<!{SPACE}){SPACE}*+"
_UNIT_NOTE_PATTERN = _LEADING_SPACE_PATTERN + r"\(([0-9๐-๙,]++)[^)]++\)"
_TRAILING_CODE_PATTERN = _LEADING_SPACE_PATTERN + r"\([A-Z]{3}\)\z"


def filter_by_file_kind(lines: DataFrame, *kinds: str) -> DataFrame:
    """Filter lines to the given file kinds: `history`, `recent` or `monthly`."""
    return lines.filter(F.col("file_kind").isin(*kinds))


def build_currency_dim(lines: DataFrame) -> DataFrame:
    """Parse each currency's country, name and quoting unit from its first label in the history."""
    labels = with_columns_no_pushdown(
        first_occurrences(
            filter_by_file_kind(lines, "history"),
            ["currency_id", "currency_label"],
            "line_id",
        ),
        currency_code=blank_to_null("currency_id"),
        label=clean_text("currency_label"),
    ).select("currency_code", "label", "line_id")
    label_parts = F.split("label", " : ")
    raw_name = trimmed(F.coalesce(F.get(label_parts, 1), "label"))
    multiplier = to_integer(
        remove_commas(F.regexp_extract(raw_name, _UNIT_NOTE_PATTERN, 1))
    )
    name = F.regexp_replace(
        F.regexp_replace(raw_name, _TRAILING_CODE_PATTERN, ""), _UNIT_NOTE_PATTERN, ""
    )
    return first_per_key(labels.dropna(), ["currency_code"], ["line_id"]).select(
        "currency_code",
        trimmed(label_parts[0]).alias("country_name"),
        trimmed(name).alias("currency_name"),
        F.greatest(multiplier, F.lit(1)).alias("unit_multiplier"),
    )


def parse_long(lines: DataFrame) -> DataFrame:
    """Parse history lines into date, code, `measure` and `value`; invalid values become null."""
    return with_columns_no_pushdown(
        filter_by_file_kind(lines, "history"),
        rate_date=parse_date("date_text", "m/d/y"),
        currency_code=blank_to_null("currency_id"),
        measure=lookup_value("type_label", RATE_BY_LABEL),
        value=_parse_rate("value_text"),
    ).select("line_id", *KEY, "measure", "value")


def parse_wide(lines: DataFrame) -> DataFrame:
    """Parse recent and monthly lines into date, code and rates; invalid values become null."""
    return with_columns_no_pushdown(
        filter_by_file_kind(lines, "recent", "monthly"),
        rate_date=parse_date("date_text", "d/m/y"),
        currency_code=blank_to_null("currency_id"),
        is_monthly=F.col("file_kind") == "monthly",
        **{
            rate: _parse_rate(source_column)
            for rate, source_column in zip(RATES, WIDE_RATE_COLUMNS)
        },
    ).select(*KEY, *RATES, *VERSION_ORDER)


def classify_lines(parsed_lines: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add an `outcome` column to `parse_wide` output: `dropped`, `unknown` (currency) or `loaded`."""
    outcome = (
        F.when(F.col("rate_date").isNull() | F.col("currency_code").isNull(), "dropped")
        .when(F.col("is_known"), "loaded")
        .otherwise("unknown")
    )
    flagged_lines = with_membership_flag(
        parsed_lines, currencies, ["currency_code"], "is_known"
    )
    return flagged_lines.withColumn("outcome", outcome).drop("is_known")


def select_accepted_rates(classified_lines: DataFrame) -> DataFrame:
    """Return the latest loaded line per date and currency."""
    return last_per_key(_select_loaded_lines(classified_lines), KEY, VERSION_ORDER)


def build_history_rates(lines: DataFrame) -> DataFrame:
    """Pivot the long-format history using each rate's first value, then upsert the recent file's rows."""
    return _select_latest_rates(_build_history_candidates(lines))


def build_daily_rates(lines: DataFrame, currencies: DataFrame) -> DataFrame:
    """Build the daily rates that result from loading the history followed by all monthly files."""
    monthly = _select_loaded_lines(
        classify_lines(parse_wide(filter_by_file_kind(lines, "monthly")), currencies)
    )
    return _select_latest_rates(union_all([_build_history_candidates(lines), monthly]))


def monthly_file_name() -> Column:
    """Return the source file name for rates from monthly files, otherwise null."""
    return F.when(F.col("is_monthly"), F.col("file_name"))


def line_count_aggs() -> list[Column]:
    """Return aggregates that summarize read, dropped, unknown and loaded lines in `classify_lines` output."""
    outcome = F.col("outcome")
    unknown_codes = F.collect_set(F.when(outcome == "unknown", F.col("currency_code")))
    return [
        F.count("*").alias("lines_read"),
        F.count_if(outcome == "dropped").alias("dropped_rows"),
        F.count_if(outcome == "unknown").alias("unknown_rows"),
        F.array_join(F.sort_array(unknown_codes), ",").alias("unknown_codes"),
        *load_coverage_aggs(F.when(outcome == "loaded", F.col("rate_date"))),
    ]


def summarize_unknown_currencies(classified_lines: DataFrame) -> DataFrame:
    """Report the rejected line count and date range for each code missing from the dimension."""
    return (
        classified_lines.filter(F.col("outcome") == "unknown")
        .groupBy("currency_code")
        .agg(
            F.count("*").alias("line_count"),
            F.min("rate_date").alias("first_date"),
            F.max("rate_date").alias("last_date"),
            F.min("file_name").alias("first_file"),
        )
    )


def _parse_rate(column_name: str) -> Column:
    return to_decimal(column_name, 12, 4)


def _select_loaded_lines(classified_lines: DataFrame) -> DataFrame:
    return classified_lines.filter(F.col("outcome") == "loaded").drop("outcome")


def _select_latest_rates(candidates: DataFrame) -> DataFrame:
    """Keep the latest row per key, treating recent lines as one file even if landed in several parts."""
    return last_per_key(candidates, KEY, ["is_monthly", monthly_file_name(), "line_id"])


def _build_history_candidates(lines: DataFrame) -> DataFrame:
    pivoted = pivot_first(parse_long(lines).dropna(subset=KEY), KEY, RATES, ["line_id"])
    return union_all(
        [pivoted, parse_wide(filter_by_file_kind(lines, "recent")).dropna(subset=KEY)]
    )
