"""Build the denormalized extract of imported vegetables, fruit and their preparations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import months_between
from quayside.functions.numbers import null_to_zero
from quayside.operators.attempts import ATTEMPT_ORDER
from quayside.operators.columns import union_all
from quayside.operators.dedup import first_per_key
from quayside.plans import countries, tariff, trade_answers
from quayside.plans.exports import TOTAL_TYPE
from quayside.plans.trade_answers import REQUEST_KEY

# The first and last month that the extract covers by default.
PERIOD = (date(2016, 1, 1), date(2026, 7, 1))


def filter_in_scope(
    responses: DataFrame, codes: DataFrame, period: tuple[date, date]
) -> DataFrame:
    """Return the import responses for the given master `codes` within `period`."""
    in_period = F.col("period_date").between(*period)
    import_responses = trade_answers.filter_by_run_kind(responses, "import").filter(
        in_period
    )
    return import_responses.join(codes, "hs_11_code", "left_semi")


def find_pending_import_requests(
    responses: DataFrame, codes: DataFrame, period: tuple[date, date] = PERIOD
) -> DataFrame:
    """Return the combinations of month and code that have no successful import response yet."""
    requests = trade_answers.build_requests(codes, months_between(*period))
    return trade_answers.find_pending_trade_requests(
        requests, filter_in_scope(responses, codes, period)
    )


def build_import_extract(
    validated_responses: DataFrame, partners: DataFrame, codes: DataFrame
) -> DataFrame:
    """Extract the rows with trade activity from each request's first valid response.

    Rows are enriched with country and tariff descriptions, and null strings become empty strings.
    """
    first_valid_responses = first_per_key(
        validated_responses.filter("is_good"), REQUEST_KEY, ATTEMPT_ORDER
    )
    return (
        trade_answers.extract_response_rows(first_valid_responses)
        .filter(trade_answers.has_trade())
        .drop("country_name_th", "country_name_en", "unit_code")
        .join(
            partners.select("country_code", *countries.DESCRIPTION_COLUMNS),
            "country_code",
            "left",
        )
        .join(codes.select(tariff.DESCRIPTION), "hs_11_code")
        .select(
            "response_id",
            "row_no",
            "period_date",
            F.year("period_date").alias("period_year"),
            F.month("period_date").alias("period_month"),
            "country_code",
            *countries.DESCRIPTION_COLUMNS,
            *tariff.DESCRIPTION,
            "quantity",
            "value_usd",
            F.col("value_thb").alias("value_baht"),
        )
        .fillna("")
    )


def compute_trade_balance(
    export_dataset: DataFrame, import_extract: DataFrame
) -> DataFrame:
    """Compute exports, imports and the trade balance per year, tariff heading and partner country."""

    def select_flow(df: DataFrame, year_column: str, flow: str) -> DataFrame:
        value = F.col("value_usd").alias(flow)
        return df.select(
            F.col(year_column).alias("trade_year"), "hs_4_code", "country_code", value
        )

    flows = ["export", "import"]
    combined = union_all(
        [
            select_flow(export_dataset, "export_year", "export"),
            select_flow(import_extract, "period_year", "import"),
        ]
    )
    return (
        combined.groupBy("trade_year", "hs_4_code", "country_code")
        .agg(
            *(F.count(flow).alias(f"{flow}_rows") for flow in flows),
            *(
                null_to_zero(F.sum(flow), TOTAL_TYPE).alias(f"{flow}_usd")
                for flow in flows
            ),
        )
        .withColumn(
            "balance_usd", (F.col("export_usd") - F.col("import_usd")).cast(TOTAL_TYPE)
        )
    )
