"""Parse landed price service responses: HTML pages, JSON fallbacks and catalogue listings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import (
    format_buddhist_date,
    truncate_to_month,
    parse_loose_date,
    parse_thai_date,
)
from quayside.functions.html_tables import cell_texts, extract_table_rows
from quayside.functions.numbers import midpoint, remove_commas
from quayside.functions.text import lookup_value, null_to_empty
from quayside.operators.attempts import (
    RESPONSE_ROW_ORDER,
    ATTEMPT_ORDER,
    failure_message,
    last_good,
    find_pending_requests,
    summarize_attempts,
)
from quayside.operators.columns import union_all, with_columns_no_pushdown
from quayside.operators.dedup import last_per_key
from quayside.operators.json_documents import (
    explode_with_row_number,
    starts_with_bracket,
    with_parsed_json,
)
from quayside.plans.prices import (
    KEY,
    PRICE_TYPE,
    PRICE_COLUMNS,
    product_key,
    to_price,
    with_normalized_range,
)
from quayside.scratch import materialize

REQUEST_KEY = ["product_id", "from_date", "to_date"]

# The catalogue's product types: 1 is retail, 2 is wholesale.
CATEGORY_BY_TYPE = {1: "ขายปลีก", 2: "ขายส่ง"}
SNAPSHOT_HEADERS = {"price_date": "date", "unit_name": "unit"}

_MIN_PAGE_BYTES = 100
_PAGE_CELL_COUNT = 7
_API_DOCUMENT_SCHEMA = """struct<
    product_id: string, product_name: string, category_name: string, group_name: string,
    unit: string, price_list: array<struct<date: string, price_min: string, price_max: string>>>"""
_LINEAGE_COLUMNS = [*ATTEMPT_ORDER, "requested_id", "from_date", "to_date"]


def validate_responses(responses: DataFrame) -> DataFrame:
    """Validate price responses, adding `is_good`, `error_msg` and the `page` or `document` payload.

    A response without a date range cannot be matched to a request and is always invalid.
    """
    is_page = F.col("endpoint") == "page"
    is_http_ok = F.col("http_status") == 200
    has_date_range = F.col("from_date").isNotNull() & F.col("to_date").isNotNull()
    json_text = F.when(
        ~is_page & is_http_ok & starts_with_bracket("body", "{"), F.col("body")
    )
    page = F.when(is_page & (F.octet_length("body") >= _MIN_PAGE_BYTES), F.col("body"))
    is_valid = F.coalesce(
        has_date_range & is_http_ok & (page.isNotNull() | F.col("is_json")),
        F.lit(False),
    )
    error_reason = (
        F.when(~has_date_range, "No date range")
        .when(is_page, "Page too short")
        .otherwise("Invalid JSON")
    )
    price_responses = responses.filter(F.col("endpoint").isin("page", "api"))
    return with_parsed_json(price_responses, json_text, _API_DOCUMENT_SCHEMA).select(
        *ATTEMPT_ORDER,
        "endpoint",
        F.col("subject_id").alias("product_id"),
        "from_date",
        "to_date",
        is_valid.alias("is_good"),
        F.when(~is_valid, failure_message(error_reason)).alias("error_msg"),
        page.alias("page"),
        "document",
    )


def summarize_fetch_status(
    validated_responses: DataFrame, *aggregates: Column
) -> DataFrame:
    """Summarize each request's status across retries and fallback, identifying its last valid response."""
    response_aggs = map(last_good, ("response_id", "endpoint"))
    status = summarize_attempts(
        validated_responses.dropna(subset=REQUEST_KEY),
        REQUEST_KEY,
        *response_aggs,
        *aggregates,
    )
    return status.withColumnRenamed("error_msg", "error_detail")


def extract_page_rows(validated_responses: DataFrame) -> DataFrame:
    """Parse the table rows of valid pages, skipping headers and undated rows and keeping prices as reported."""
    html_rows = _select_valid_responses(validated_responses, "page").select(
        *_LINEAGE_COLUMNS,
        "product_id",
        F.posexplode(extract_table_rows("page")).alias("row_no", "markup"),
    )
    split_rows = with_columns_no_pushdown(
        html_rows.filter(F.col("row_no") > 0), cells=cell_texts("markup")
    )
    date_text, category, name, unit, min_text, max_text, avg_text = (
        remove_commas(F.get("cells", index)) for index in range(_PAGE_CELL_COUNT)
    )
    parsed_rows = with_columns_no_pushdown(
        split_rows.filter(F.size("cells") >= _PAGE_CELL_COUNT),
        price_date=parse_thai_date(date_text),
        category_name=category,
        product_name=name,
        unit_name=unit,
        price_min=to_price(min_text),
        price_max=to_price(max_text),
        price_avg=to_price(avg_text),
    )
    fallback_avg = midpoint(F.col("price_min"), F.col("price_max")).cast(PRICE_TYPE)
    return (
        parsed_rows.dropna(subset=["price_date"])
        .withColumn("price_avg", F.coalesce("price_avg", fallback_avg))
        .drop("markup", "cells")
    )


def extract_api_rows(validated_responses: DataFrame) -> DataFrame:
    """Explode each valid JSON document's price list into rows with the document's product attributes."""
    document = F.col("document")
    price_lists = _select_valid_responses(validated_responses, "api").select(
        *_LINEAGE_COLUMNS,
        F.coalesce(document["product_id"], "product_id").alias("product_id"),
        null_to_empty(document["product_name"]).alias("product_name"),
        null_to_empty(document["category_name"]).alias("category_name"),
        null_to_empty(document["group_name"]).alias("group_name"),
        null_to_empty(document["unit"]).alias("unit_name"),
        document["price_list"].alias("elements"),
    )
    return (
        explode_with_row_number(price_lists, "elements")
        .withColumns(
            {
                "price_date": parse_loose_date("element.date"),
                "price_min": to_price("element.price_min"),
                "price_max": to_price("element.price_max"),
            }
        )
        .drop("element")
    )


def extract_fetched_rows(validated_responses: DataFrame) -> DataFrame:
    """Union the page and API rows, flagging their source with `is_page`."""
    page_rows = extract_page_rows(validated_responses)
    api_rows = extract_api_rows(validated_responses)
    return union_all(
        [
            page_rows.withColumn("is_page", F.lit(True)),
            api_rows.withColumn("is_page", F.lit(False)),
        ]
    )


def build_snapshot_rows(fetched_rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Deduplicate `extract_fetched_rows` output per requested month, keeping prices as reported.

    A page row's empty name or category is filled from the `catalogue`; failing that, the category
    is inferred from the product ID. Remaining empty strings become null.
    """
    product_lookup = catalogue.select(
        "product_id", F.struct("product_name", "category_name").alias("listed")
    )
    fallbacks = {
        "product_name": F.col("listed.product_name"),
        "category_name": F.coalesce(
            "listed.category_name",
            lookup_value(_infer_product_type(), CATEGORY_BY_TYPE),
        ),
    }

    def normalize_text(name: str) -> Column:
        filled = F.when(
            F.col("is_page") & (null_to_empty(name) == ""), fallbacks.get(name)
        ).otherwise(F.col(name))
        return F.nullif(filled, F.lit("")).alias(name)

    text_columns = map(
        normalize_text,
        ("product_id", "product_name", "category_name", "group_name", "unit_name"),
    )
    return (
        fetched_rows.join(product_lookup, "product_id", "left")
        .select(
            truncate_to_month("from_date").alias("snapshot_month"),
            "price_date",
            *text_columns,
            *PRICE_COLUMNS,
        )
        .distinct()
    )


def build_daily_prices(fetched_rows: DataFrame) -> DataFrame:
    """Return the latest fetched price range per day and product, with its source row's lineage columns."""
    keyed_rows = fetched_rows.withColumn(
        "product_id", product_key("product_id")
    ).dropna(subset=KEY)
    price_ranges = keyed_rows.select(
        *KEY, "price_min", "price_max", *RESPONSE_ROW_ORDER
    )
    return with_normalized_range(last_per_key(price_ranges, KEY, RESPONSE_ROW_ORDER))


def portal_map(responses: DataFrame) -> DataFrame:
    """Map each product to the group and type of its latest catalogue listing."""
    type_responses = responses.filter(
        F.col("subject_id").isin(*map(str, CATEGORY_BY_TYPE))
    )
    groups = last_per_key(
        _parse_listings(type_responses, "groups", "group"),
        ["group_id"],
        RESPONSE_ROW_ORDER,
    )
    group_lookup = groups.select(
        "group_id", "group_name", F.col("subject_id").cast("int").alias("type_id")
    )
    product_listings = (
        _parse_listings(responses, "products", "product")
        .withColumnRenamed("subject_id", "group_id")
        .join(materialize(group_lookup), "group_id")
    )
    return last_per_key(product_listings, ["product_id"], RESPONSE_ROW_ORDER).select(
        "product_id",
        "product_name",
        "type_id",
        lookup_value("type_id", CATEGORY_BY_TYPE).alias("category_name"),
        "group_id",
        "group_name",
    )


def request_plan(
    products: DataFrame,
    catalogue: DataFrame,
    fetch_status: DataFrame,
    from_date: date,
    to_date: date,
    *,
    resume: bool = True,
) -> DataFrame:
    """Build the portal request parameters for each product; `resume` skips completed requests.

    For products missing from the `catalogue`, the type and group are inferred from the product ID.
    """
    requests = products.select(
        "product_id",
        F.lit(from_date).alias("from_date"),
        F.lit(to_date).alias("to_date"),
    )
    request_status = fetch_status.withColumnRenamed("error_detail", "error_msg")
    effective_status = (
        request_status if resume else request_status.filter(F.col("status") == "FAILED")
    )
    inferred_group = F.concat(F.substring("product_id", 1, 3), F.lit("000"))
    return (
        find_pending_requests(requests, effective_status, REQUEST_KEY)
        .join(
            catalogue.select("product_id", "type_id", "group_id"), "product_id", "left"
        )
        .select(
            *REQUEST_KEY,
            F.coalesce("type_id", _infer_product_type()).alias("type_id"),
            F.coalesce("group_id", inferred_group).alias("group_id"),
            F.col("type_id").isNotNull().alias("is_mapped"),
            format_buddhist_date("from_date").alias("from_text"),
            format_buddhist_date("to_date").alias("to_text"),
            (F.col("failed_attempts") > 0).alias("failed_before"),
        )
    )


def _infer_product_type() -> Column:
    return F.when(F.col("product_id").startswith("P"), 1).otherwise(2)


def _select_valid_responses(validated_responses: DataFrame, endpoint: str) -> DataFrame:
    valid_responses = validated_responses.filter(
        (F.col("endpoint") == endpoint) & F.col("is_good")
    )
    return valid_responses.withColumn("requested_id", F.col("product_id"))


def _parse_listings(responses: DataFrame, endpoint: str, entity: str) -> DataFrame:
    ok_responses = responses.filter(
        (F.col("endpoint") == endpoint) & (F.col("http_status") == 200)
    )
    listings = with_parsed_json(
        ok_responses.filter(starts_with_bracket("body", "[")),
        F.col("body"),
        f"array<struct<{entity}_id: string, {entity}_name: string>>",
    )
    return (
        explode_with_row_number(listings, "document")
        .select(*RESPONSE_ROW_ORDER, "subject_id", "element.*")
        .dropna(subset=[f"{entity}_id"])
    )
