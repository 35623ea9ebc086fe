"""Load daily prices from a stream of landed pages and fallback responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.attempts import RESPONSE_ROW_ORDER
from quayside.plans import price_answers
from quayside.streaming import batches
from quayside.warehouse import Warehouse
from quayside.warehouse.loading import load_facts
from quayside.warehouse.schemas import DAILY_PRICES, FAILED_PRICE_RESPONSES


def upsert_prices(
    warehouse: Warehouse, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts daily prices and quarantines failed responses."""

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        facts_df = price_answers.build_daily_prices(
            price_answers.extract_fetched_rows(batch_df)
        )
        load_facts(warehouse[DAILY_PRICES], facts_df, version=RESPONSE_ROW_ORDER)
        warehouse[FAILED_PRICE_RESPONSES].append(
            batch_df.filter(~F.col("is_good")), batch_label
        )

    validated_df = price_answers.validate_responses(responses)
    return batches.start(
        warehouse, "prices", validated_df, write_batch, interval=interval
    )
