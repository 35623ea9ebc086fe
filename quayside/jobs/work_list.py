"""Jobs that list the pending trade service requests for the fetcher."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import months_between
from quayside.functions.numbers import null_to_zero
from quayside.jobs.exports import get_next_month, get_target_codes
from quayside.operators.attempts import has_failed
from quayside.operators.columns import union_all
from quayside.plans import exports, imports, tariff, trade_answers
from quayside.plans.trade_answers import REQUEST_KEY, build_requests
from quayside.warehouse import Warehouse
from quayside.warehouse.schemas import TARIFF_CODES, TRADE_ATTEMPTS, WORK_LIST

WORK_KINDS = ("monthly", "retry", "backfill", "import")


def get_pending_requests(warehouse: Warehouse) -> DataFrame:
    """Return each pending request with its first matching `work_kind`, using only stored tables.

    Includes all target codes for the month after the latest stored month (even if already fetched),
    exports whose attempts all failed, and backfill and import requests with no successful response.
    """
    codes = warehouse[TARIFF_CODES].read()
    produce_codes = tariff.filter_by_chapters(codes, tariff.PRODUCE_CHAPTERS)
    planned_requests = {
        ("export", "monthly"): build_requests(
            get_target_codes(warehouse), [get_next_month(warehouse)]
        ),
        ("export", "backfill"): exports.build_backfill_requests(codes),
        ("import", "import"): build_requests(
            produce_codes, months_between(*imports.PERIOD)
        ),
    }
    tagged_requests = (
        requests.select(
            F.lit(flow).alias("flow"), *REQUEST_KEY, F.lit(kind).alias("plan")
        )
        for (flow, kind), requests in planned_requests.items()
    )
    work_kind = (
        F.when(F.col("is_monthly"), "monthly")
        .when(has_failed() & (F.col("flow") == "export"), "retry")
        .when(has_failed() | F.col("status").isNull(), F.col("plan"))
    )
    return (
        union_all(
            [
                *tagged_requests,
                trade_answers.summarize_fetch_status(warehouse[TRADE_ATTEMPTS].read()),
            ]
        )
        .groupBy("flow", *REQUEST_KEY)
        .agg(
            F.bool_or(F.col("plan") == "monthly").alias("is_monthly"),
            null_to_zero(F.max("failed_attempts")).alias("failed_attempts"),
            *(F.max(name).alias(name) for name in ("plan", "status", "error_msg")),
        )
        .select(
            "flow",
            *REQUEST_KEY,
            work_kind.alias("work_kind"),
            trade_answers.query_key(),
            "failed_attempts",
            "error_msg",
        )
        .dropna(subset=["work_kind"])
    )


def write(warehouse: Warehouse, output: Warehouse, kind: str | None = None) -> None:
    """Overwrite the CSV work list in `output` with `get_pending_requests`, optionally filtered by `kind`."""
    if kind not in (None, *WORK_KINDS):
        raise ValueError(f"kind must be one of {WORK_KINDS}, not {kind!r}")
    requests = get_pending_requests(warehouse)
    output[WORK_LIST].replace(
        requests.filter(F.col("work_kind") == kind) if kind else requests
    )
