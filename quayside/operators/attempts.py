"""Derive request statuses from a log of fetch attempts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ATTEMPT_ORDER = ("fetched_at", "response_id")
RESPONSE_ROW_ORDER = (*ATTEMPT_ORDER, "row_no")


def failure_message(invalid_body_message: Column | str) -> Column:
    """Return `error_text` or else a status-based message, using `invalid_body_message` for HTTP 200."""
    status = F.col("http_status")
    status_message = (
        F.when(status.isNull(), "No answer")
        .when(status == 200, invalid_body_message)
        .otherwise(F.concat(F.lit("HTTP "), status))
    )
    return F.coalesce("error_text", status_message)


def summarize_attempts(
    attempts: DataFrame, request_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate attempts to one row per request. Requires `is_good` and `error_msg` columns.

    `status` is `OK` if the first attempt succeeded, `RECOVERED` if only a retry did, and otherwise
    `FAILED`, with the last attempt's `error_msg`. Any extra `aggregates` are included as given.
    """
    is_success = F.col("is_good")
    attempt_order = F.struct(*ATTEMPT_ORDER)
    any_success = F.bool_or(is_success)
    status = (
        F.when(F.min_by(is_success, attempt_order), "OK")
        .when(any_success, "RECOVERED")
        .otherwise("FAILED")
    )
    return attempts.groupBy(*request_keys).agg(
        F.count("*").alias("attempts"),
        F.count_if(~is_success).alias("failed_attempts"),
        status.alias("status"),
        *aggregates,
        F.when(~any_success, F.max_by("error_msg", attempt_order)).alias("error_msg"),
    )


def last_good(column: str) -> Column:
    """Return an aggregate expression that selects `column` from a request's latest successful attempt."""
    return F.max_by(column, F.when(F.col("is_good"), F.struct(*ATTEMPT_ORDER))).alias(
        column
    )


def with_default_response_metadata(facts: DataFrame) -> DataFrame:
    """Add null response metadata to facts loaded from a file, so any fetched response sorts as newer."""
    return facts.withColumns(dict.fromkeys(RESPONSE_ROW_ORDER, F.lit(None)))


def has_failed() -> Column:
    """Return a predicate matching summarized requests with no successful attempt."""
    return F.col("status") == "FAILED"


def find_pending_requests(
    requests: DataFrame, attempt_summary: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Return unattempted or failed requests, with their `failed_attempts` count and latest `error_msg`."""
    outcomes = attempt_summary.select(
        *request_keys, "status", "failed_attempts", "error_msg"
    )
    return (
        requests.join(outcomes, list(request_keys), "left")
        .filter(F.col("status").isNull() | has_failed())
        .select(*requests.columns, "failed_attempts", "error_msg")
        .fillna({"failed_attempts": 0})
    )


def select_responses_to_process(
    responses: DataFrame, completed: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Return all responses for requests not in `completed` or with a response newer than `last_response_id`.

    The selection uses only ids and happens before any response body is parsed.
    """
    latest_ids = responses.groupBy(*request_keys).agg(
        F.max("response_id").alias("newest_id")
    )
    up_to_date = completed.join(latest_ids, list(request_keys)).filter(
        F.col("newest_id") <= F.col("last_response_id")
    )
    return responses.join(up_to_date, list(request_keys), "left_anti")
