"""Streaming tests for out-of-order data, input split across micro-batches and mid-batch failures."""

import os
from datetime import date, datetime
from functools import partial

from quayside.sources.landing import stream_landed
from quayside.streaming import customs, fx, prices, trade
from quayside.warehouse import schemas
from tests.answers import (
    make_port_deliveries,
    make_port_line,
    price_page,
    make_trade_response,
)
from tests.support import (
    make_df,
    collect_rows,
    stopped_before_commit_of,
    write_csv,
    write_parquet,
)

MONTH, CODE = date(2026, 8, 1), "07031000000"


def run_stream_with_restarts(
    spark, folder, source_table, batches, start_query, failing_table
):
    """Write each batch to the landing folder and resume the stream.

    The last file is backdated, and its batch is interrupted once before committing to `failing_table`.
    """
    for batch_number, rows in enumerate(batches, 1):
        path = folder / f"landed/{batch_number}.parquet"
        write_parquet(path, source_table, rows)
        stream = stream_landed(spark, str(folder / "landed"), source_table)
        if batch_number == len(batches):
            os.utime(path, (1, 1))
            with stopped_before_commit_of(failing_table):
                start_query(stream).awaitTermination()
        start_query(stream).awaitTermination()


def test_monthly_rate_takes_precedence_over_late_arriving_recent_rate(
    spark, warehouse, tmp_path
):
    def make_fx_line(line_id, file_kind, currency_code, rate):
        metadata = {"line_id": line_id, "file_kind": file_kind, "file_name": file_kind}
        return {
            **metadata,
            "date_text": "1/8/2026",
            "currency_id": currency_code,
            "selling_text": rate,
        }

    warehouse[schemas.CURRENCIES].upsert(
        make_df(spark, "currency_code string", [("USD",), ("JPY",)])
    )
    batches = [
        [
            make_fx_line(1, "monthly", "USD", "33"),
            make_fx_line(2, "monthly", "XXX", "1"),
        ],
        [
            make_fx_line(3, "recent", "USD", "30"),
            make_fx_line(4, "recent", "JPY", "22"),
        ],
    ]
    log = warehouse[schemas.FX_LOG]
    run_stream_with_restarts(
        spark, tmp_path, "fx_lines", batches, partial(fx.upsert_rates, warehouse), log
    )
    assert collect_rows(warehouse[schemas.RATES], "currency_code", "selling") == [
        ("JPY", 22),
        ("USD", 33),
    ]
    assert collect_rows(log, "total_rows", "unknown_codes") == [(1, "XXX"), (2, "")]


def test_each_streamed_rate_file_is_parsed_with_its_own_header(
    spark, warehouse, tmp_path
):
    warehouse[schemas.CURRENCIES].upsert(
        make_df(spark, "currency_code string", [("USD",)])
    )
    files = {
        "2026 09.csv": [["Date", "สกุลเงิน", "ขาย"], ["1/8/2026", "USD", 34]],
        "2026 08.csv": [
            ["ขาย", "Date", "สกุลเงิน"],
            [33, "1/8/2026", "USD"],
            [32, "2/8/2026", "USD"],
        ],
    }
    for name, rows in files.items():
        write_csv(tmp_path / "rates" / name, rows)
        fx.upsert_rate_files(warehouse, str(tmp_path / "rates")).awaitTermination()
    assert collect_rows(warehouse[schemas.RATES], "selling") == [(32,), (34,)]


def test_late_arriving_older_price_page_only_inserts_missing_rows(
    spark, warehouse, tmp_path
):
    batches = [
        [price_page(5, "P1", [(1, 30, 10)])],
        [
            price_page(2, "p1", [(1, 1, 1), (2, 4, 4)]),
            price_page(3, "P1", [(1, 7, 7)], status=500),
        ],
    ]
    facts = warehouse[schemas.DAILY_PRICES]
    start_query = partial(prices.upsert_prices, warehouse)
    run_stream_with_restarts(
        spark, tmp_path, "price_responses", batches, start_query, facts
    )
    assert collect_rows(facts, "response_id", "price_min", "price_avg") == [
        (2, 4, 4),
        (5, 10, 20),
    ]
    assert collect_rows(warehouse[schemas.FAILED_PRICE_RESPONSES], "response_id") == [
        (3,)
    ]


def test_late_arriving_older_export_response_only_inserts_missing_rows(
    spark, warehouse, tmp_path
):
    batches = [
        [make_trade_response(6, "import", MONTH, CODE, {"US": 9})],
        [make_trade_response(5, "retry", MONTH, CODE, {"US": 0})],
        [
            make_trade_response(2, "monthly", MONTH, CODE, {"US": 1, "JP": 2}),
            make_trade_response(3, "monthly", MONTH, CODE, {"US": 7}, status=500),
        ],
    ]
    failures = warehouse[schemas.FAILED_EXPORT_RESPONSES]
    start_query = partial(trade.upsert_exports, warehouse)
    run_stream_with_restarts(
        spark, tmp_path, "trade_responses", batches, start_query, failures
    )
    facts = collect_rows(
        warehouse[schemas.FOOD_EXPORTS], "country_code", "quantity", "response_id"
    )
    assert facts == [("JP", 2, 2), ("US", 0, 5)]
    assert collect_rows(failures, "response_id", "error_msg") == [(3, "HTTP 500")]


def test_late_responses_are_counted_once_in_their_event_time_hour(
    spark, warehouse, tmp_path
):
    def make_responses(minutes, status):
        return [
            make_trade_response(minute, "monthly", MONTH, CODE, {}, status)
            for minute in minutes
        ]

    batches = [make_responses([59, 60 * 24 * 9], 200), make_responses(range(10), 429)]
    hourly_health = warehouse[schemas.FETCH_HEALTH]
    run_stream_with_restarts(
        spark,
        tmp_path,
        "trade_responses",
        batches,
        partial(trade.watch_health, warehouse),
        hourly_health,
    )
    assert collect_rows(
        hourly_health, "hour_start", "responses", "rate_limited", "is_alert"
    ) == [
        (datetime(2026, 9, 1), 11, 10, True),
        (datetime(2026, 9, 10), 1, 0, False),
    ]


def test_delivery_restates_full_year_once_its_second_month_arrives(
    spark, warehouse, tmp_path
):
    files, lines = make_port_deliveries(
        {
            1: ("old", [make_port_line(1, 1), make_port_line(3, 3)]),
            2: (
                "new",
                [make_port_line(1, 10), make_port_line(1, 10), make_port_line(2, 20)],
            ),
            3: ("April", [make_port_line(4, 40)]),
        }
    )
    batches = [[lines[1], lines[2], lines[5]], [lines[0]], [lines[3], lines[4]]]
    start_query = partial(
        customs.restate_facts, warehouse, make_df(spark, "customs_files", files)
    )
    totals = warehouse[schemas.CONTROL_TOTALS]
    run_stream_with_restarts(
        spark, tmp_path, "customs_lines", batches, start_query, totals
    )
    facts = collect_rows(
        warehouse[schemas.TRADE_FACTS_BY_BREAKDOWN["port"]], "period_month", "value_thb"
    )
    assert facts == [(1, 10), (1, 10), (2, 20), (4, 40)]
    nonempty_totals = totals.read().filter("fact_rows > 0")
    assert collect_rows(nonempty_totals, "file_id", "fact_rows", "total_value_thb") == [
        (2, 1, 20),
        (2, 2, 20),
        (3, 1, 40),
    ]
