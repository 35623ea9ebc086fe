"""Synthetic service responses and customs deliveries for batch and streaming tests."""

import json
from datetime import date, datetime, timedelta

from tests.support import make_df

AUGUST = (date(2026, 8, 1), date(2026, 8, 31))
PORT_HEADER = "ปีแม่แบบ,เดือนแม่แบบ,พิกัดศุลกากร 8 หลัก,รหัสสถิติ,หน่วย,มูลค่า,ด่านศุลกากร,สำนักงานศุลกากร"


def fetched_at(offset_minutes):
    return datetime(2026, 9, 1) + timedelta(minutes=offset_minutes)


def price_page(response_id, product_id, prices, status=200):
    """Build an HTML price response for August with one row per (day, min, max) tuple in `prices`."""
    rows = "".join(
        f"<tr><td>{day} ส.ค. 2569</td><td>ขายปลีก</td><td>ข้าว</td><td>กก.</td>"
        f"<td>{price_min}</td><td>{price_max}</td><td>999</td></tr>"
        for day, price_min, price_max in prices
    )
    body = f"<table><tr>{'<th>heading</th>' * 7}</tr>{rows}</table>"
    return (
        response_id,
        fetched_at(response_id),
        "page",
        product_id,
        *AUGUST,
        status,
        None,
        body,
    )


def make_trade_response(
    response_id, run_kind, month, hs_code, values_by_country, status=200
):
    """Build a trade response with one record per country, deriving all measures from its value."""
    records = [
        {
            "country_code": country,
            "quantity": value,
            "value_baht": value,
            "acc_quantity": 2 * value,
        }
        for country, value in values_by_country.items()
    ]
    request = (run_kind, month, hs_code)
    return (
        response_id,
        fetched_at(response_id),
        *request,
        status,
        None,
        json.dumps(records),
    )


def make_port_line(month, value, year=2568):
    return f"{year},{month},7011000,0,KGM,{value},ท่าเรือ,"


def make_port_deliveries(deliveries):
    """Build file and line rows from a mapping of file ID to (file name, lines)."""
    files, lines = [], []
    for file_id, (file_name, line_texts) in deliveries.items():
        resource = (file_name, "CSV", "https://files.invalid/data")
        files.append(
            (file_id, "ctm_06_15", *resource, fetched_at(file_id), PORT_HEADER)
        )
        lines += [
            (100 * file_id + index, file_id, text)
            for index, text in enumerate(line_texts)
        ]
    return files, lines


def make_port_dfs(spark, deliveries):
    files, lines = make_port_deliveries(deliveries)
    return make_df(spark, "customs_files", files), make_df(
        spark, "customs_lines", lines
    )
