"""Tests for reading the publishers' source files."""

import hashlib
import os
import random
from pathlib import Path

import pytest

from quayside.filesystem import Location
from quayside.jobs.raw_csv import land_file
from quayside.operators import ranking
from quayside.sources.customs_folder import CustomsDownloads
from quayside.sources.raw_files import land_csv, read_typed_csv
from quayside.warehouse import Warehouse, schemas
from tests.support import parse_csv_sequentially, collect_rows, write_csv


@pytest.fixture
def tiny_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session


def test_headers_are_matched_by_name_and_codes_remain_strings(spark, tmp_path):
    rows = [["Value", "extra", " HS_11 Digit ", "country_code", "Type", "Date"]]
    rows += [["1,5", "x", "07019000000", "NA", "quantity", ""]]
    path = write_csv(tmp_path / "history.csv", rows, encoding="utf-8-sig")
    assert collect_rows(land_csv(spark, path, "export_history").whole()) == [
        ("NA", "07019000000", "quantity", "1,5", None)
    ]
    assert (
        Location(spark, path).sha256()
        == hashlib.sha256(Path(path).read_bytes()).hexdigest()
    )


def test_mounted_file_is_checksummed_in_spark_task(spark, tmp_path, monkeypatch):
    content = random.Random(0).randbytes(3_000_000)
    (tmp_path / "ส 1+9").write_bytes(content[:100])
    (tmp_path / "ส 1+10").write_bytes(content[100:])
    location = Location(spark, str(tmp_path))
    expected = hashlib.sha256(content).hexdigest()
    assert location._sha256_in_jvm() == expected
    monkeypatch.delattr(Location, "_sha256_in_jvm")
    monkeypatch.delattr(hashlib, "sha256")
    assert location.sha256() == expected


def test_only_optional_columns_may_be_missing(spark, tmp_path):
    path = write_csv(
        tmp_path / "ส.ค. 1+1.csv",
        [["Date", "สกุลเงิน", "ขาย"], ["1/8/2026", "USD", "33"]],
    )
    lines = land_csv(spark, path, "fx_lines", "monthly").whole()
    assert collect_rows(lines, "file_name", "sight_text", "selling_text") == [
        ("ส.ค. 1+1.csv", None, "33")
    ]
    with pytest.raises(ValueError, match="Currency_id"):
        land_csv(spark, path, "fx_lines", "history")


def test_line_ids_preserve_file_order_across_splits(tiny_splits, tmp_path):
    rows = [["Date", "สกุลเงิน"], *([number, "X"] for number in range(1000))]
    lines = land_csv(
        tiny_splits, write_csv(tmp_path / "a.csv", rows), "fx_lines", "recent"
    ).whole()
    assert lines.rdd.getNumPartitions() > 5
    assert [
        int(text) for _, text in sorted(collect_rows(lines, "line_id", "date_text"))
    ] == [*range(1000)]


def land_folder(spark, folder, after_file_id=0):
    downloads = CustomsDownloads(spark, str(folder), after_file_id)
    return downloads.landed(downloads.files, downloads.files)


def test_file_hash_depends_on_line_content_and_order_but_not_splits(
    spark, tiny_splits, tmp_path
):
    rows = [[number] for number in range(1000)]
    for name, suffix in {"a": "xyyx", "b": "xyyx", "c": "yxxy", "d": "xyy"}.items():
        write_csv(tmp_path / f"{name} [1]+%.csv", [*rows, *suffix])

    def compute_hashes(session):
        downloads = CustomsDownloads(session, str(tmp_path))
        return [
            file_hash
            for _, file_hash in collect_rows(
                downloads.hashed(downloads.files), "resource_name", "file_hash"
            )
        ]

    hashes = compute_hashes(tiny_splits)
    assert (
        hashes == compute_hashes(spark)
        and hashes[0] == hashes[1]
        and len(set(hashes)) == 3
    )


def test_customs_folder_is_ingested_in_arrival_order_including_empty_files(
    tiny_splits, tmp_path
):
    contents = {
        "ctm_06_12_export_country/csv/z ปี.csv": [
            ["a"],
            *([number] for number in range(900)),
        ],
        "ctm_06_11/b.CSV": [["b"]],
        "ctm_06_11/csv/empty.csv": [],
        "ctm_06_11/dictionary/d.csv": [["d"]],
    }
    for mtime, (name, rows) in enumerate(contents.items(), 1):
        os.utime(write_csv(tmp_path / name, rows), (mtime, mtime))
    files, lines = land_folder(tiny_splits, tmp_path, after_file_id=10)
    assert collect_rows(
        files, "file_id", "dataset_id", "resource_name", "header_line"
    ) == [
        (11, "ctm_06_12", "z ปี.csv", "a"),
        (12, "ctm_06_11", "b.CSV", "b"),
        (13, "ctm_06_11", "empty.csv", None),
        (14, "", "d.csv", "d"),
    ]
    assert [int(text) for _, _, text in sorted(collect_rows(lines))] == [*range(900)]


def test_multiline_fields_parse_correctly_and_file_remains_splittable(
    tiny_splits, tmp_path
):
    # Synthetic records; the unbalanced quotes are intentional.
    field_values = ['"one\n""two"",\n"', "plain", '"\nlate start"', '5" pipe', "plain"]
    records = [f"{number},{field_values[number % 5]}" for number in range(300)]
    records += ['300,"' + "line\n" * 500 + '"', '301,"never closed', "302,after"]
    path = tmp_path / "ctm_06_11/a.csv"
    path.parent.mkdir()
    path.write_text("\n".join(["product_id,product_name", *records]))
    _, lines = land_folder(tiny_splits, tmp_path)
    assert [text for _, _, text in sorted(collect_rows(lines))] == records

    products = land_csv(tiny_splits, str(path), "price_lines", "master")
    names = dict(collect_rows(products.rows, "product_id", "product_name"))
    assert len(names) == len(records) - 1 and products.rows.rdd.getNumPartitions() > 5
    assert [names[key] for key in ("0", "3", "300", "302")] == [
        'one\n"two",\n',
        '5" pipe',
        "line\n" * 500,
        "after",
    ]
    assert collect_rows(products.broken) == [(983, '301,"never closed')]


def test_part_files_in_folder_are_ingested_as_one_file(spark, warehouse, tmp_path):
    parts = {
        "part-8": "id,name\n1,a\n",
        "part-9": '2,"b\n',
        "part-10": "",
        "part-11": 'c"\n3\n4,d\n',
    }
    (tmp_path / "raw").mkdir()
    for name, text in parts.items():
        (tmp_path / "raw" / name).write_text(text)
    report = land_file(warehouse, str(tmp_path / "raw"))
    assert sorted(collect_rows(report["records"])) == [
        (2, 1, "1", "a"),
        (3, 2, "2", "b\nc"),
        (6, 1, "4", "d"),
    ]
    assert collect_rows(report["rejected"]) == [(5, "3")]
    combined_bytes = "".join(parts.values()).encode()
    assert collect_rows(warehouse[schemas.LANDING_LOG], "file_hash") == [
        (hashlib.sha256(combined_bytes).hexdigest(),)
    ]


def test_read_typed_csv_raises_on_malformed_line(spark, tmp_path):
    (tmp_path / "list.csv").write_text("product_id\nP1\nP2,one cell too many\n")
    with pytest.raises(ValueError, match="Line 3"):
        read_typed_csv(spark, str(tmp_path / "list.csv"), "product_id string")


def test_ingested_records_and_rejected_lines_match_sequential_parser(
    tiny_splits, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranking, "_LOOK_BACK_BITS", 3)
    # Intentionally malformed lines, many of which can both end a record and start one.
    fragments = [
        "a,b,c",
        'a,b,"c',
        'a,"b',
        '",b,"',
        '"',
        '","',
        'x",c',
        '",c',
        ',"',
        'x"',
        '""',
        '",b,c',
        "",
        "a,b",
    ]
    lines = random.Random(0).choices(fragments, k=700)
    path = tmp_path / "raw.csv"
    path.write_text("\n".join(["line_no,a.b `c`,", *lines, ""]))
    warehouse = Warehouse(tiny_splits, str(tmp_path / "output"))
    report = land_file(warehouse, str(path))

    expected_records, expected_rejects = parse_csv_sequentially(lines, 3)
    assert report["records"].columns == [
        "line_no",
        "line_count",
        "line_no_1",
        "a.b `c`",
        "_3",
    ]
    assert sorted(collect_rows(report["records"])) == expected_records
    assert (
        sorted(collect_rows(warehouse[schemas.MALFORMED_LINES], "line_no", "raw_text"))
        == expected_rejects
    )
    assert collect_rows(
        warehouse[schemas.LANDING_LOG],
        "total_rows",
        "rejected_lines",
        "file_hash",
        "status",
    ) == [
        (
            len(expected_records),
            len(expected_rejects),
            hashlib.sha256(path.read_bytes()).hexdigest(),
            "PARTIAL",
        )
    ]
