import hashlib
import textwrap
from pathlib import Path

import pytest

from quayside.llm.licence_texts import BSD_3_CLAUSE, MIT
from quayside.llm.licences import scan_licences
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    documents,
    get_executed_plan,
)
from tests.support import make_df

COMMON_LICENCES = Path("/usr/share/common-licenses")
LONG_LICENCES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2-only",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-1": "GPL-1.0-only",
    "GPL-2": "GPL-2.0-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2": "LGPL-2.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


def test_detects_full_licence_text_regardless_of_formatting(spark):
    # The copyright holders are fictional.
    rewrapped = textwrap.fill(MIT, 200).replace(
        "above copyright notice", "above\ncopyright notice"
    )
    cases = {
        f"MIT License\n\nCopyright (c) 2031 Example Ltd\n{MIT}": "MIT",
        textwrap.indent(f"© Somebody\n{MIT.upper()}", " * ").replace(
            "\n", "\r\n"
        ): "MIT",
        rewrapped.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”"): "MIT",
        f"Copyright 1999 Nobody\nAll rights reserved.\n{BSD_3_CLAUSE}": "BSD-3-Clause",
        BSD_3_CLAUSE.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("HOLDER OR", "OWNER OR"): "BSD-3-Clause",
        MIT.replace("without restriction", "with restriction"): None,
        f"{MIT}\nNot for use on Sundays.": None,
    }
    assert [
        row.licence_id
        for row in collect_sorted_by_id(scan_licences(documents(spark, list(cases))))
    ] == list(cases.values())


@pytest.mark.skipif(not COMMON_LICENCES.exists(), reason="needs Debian's licence texts")
def test_detects_long_licences_with_and_without_appendix(spark):
    cases = []
    for name, licence_id in LONG_LICENCES.items():
        text = (COMMON_LICENCES / name).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        british_text = (
            text.replace("License", "Licence")
            .replace("Program ", "Programme ")
            .replace("fulfill", "fulfil")
        )
        cases += [
            (text, licence_id),
            (terms, licence_id),
            (textwrap.indent(british_text, "# "), licence_id),
        ]
        cases.append((text.replace(" not ", " ", 1), None))
    result = collect_sorted_by_id(
        scan_licences(documents(spark, [text for text, _ in cases]))
    )
    assert [row.licence_id for row in result] == [licence_id for _, licence_id in cases]


def test_detects_notices_in_lines_and_paragraphs(spark):
    texts = [
        f"{LONG_TEXT}\nReleased under the MIT licence\nLicensed under CC BY-NC 4.0.",
        "Intro\n\n# This work is licensed under the GNU General\n# Public License, version 3.\n\nMore",
        "// SPDX-License-Identifier: Apache-2.0\ncode()",
        "It was not released under the MIT License.",
    ]
    assert [
        row[2:] for row in collect_sorted_by_id(scan_licences(documents(spark, texts)))
    ] == [
        (None, ["CC-BY-NC-4.0", "MIT"], ["permissive", "restricted"]),
        (None, ["GPL-3.0-only"], ["copyleft"]),
        (None, ["Apache-2.0"], ["permissive"]),
        (None, [], []),
    ]


def test_edge_case_rows_with_duplicate_and_blank_catalogue_entries(spark):
    duplicate_entries = [
        ("B", "own", "A row that is there, twice!"),
        ("A", "own", "a row that is there twice"),
    ]
    entries = [*duplicate_entries, ("C", "blank", "..."), ("D", "blank", None)]
    catalogue = make_df(
        spark, "licence_id string, category string, text string", entries
    )
    scanned = scan_licences(documents(spark, EDGE_CASE_ROWS), catalogue)
    result = collect_sorted_by_id(scanned)
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    matches = [
        (row.doc_id, row.licence_id, row.licence_ids)
        for row in result
        if row.licence_ids
    ]
    assert matches == [(4, "A", ["A", "B"])] * 2
    assert {row.text_digest for row in result[:3]} == {hashlib.sha256(b"").hexdigest()}
    assert result[-1].text_digest == hashlib.sha256(b"noid").hexdigest()
    assert "Python" not in get_executed_plan(scanned)


def test_empty_table(spark):
    assert scan_licences(documents(spark, [])).collect() == []
