"""Generate small synthetic landing tables with malformed rows and frequent key collisions."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from quayside.plans.customs_catalog import DATASETS, FIELDS
from tests.support import write_parquet

NUMBERS = [
    *(
        "1",
        "2.5",
        "30.125",
        "30.12345",
        "7",
        "7.00",
        "45.10",
        "1250",
        " 12.5\xa0",
        "๑๒.๕",
        "+.5",
    ),
    *(
        "1.5E+2",
        "25e-3",
        "0",
        "-3.00005",
        "1,234.50",
        "999999999999999",
        "NaN",
        "inf",
        "-",
        "",
        None,
    ),
]
TEXTS = [
    "ข้าว",
    "Rice",
    " rice\t",
    'a "b", c',
    "two\nlines",
    "Other",
    "é😀" * 300,
    "NA",
    "n/a",
]
TEXTS += ["None", " ", None]
COUNTRIES = [
    "US",
    "US",
    "JP",
    "NA",
    " us ",
    "jp",
    "ZZ",
    "ABCDEFGHIJKL",
    "null",
    "",
    None,
]
CODES = [
    "07011000000",
    "07011000001",
    "08021000000",
    "20031000090",
    "10011000000",
    "99011000000",
]
PRODUCTS = [
    "P11001",
    "P11002",
    "W12001",
    " p11001\xa0",
    "X9",
    "P" + "1" * 25,
    "nan",
    None,
]
MONTHS = [
    date(2016, 1, 1),
    date(2017, 2, 1),
    *(date(2026, month, 1) for month in (7, 8, 9, 11)),
]


def write_tables(folder, seed):
    """Write all twelve landing tables to `folder`, with rows in random order."""
    generator = _TableGenerator(seed)
    for table, rows in generator.tables().items():
        generator.shuffle(rows)
        write_parquet(folder / f"{table}.parquet", table, rows)


class _TableGenerator(random.Random):
    def tables(self):
        files, lines = self.customs()
        return {
            "fx_lines": self.numbered(600, self.fx_line),
            "price_lines": self.numbered(500, self.price_line),
            "price_responses": self.numbered(120, self.price_response),
            "customs_files": files,
            "customs_lines": lines,
            "tariff_master": self.numbered(8, self.tariff_master_line),
            "country_sheet": self.numbered(10, self.country_line),
            "tariff_revisions": self.numbered(70, self.tariff_entry),
            "target_groups": [
                (code, key, key.title(), self.choice([0, 1, 1]))
                for key in ("tapioca", "coconut_juice")
                for code in self.sample(CODES, 3)
            ],
            "trade_responses": self.numbered(260, self.trade_response),
            "export_history": [self.history_row() for _ in range(600)],
            "export_facts": self.export_facts(),
        }

    def numbered(self, count, make_row):
        ids = self.sample(range(-(10**6), 10**13), count)
        return [(row_id, *make_row()) for row_id in ids]

    def some(self, values, count):
        return self.choices(values, k=count)

    def day_text(self, *formats):
        year = 2026
        month = self.choice([1, 2, 2, 4, 8])
        day = self.choice([1, 2, 13, 28, 30])
        text = self.choice(formats).format(y=year, m=month, d=day)
        return self.choice([text] * 8 + [f"\t{text} ", "26-1-1", None])

    def moment(self):
        return datetime(2026, 7, 31, 23) + timedelta(minutes=20 * self.randrange(9))

    def outcome(self, body):
        status = self.choice([200] * 7 + [429, 503, None])
        body = self.choice(
            [body] * 12 + [body[:-1], body + "]", "null", "{}", " ", None]
        )
        return status, self.choice([None, None, "Timed out"]), body

    def fx_line(self):
        kind = self.choice(["history", "history", "history", "recent", "monthly"])
        labels = [
            "ญี่ปุ่น : เยน (100 เยน) (JPY)",
            "A : b (1,000 b) (c) : d",
            "Plain (0 x) (ABC) ",
        ]
        labels += ["A :  b (100) (USD)", "N/A", None]
        rate_labels = [
            "ซื้อตั๋วเงิน",
            "ซื้อ",
            "ซื้อเงินโอน 1/",
            "ขาย",
            "ขาย",
            " ขาย",
            "อัตรากลาง",
            None,
        ]
        codes = ["USD", "USD", "JPY", "IDR", " JPY\xa0", "usd", " ", None]
        return (
            kind,
            f"{kind}_{self.randrange(3)}.csv",
            self.day_text("{m}/{d:02}/{y}" if kind == "history" else "{d}/{m:02}/{y}"),
            self.choice(codes if kind == "history" else [*codes, "XXX"]),
            self.choice(labels),
            self.choice(rate_labels),
            *self.some(NUMBERS, 4),
        )

    def price_date(self):
        return self.day_text(
            "{y}-{m:02}-{d:02}T00:00:00", "{d}/{m}/{y}", "{y}/{m}/{d} 8:00"
        )

    def price_line(self):
        kind = self.choice(["history"] * 9 + ["master"])
        prices = self.choice([("7", "7.00"), self.some(NUMBERS, 2)])
        return (
            kind,
            self.price_date(),
            self.choice(PRODUCTS),
            *self.some(TEXTS, 4),
            *prices,
        )

    def price_page(self):
        def make_html_row():
            day = self.choice(
                ["1 ส.ค. 2569", "๒\xa0ส.ค. ๒๕๖๙", "30 ก.พ. 2569", "3 ?? 2569", "4 ส.ค."]
            )
            texts = self.some(
                ["ข้าว, <b>ขาว</b>", "A&amp;B", "&nbsp;x&nbsp;", "&amp;lt;", ""], 3
            )
            cells = [
                day,
                *texts,
                *self.some(NUMBERS[:-1], self.choice([2, 3, 3, 3, 4])),
            ]
            return (
                "<TR>"
                + "".join(f'<td class="n">{cell}</TD>\n' for cell in cells)
                + "</tr>"
            )

        return (
            "<table>"
            + "".join(make_html_row() for _ in range(self.randrange(6)))
            + "</table>"
        )

    def json_number(self):
        return self.choice(
            [self.choice(NUMBERS), 0, 12, 3.5, 0.00005, 2.00015, -4, True, [1]]
        )

    def json_list(self, make_item):
        items = [self.sparse(make_item()) for _ in range(self.randrange(5))]
        return items + self.choice(
            [[], [], [None, 7, "text", [], self.sparse(make_item())]]
        )

    def sparse(self, fields):
        return {name: value for name, value in fields.items() if self.random() < 0.9}

    def price_response(self):
        endpoint = self.choice(["page", "page", "api", "api", "groups", "products"])
        period = (
            date(2026, 8, 1),
            self.choice([date(2026, 8, 31), date(2026, 8, 15), None]),
        )
        requested_id = self.choice(PRODUCTS[1:-1])
        group_ids = ["G1", "G2", "G3", None]

        def make_price():
            price_min = self.json_number()
            price_max = self.json_number()
            return {
                "date": self.price_date(),
                "price_min": price_min,
                "price_max": price_max,
            }

        def make_item_factory(entity, ids):
            return lambda: {
                f"{entity}_id": self.choice(ids),
                f"{entity}_name": self.choice(TEXTS),
            }

        if endpoint == "page":
            body = self.price_page()
        elif endpoint == "api":
            header = {
                **make_item_factory("product", PRODUCTS)(),
                "unit": self.choice(TEXTS),
            }
            body = json.dumps(
                self.sparse({**header, "price_list": self.json_list(make_price)})
            )
        elif endpoint == "groups":
            requested_id = self.choice("123")
            body = json.dumps(self.json_list(make_item_factory("group", group_ids)))
        else:
            requested_id = self.choice(["G1", "G2", "G9"])
            body = json.dumps(self.json_list(make_item_factory("product", PRODUCTS)))
        return self.moment(), endpoint, requested_id, *period, *self.outcome(body)

    def customs(self):
        files, lines, contents = [], [], {}
        for file_id in sorted(self.sample(range(1, 900), 110)):
            dataset = self.choice([*DATASETS, "ctm_06_11", "ctm_06_12", "ctm_06_99"])
            name = self.choice(
                ["ปี 2568", "ปี 2568", " a/b  69.CSV", "x 12568", "Data Dict", None]
            )
            previous_contents = contents.setdefault((dataset, name), [])
            header, texts = self.choice(
                [*previous_contents, self.customs_content(dataset)]
            )
            previous_contents.append((header, texts))
            texts = self.choice([texts, texts, texts, texts[::-1]])
            url = self.choice(
                ["https://files.invalid/a.b/c", "https://files.invalid/c.Csv "] * 4
                + [""]
            )
            resource = (name, self.choice(["CSV", " csv", "CSV", None]), url)
            files.append((file_id, dataset, *resource, self.moment(), header))
            line_ids = sorted(self.sample(range(10**14), len(texts)))
            lines += [
                (line_id, file_id, text) for line_id, text in zip(line_ids, texts)
            ]
        return files, [*lines, (1, 999, "a line of no file")]

    def customs_content(self, dataset):
        breakdown, _ = DATASETS.get(dataset, ("country", None))
        fields = [field for field in FIELDS if breakdown in field.breakdowns]
        fields = self.sample(fields, len(fields) - (self.random() < 0.15))
        is_single_month = self.random() < 0.6
        values = {
            "year": ["2568", "2025.0", "๒๕๖๘", "x", "1800"]
            + ([] if is_single_month else ["2569"]),
            "month": [self.choice(["1", "2.0", " "])] * 5
            + ["13"]
            + ([] if is_single_month else ["3"]),
            "hs": [
                "07011000",
                "7011000.0",
                "8021000",
                "๒๐๐๓๑๐๐๐",
                "07019999",
                "123456789",
                "",
            ],
            "stat": ["0", "1", "90", ""],
            "country": COUNTRIES,
            "transport": ["1", "2.9", "0", "-1", "x"],
            "quantity": NUMBERS,
            "value": NUMBERS,
        }

        def to_csv_line(cells):
            buffer = io.StringIO()
            csv.writer(buffer).writerow(cells)
            return buffer.getvalue()[:-2]

        def make_column_name(field):
            return self.choice(field.accepted) + self.choice(
                ["", " ", " (บาท)" * field.loose]
            )

        header = self.choice(["", "\ufeff"]) + to_csv_line(
            map(make_column_name, fields)
        )
        texts = [
            to_csv_line(self.choice(values.get(field.name, TEXTS)) for field in fields)
            for _ in range(self.randrange(9))
        ]
        return header, texts + texts[:1] + self.some(["", "total,,", header, 'a"b'], 1)

    def tariff_master_line(self):
        code = self.choice(CODES)
        levels = [code, code[:8], code[:4], code[:2]]
        raw_codes = [
            self.choice([prefix, prefix, f"{int(prefix)}.0", None]) for prefix in levels
        ]
        return *raw_codes, *self.some(TEXTS, 6)

    def country_line(self):
        codes = self.some([*COUNTRIES, "unknown"], 2)
        return *codes, self.choice(NUMBERS), *self.some(TEXTS, 7)

    def tariff_entry(self):
        digits = self.choice([11, 11, 11, 8, 8, 4, 2, 6])
        code = self.choice(CODES[:-1])
        entry_code = self.choice([code[:digits]] * 6 + [f" {int(code[:digits])}", None])
        parent_prefix = code[: {11: 8, 8: 4}.get(digits, 2)]
        parent_code = self.choice(
            [parent_prefix] * 4
            + [parent_prefix.lstrip("0"), *self.some(CODES, 2), "5", "", None]
        )
        revision = self.choice([2007, 2012, 2017, 2022])
        return revision, digits, entry_code, parent_code, *self.some(TEXTS, 4)

    def trade_response(self):
        def make_record():
            measures = ["quantity", "value_usd", "value_baht"]
            return {
                "country_code": self.choice(COUNTRIES),
                **dict(
                    zip(
                        ["country_name_th", "country_name_en", "unit_code"],
                        self.some(TEXTS, 3),
                    )
                ),
                **{
                    prefix + name: self.json_number()
                    for name in measures
                    for prefix in ("", "acc_")
                },
            }

        records = self.json_list(make_record)
        body = json.dumps(
            self.choice([records, records, {"data": records}, {"Data": records}])
        )
        run_kind = self.choice(
            ["backfill", "monthly", "monthly", "retry", "import", "probe"]
        )
        return (
            self.moment(),
            run_kind,
            self.choice(MONTHS),
            self.choice(CODES),
            *self.outcome(body),
        )

    def history_row(self):
        return (
            self.choice(COUNTRIES),
            self.choice([*CODES, " 7011000000", "7019000000", "", None]),
            self.choice(
                [
                    "quantity",
                    " Value_Baht",
                    "value_thb",
                    "VALUE_USD",
                    "acc_quantity",
                    None,
                ]
            ),
            self.choice(NUMBERS),
            self.choice(
                [
                    "2026-07-01",
                    "2026-7-1 ",
                    "2018-01-01",
                    "2017-12-01",
                    "2026-13-01",
                    None,
                ]
            ),
        )

    def export_facts(self):
        amounts = [
            Decimal(text)
            for text in "0 0 0 0 1 1 30 30.5 -2 0.0001 900000.1234".split()
        ]
        export_dates = [
            *MONTHS[:3],
            date(2025, 1, 1),
            date(2025, 2, 1),
            date(2026, 2, 1),
            date(2026, 2, 9),
        ]
        return [
            (
                export_date,
                country,
                code,
                *self.some(amounts, 6),
                self.choice(["KGM", None]),
            )
            + (self.moment(), self.moment())
            for export_date in export_dates
            for country in ("US", "JP", "NA", "us", "QQ")
            for code in (*CODES, "7")
            if self.random() < 0.7
        ]
