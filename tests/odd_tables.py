"""Generate small input tables with nulls, duplicates, ties, skewed keys and malformed documents.

All data is synthetic, and the malformed text is intentional. The random generator is seeded,
so the tables are identical across runs.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from statloom.defaults import SITE_URL
from statloom.functions.dates import MONTH_NAMES
from tests.documents import (
    RawCell,
    code_list_element,
    build_sdmx_message,
    series_element,
    build_workbook,
)
from tests.support import parse_utc

# A small pool of timestamps that produces ties and covers both sides of a quarter boundary.
TIMESTAMPS = [
    parse_utc(text)
    for text in (
        "2024-03-31T23:59:59",
        "2024-06-30T23:59:59.999999",
        "2024-07-01",
        "2024-10-01",
        "2024-12-31T22:00",
    )
]
EDGE_CASE_NUMBERS = [None, "", "-", "NaN", "1e3", "5.", ",5", "1,2,3", "7\n", "٣"]
EDGE_CASE_NUMBERS += ["0", "-0,0", "+5,50", "-1 234,5", " 1\u202f0 "]
EDGE_CASE_DATES = [
    None,
    "",
    "31.02.2024",
    "1.1.2024",
    "01.01.1899",
    "2024-01-01",
    "01.01.2024 ",
    "29.02.2024",
    "05.03.2025",
]
REGIONS = {
    "0100": "Первая область",
    "100": "Зелёный край",
    "7": "г. Третий",
    "8": "г. Третья",
    "03": "СЕВЕРНЫЙ ОКРУГ",
}
LABELS = [
    *REGIONS.values(),
    *("НАША ФЕДЕРАЦИЯ", "ЮЖНЫЙ ОКРУГ", "ЮЖНЫЙ ОКРУГ ", "Малый округ"),
    *("первая обл.", " Зеленый  кр", "г.Треть", "", None),
]
LAYOUTS = dict(enumerate(["rate", "quote", "matrix"] * 7 + ["chart", "Rate"], 1))
UNCATALOGUED_SOURCE_ID = 99


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    return _TableGenerator(seed).tables()


class _TableGenerator(Random):
    def tables(self) -> dict[str, list[tuple]]:
        return {
            "source_catalog": self.source_catalog(),
            "fetched_pages": self.fetched_pages(),
            "workbook_files": self.workbook_files(),
            "staged_csv": self.staged_csv(),
            "rate_rows": self.with_copies(self.numbered(self.rate_rows())),
            "sheet_rows": self.with_copies(self.sheet_rows()),
            "selections": self.selections(),
            "dimension_members": _build_member_rows(),
            "sdmx_messages": self.sdmx_messages(),
            "sdmx_series": self.with_copies(self.numbered(self.sdmx_series())),
            "code_lists": self.with_copies(self.numbered(self.code_lists())),
            "events": self.with_copies(self.events()),
        }

    def mostly(self, default, alternatives: list, probability: float = 0.1):
        return self.choice(alternatives) if self.random() < probability else default

    def numbered(self, rows: list[tuple]) -> list[tuple]:
        """Prepend a unique random ID to each row, uncorrelated with its timestamp or content."""
        return [
            (row_id, *row)
            for row_id, row in zip(
                self.sample(range(-5, 10 * len(rows)), len(rows)), rows
            )
        ]

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        """Duplicate 10% of the rows, and add skew by repeating one row to fill about a third of the table."""
        with_duplicates = (
            rows
            + self.sample(rows, len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 2)
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def moment(self) -> datetime:
        return self.mostly(
            self.choice(TIMESTAMPS),
            [TIMESTAMPS[0] + timedelta(hours=self.randrange(6000))],
            0.3,
        )

    def number(self, edge_case_rate: float = 0.1) -> str | None:
        return self.mostly(
            f"{self.randrange(99, 102)},{self.choice(['0', '5', '50', '25'])}",
            EDGE_CASE_NUMBERS,
            edge_case_rate,
        )

    def day(self, lookback_days: int = 40) -> str | None:
        return self.mostly(
            f"{date(2025, 1, 2) - timedelta(self.randrange(lookback_days)):%d.%m.%Y}",
            EDGE_CASE_DATES,
        )

    def sources(self, count: int, hot_key: int) -> list[int]:
        return [
            self.mostly(
                self.choice([*LAYOUTS, UNCATALOGUED_SOURCE_ID]), [hot_key], 0.33
            )
            for _ in range(count)
        ]

    def source_catalog(self) -> list[tuple]:
        names = {1: "base_rate", 4: "base_rate", 2: "base_quote", 8: "base_quote"}
        return [
            (
                source_id,
                _make_indicator_name(source_id),
                layout,
                "",
                None if source_id == 9 else "итого",
                names.get(source_id, f"s{source_id}"),
            )
            for source_id, layout in LAYOUTS.items()
        ]

    def table(self, source_id: int) -> list[list[str]]:
        """Generate a table as rows of cell text. Rate tables have a random column order."""
        if LAYOUTS.get(source_id) == "quote":
            header, rows = ["Дата", "Единиц", "Курс"], [['Курс, "особый"']]
        else:
            header, rows = (
                self.sample(
                    ["Дата", "Ставка", "№", "Ставка", "Дата "], self.choice([3, 5, 5])
                ),
                [],
            )
        for _ in range(self.randrange(12)):
            values = {
                "Дата": self.day(8),
                "Единиц": self.choice(["1", "10", "0", "x"]),
                "№": 'a, "b"\\',
            }
            row = [values.get(column, self.number()) or "" for column in header]
            rows.append(self.mostly(row, [row[:1], row + ["extra", "1"], header], 0.2))
        return [header, *rows]

    def page(self, source_id: int) -> str:
        ignored_html = "<table><tr><td>01.01.2020<td>1<td>1</table><a href='/decoy'>"
        preamble = self.choice(
            [
                "",
                f"<!-- {ignored_html} -->",
                f'<SCRIPT>let t = "{ignored_html}"</script>',
                "<p title='<!--'>1 < 2",
            ]
        )
        if LAYOUTS.get(source_id) == "matrix":
            title = _make_indicator_name(source_id).replace("&", "&amp;")
            links = [
                f'<a href="/old" data-zoom-title="{title}">',
                f"<A DATA-ZOOM-TITLE='{title}'\nHREF=/{source_id % 12}>",
            ]
            edge_case_links = f'<a data-href="/no" data-zoom-title="{title}"><a href><a href="x?a&amp;b=1&c">'
            return preamble + "".join(links) + edge_case_links
        start_tags = ["<td>", "<TD align=right>\n ", "<th><b>"] * 9 + [
            "<td rowspan=2>",
            "<td rowspan='0' colspan=x>",
        ]
        rows = (
            "<tr>"
            + "".join(
                self.choice(start_tags) + text + self.choice(["</td>", ""])
                for text in row
            )
            for row in self.table(source_id)
        )
        return f"{preamble}<table>{''.join(rows)}</table><table><tr><td colspan=2>a&nbsp;&lt;b<tr></table>"

    def fetched_pages(self) -> list[tuple]:
        invalid_pages = [None, "", "<p>closed</p>", "<p>closed</p>", "<table></table>"]
        pages = [
            (
                source_id,
                self.moment(),
                self.mostly(self.page(source_id), invalid_pages, 0.3),
            )
            for source_id in self.sources(90, 2)
        ]
        return self.numbered(pages)

    def workbook_files(self) -> list[tuple]:
        custom_date = RawCell(' s="2"><v>45300.75</v></c>')
        header_cells = [
            date(2024, 1, 31),
            "29.02.2024",
            date(2024, 1, 31),
            custom_date,
            "итог",
            45000,
        ]
        values = [
            1,
            2.5,
            "3,5",
            "x",
            None,
            True,
            date(2020, 1, 1),
            RawCell(' t="e"><v>#N/A</v></c>'),
        ]
        files = []
        for path in (0, 3, 3, 3, 6, 6, 9):
            rows = {
                row_no: [self.choice([*LABELS, 5]), *self.sample(values, 5)]
                for row_no in (3, 4, 5, 8, 9, 10)
            }
            content = build_workbook(
                {
                    "прочее": {1: ["a"]},
                    "итого": {
                        2: [date(2001, 1, 1), *self.sample(header_cells, 6)],
                        **rows,
                    },
                }
            )
            files.append(
                (
                    f"{SITE_URL}/{path}",
                    self.moment(),
                    {0: content[:-30], 9: None}.get(path, content),
                )
            )
        return self.numbered(files)

    def staged_csv(self) -> list[tuple]:
        files = []
        for source_id in self.sources(90, 1):
            lines = [
                ",".join(self.csv_field(text) for text in row)
                for row in self.table(source_id)
            ]
            text = self.choice(["", "\ufeff", "\n"]) + self.choice(
                ["\n", "\r\n", "\n\n"]
            ).join(lines)
            files.append(
                (
                    source_id,
                    self.moment(),
                    self.mostly(text, [None, "", "\ufeff", "#\n" + text], 0.15),
                )
            )
        return self.numbered(files)

    def csv_field(self, text: str) -> str:
        quoted = '"' + text.replace("\n", "x").replace('"', '""') + '"'
        return quoted if set(text) & set(',"\n') else self.choice([text, quoted])

    def rate_rows(self) -> list[tuple]:
        units = [None, "1", "10", "10", "0", "-1", "x", "1 000"]
        rows = [
            (
                source_id,
                self.moment(),
                self.day(1300 if source_id <= 2 else 90),
                self.choice(units),
                self.number(),
            )
            for source_id in self.sources(1500, 2)
        ]
        return rows + [
            (7, TIMESTAMPS[0], "30.09.2019", None, "1"),
            (50, TIMESTAMPS[0], "31.12.2099", None, "2"),
        ]

    def sheet_rows(self) -> list[tuple]:
        month_ends = [
            "28.02.2023",
            "31.01.2024",
            "28.02.2024",
            "29.02.2024",
            "30.03.2024",
            "31.03.2024",
            "30.04.2024",
        ]
        dates = month_ends + [
            "01.03.2023",
            "01.01.2024",
            "01.02.2024",
            "01.03.2024",
            "01.01.2019",
            "01.02.2025",
        ]
        rows = []
        for sheet_id, source_id in enumerate(self.sources(30, 3)):
            landed_at = self.moment()
            header = [
                self.mostly(self.choice(dates), EDGE_CASE_DATES) for _ in range(7)
            ]
            for row_no in range(self.mostly(1, [3]), 120 if sheet_id == 4 else 10):
                cells = (
                    header
                    if row_no <= 2
                    else [self.number(0.25) for _ in range(self.mostly(7, [0, 3, 9]))]
                )
                label = self.mostly(self.choice(LABELS), [f"Край {row_no}"], 0.2)
                rows.append(
                    (
                        sheet_id,
                        row_no,
                        source_id,
                        landed_at,
                        label,
                        self.mostly(cells, [None], 0.03),
                    )
                )
        return rows

    def selections(self) -> list[tuple]:
        member_keys = [member[0] for member in _build_member_rows()]
        rows = []
        for selection_id in range(30):
            filters = self.sample(
                member_keys, self.choice([0, 2, 12, 24])
            ) + self.sample([None, "x", "_1", "9_", "r_a_b"], 2)
            axes = self.sample(
                ["r", "t", "m", "y", "y_old", "r", "1", None, "other"], 6
            )
            fields = {
                "lineObjectIds": axes[:3],
                "columnObjectIds": axes[3:],
                "selectedFilterIds": filters * 2,
            }
            document = {
                name: self.mostly(items, [None])
                for name, items in fields.items()
                if self.random() > 0.1
            }
            text = json.dumps({**document, "id": "0"}, indent=self.choice([None, "\t"]))
            invalid_payloads = [None, "", text[:-1], "[]", "{'id': '1'}"]
            rows.append(
                (
                    selection_id,
                    self.randrange(1, 4),
                    self.mostly(text, invalid_payloads, 0.2),
                )
            )
        return rows

    def record(
        self, series_codes: tuple, month_offset: int, error_rate: float
    ) -> tuple:
        """Generate a record's `series_key`, `attrs` and `obs`, corrupting each with probability `error_rate`."""
        key = [
            (concept, code)
            for concept, code in zip(("s_AREA", "s_KIND", "s_GOODS"), series_codes)
            if code
        ]
        edge_case_entry = (
            self.choice(["s_TERR", "s%", "%_A", "s\\AREA", "", None]),
            self.choice([series_codes[0], "?", "", None]),
        )
        attrs = [
            ("EI", "%"),
            (
                "PERIOD",
                self.mostly(
                    MONTH_NAMES[month_offset % 12],
                    ["Май", " май", "", None],
                    error_rate,
                ),
            ),
        ]
        obs = [
            (
                self.mostly(
                    str(2021 + month_offset // 12),
                    ["0224", "24", "2024 ", "", None],
                    error_rate,
                ),
                self.number(error_rate),
            )
        ]
        return (
            self.mostly(
                key,
                [
                    None,
                    [],
                    key[:1],
                    key[::-1],
                    [edge_case_entry, *key[1:]],
                    [None, *key],
                    key + key,
                ],
                error_rate,
            ),
            self.mostly(
                attrs,
                [None, [], attrs[::-1], [*attrs, ("NOTE", " a "), ("NOTE", "b")]],
                error_rate,
            ),
            self.mostly(
                obs,
                [None, [], [None], [*obs, (obs[0][0], "77"), ("2020", "1")]],
                error_rate,
            ),
        )

    def sdmx_series(self) -> list[tuple]:
        base_series = [(1, (region, "01", "g3")) for region in REGIONS]
        base_series += [(2, ("7", "01", None)), (2, ("8", "01", ' a,"b\n'))]
        extra_series = [
            (2, (region, kind, "g9"))
            for region in ("7", "100")
            for kind in ("02", "10", "1", "5")
        ]
        record_specs = [
            (dataset_id, series_codes, month_offset, 0.004)
            for dataset_id, series_codes in base_series + extra_series
            for month_offset in range(48)
        ]
        record_specs += [
            (self.randrange(1, 4), self.choice(base_series)[1], self.randrange(48), 0.3)
            for _ in range(200)
        ]
        record_specs += [(1, base_series[0][1], 40, 0.02)] * 300
        return [
            (
                self.mostly(1, range(1, 7), 0.6),
                dataset_id,
                self.moment(),
                *self.record(series_codes, month_offset, error_rate),
            )
            for dataset_id, series_codes, month_offset, error_rate in record_specs
        ]

    def code_list(self) -> tuple:
        concept, codes = self.choice(
            [
                ("s_AREA", list(REGIONS)),
                ("s_KIND", ["01", "02", "1", "10"]),
                ("s_GOODS", [f"g{n}" for n in range(8)]),
            ]
        )
        descriptions = [
            ["a"],
            ["a"],
            [" a\t", "b"],
            ["b & <c>"],
            ["\u00a0a"],
            [" "],
            [None, "c"],
            [],
            None,
        ]
        entries = [
            self.mostly(
                (
                    self.mostly(code, [None]),
                    self.choice([*codes, None, "gone"]),
                    self.choice(descriptions),
                ),
                [None],
            )
            for code in self.choices(codes, k=len(codes))
        ]
        return self.mostly(
            concept, [None, "sXAREA", "s_area", "s\\AREA", ""], 0.15
        ), self.mostly(entries, [None, []])

    def code_lists(self) -> list[tuple]:
        cyclic_chain = [
            (str(depth), str(depth + 1), ["deep"]) for depth in range(20)
        ] + [("20", "13", None)]
        rows = [
            (
                self.randrange(1, 6),
                self.mostly(1, [2], 0.3),
                self.moment(),
                *self.code_list(),
            )
            for _ in range(50)
        ]
        return [*rows, (9, 3, TIMESTAMPS[0], "s_DEEP", cyclic_chain)]

    def sdmx_messages(self) -> list[tuple]:
        messages = []
        for _ in range(60):
            prefix = self.choice(["", "ns3:"])
            code_lists_xml = "".join(
                code_list_element(*self.code_list(), prefix)
                for _ in range(self.choice([1, 8, 8]))
            )
            records = [
                self.record(
                    (self.choice(list(REGIONS)), "01", "g3"), self.randrange(48), 0.15
                )
                for _ in range(9)
            ]
            series_elements = [
                series_element(*record, prefix)
                for record in self.choices(records, k=self.choice([0, 1, 9, 9]))
            ]
            text = build_sdmx_message(
                code_lists_xml,
                "".join(
                    self.mostly(element, [f"<!-- {element} -->"])
                    for element in series_elements
                ),
                prefix,
            )
            ascii_text = text.encode("ascii", "xmlcharrefreplace").decode()
            text = self.choice([text, f'<?xml version="1.0"?>\r\n{text}\n', ascii_text])
            invalid_payloads = [
                None,
                "",
                text[:-3],
                text[: len(text) // 2],
                text + "x",
                text + text,
                "<html><p>busy</p></html>",
            ]
            selection_id = self.mostly(self.randrange(30), [3], 0.3)
            messages.append(
                (
                    selection_id,
                    1,
                    self.choice(TIMESTAMPS),
                    self.mostly(text, invalid_payloads, 0.25),
                )
            )
        return self.numbered(messages)

    def events(self) -> list[tuple]:
        timestamps = [None, *(datetime(2024, 1, day) for day in range(1, 20))]
        values = [None, float("nan"), float("inf"), -1.5, 0.0, 2.0]
        return [
            (
                self.randrange(9),
                self.choice(timestamps),
                1,
                "click",
                self.choice(values),
                None,
            )
            for _ in range(200)
        ]


def _make_indicator_name(source_id: int) -> str:
    return f"{'Я😀zＡ'[source_id % 4]} & показатель > {source_id % 5}"


def _build_member_rows() -> list[tuple]:
    return [
        *((f"r_{code}", "region", code, name) for code, name in REGIONS.items()),
        ("r_again", "region", "6", "Первая область"),
        ("r_twice", "region", "7", "Город Третий"),
        *((f"t_{code}", "type", code, code) for code in ("01", "02", "10", "1")),
        *(
            (f"m_{index}", "month", name, name)
            for index, name in enumerate(MONTH_NAMES)
        ),
        *((f"y_{year}", "year", str(year), str(year)) for year in range(2022, 2025)),
        ("y_old_1", "year", "2021", "2021"),
        ("other_1", "unit", "%", "percent"),
    ]
