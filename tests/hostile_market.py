"""A small synthetic market dataset covering the edge cases that the input tables allow.

Values are sampled from short lists so that ties, zero divisors and rounding midpoints occur frequently.
"""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quietbid.schemas import STAGED_TABLES, TABLES

TICKERS = [
    "",
    " ",
    "AB",
    "ab",
    "AB ",
    "ABB",
    "A'B",
    "Ａ",
    "É",
    "😀",
    "NULL",
    *(f"T{n}" for n in range(10)),
]
BROKER_CODES = ["A1", "a1", " A1", "", "Ü", *(f"B{n}" for n in range(7))]
DAYS = [dt.date(2024, 1, 20) + dt.timedelta(3 * n + n % 2) for n in range(85)]
TEXTS = [None, "Plain", "plain ", 'a "b", c', "商会", "\\"]
BAD_FIELDS = [
    "",
    "NULL",
    "NaN",
    '"null"',
    " 1",
    "1e3",
    "+.5",
    "-0.005",
    "999.995",
    "2024-02-30",
    "2024-3-01",
    '"',
    'a"b',
    "TRUE",
    "x" * 11,
]


def write_input_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, spec in TABLES.items():
        records = [
            dict(zip(spec.columns, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(spec.schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class EdgeCaseMarketGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        choice = self.random.choice
        flags = [True, False, None]
        tables = {
            "market_data": self.with_copies(
                [(*key, *self.bar(), self.traded_value()) for key in self.keys(0.9)]
            ),
            "expert_scores": self.with_copies(
                [(*key, *(self.score() for _ in range(5))) for key in self.keys(0.3)]
            ),
            "stock_scores": self.with_copies(
                [
                    (
                        *key,
                        self.score(),
                        choice(TEXTS),
                        self.score(),
                        choice(TEXTS),
                        choice(TEXTS),
                    )
                    for key in self.keys(0.5)
                ]
            ),
            "issuers": [
                (
                    t,
                    choice(TEXTS),
                    choice(TEXTS),
                    choice(TEXTS),
                    choice([None, 5]),
                    None,
                    choice(flags),
                    choice(flags),
                )
                for t in TICKERS[2:]
            ],
            "stocks": [
                (
                    t,
                    choice(TEXTS),
                    choice(TEXTS),
                    choice(TEXTS),
                    choice([1, 1, 0, 2, None]),
                )
                for t in TICKERS[:-3]
            ],
            "price_feed": self.with_copies(self.feed()),
            "broker_summary": self.with_copies(self.broker_rows()),
            "brokers": [
                (code, choice(TEXTS), choice(flags), None) for code in BROKER_CODES[2:]
            ],
            "index_daily": self.with_copies(
                [
                    (code, day, self.price(), None, None)
                    for code in ("BROAD", "broad")
                    for day in self.random.sample(DAYS[9:], 40)
                ]
            ),
            "ticker_requests": [
                (request_id, dt.datetime(2024, 10, 1), text)
                for request_id, text in enumerate(
                    [
                        None,
                        "t1 ",
                        "\tT1",
                        "T",
                        "T11",
                        "1T",
                        "é",
                        "ABBB",
                        "x" * 900,
                        *TICKERS,
                    ]
                    * 2
                )
            ],
        }
        return tables | {"staged_lines": self.staged_lines(tables)}

    def keys(self, fraction: float) -> list[tuple]:
        return [
            (ticker, day)
            for ticker in TICKERS
            for day in DAYS
            if self.random.random() < fraction
        ]

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        """Add duplicate rows, and introduce skew by repeating one row until it is about a third of the table."""
        skewed_rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + [self.random.choice(rows)] * (len(rows) // 2)
        )
        return self.random.sample(skewed_rows, len(skewed_rows))

    def price(self) -> Decimal | None:
        return self.random.choice(
            [
                None,
                Decimal(0),
                *map(
                    Decimal, ["48.8", "97.6", "50", "100", "100", "100", "100.005"] * 4
                ),
            ]
        )

    def score(self) -> Decimal | None:
        return self.random.choice(
            [None, *map(Decimal, ["0.10", "0.20", "0.30", "50", "50", "-1"])]
        )

    def bar(self) -> tuple:
        return (
            self.price(),
            self.price(),
            self.price(),
            self.price(),
            self.random.choice([None, 0, 100, 10**8, 10**8]),
        )

    def traded_value(self) -> int | None:
        return self.random.choice([None, 0, 10**9, 10**9, 2 * 10**9, 2 * 10**10])

    def feed(self) -> list[tuple]:
        future_keys = [
            (ticker, DAYS[-1] + dt.timedelta(2)) for ticker in [*TICKERS, "NEW"]
        ]
        keys = self.keys(0.3) + self.keys(0.1) + future_keys
        timestamps = [
            dt.datetime(2024, 9, 1, 23) + dt.timedelta(minutes=20 * n) for n in range(7)
        ]
        return [
            (row_id, *key, *self.bar(), 0, self.random.choice(timestamps))
            for row_id, key in enumerate(keys)
        ]

    def broker_rows(self) -> list[tuple]:
        rows = []
        for key in self.keys(0.7):
            for code in self.random.sample(
                BROKER_CODES, self.random.choice([1, 2, 11])
            ):
                buy = self.random.choice([0, 3, 3, 7])
                sell = self.random.choice([0, 0, 0, 3, 9, -1])
                row = (
                    *key,
                    code,
                    buy,
                    buy * self.random.choice([7, 10**11]),
                    sell,
                    sell * 7,
                )
                rows.append(
                    tuple(
                        None if self.random.random() < 0.02 else value for value in row
                    )
                )
        return rows

    def staged_lines(self, tables: Mapping[str, list[tuple]]) -> list[tuple]:
        files = {
            "export/d 1/a+b%20.tsv": [
                "h\tNULL",
                "",
                "NULL",
                'a,b\t"q"\t\\N\tnull\t\t',
                "é \t x",
            ],
            "export/d 1/deeper/no.tsv": ["x"],
            "models/[x]/{é}.YaMl": ["é", ""],
            "top.yaml": ["a"],
            "models/.d/_base.yaml": ["a"],
            "stage/_retry/issuers.csv": ["h", "RETRY,,,,,,,"],
            "export/_retry/b.tsv": ["h"],
            "stage/d0/other.csv": ["h", "x"],
            "stage/header only/issuers.csv": ["h"],
        }
        for spec in STAGED_TABLES:
            lines = [self.csv_line(row) for row in tables[spec.name]]
            files[f"stage/d0/{spec.name}.csv"] = lines[::2]
            files[f"stage/d=1 é*/{spec.name}.csv"] = ["", *lines[1::2], " ", ""]
        return [
            (path, line_no, line)
            for path, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ]

    def csv_line(self, row: tuple) -> str:
        fields = ["" if value is None else str(value) for value in row]
        fields = [
            '"' + field.replace('"', '""') + '"' if "," in field else field
            for field in fields
        ]
        if self.random.random() < 0.1:
            fields[self.random.randrange(len(fields))] = self.random.choice(BAD_FIELDS)
        return ",".join(fields)
