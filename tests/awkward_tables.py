"""A small dataset made mostly of edge-case values, skewed so that one key holds a third of each table.

All data is synthetic, and the text is deliberately malformed.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq

from tallyline.sources import tables
from tests.support import MIDNIGHT, TAXI_RANK, UPTOWN, arrow_table, at, fare, ride_event

_EPOCH = -MIDNIGHT.timestamp()
_CUTOFF_MS = 1_709_511_601_000

_SECONDS = [
    0,
    0,
    1,
    9,
    10,
    59,
    60,
    100,
    101,
    3599,
    3600,
    7300,
    11_000,
    410_400,
    410_401,
    540_000,
]
_EXTREME_SECONDS = [_EPOCH, _EPOCH - 1, _EPOCH - 4000, 9e9]
_DURATIONS = [-50, 0, 1, 59, 60, 600, 3600, 7200, 7201, 86_400, 86_401]
_VALID_POINTS = [
    TAXI_RANK,
    TAXI_RANK,
    UPTOWN,
    (-73.9843, 40.7497),
    (-73.9829, 40.7509),
    (-74.0, 40.5),
    (-74.0, 41.0),
]
_BOUNDARY_POINTS = [
    (-74.0499, 40.75),
    (-73.7001, 40.7513),
    (-73.9857, 40.78),
    (-73.96, 40.7484),
]
_INVALID_POINTS = [
    (-74.05, 40.75),
    (-73.7, 40.75),
    (0, 0),
    (None, 40.7),
    (math.nan, 41),
    (73.9, 40.7),
    (1e30, -math.inf),
]
_AMOUNTS = [0.0, 0.125, -0.125, 2.5, 14.35, -3.0, 1e-7, 1e9, None, math.nan, math.inf]
_PAYMENTS = ["CRD", "CRD", "CSH", "crd", " CRD", '"CRD"', "", None, "a,b", "a\nb"]
_TEXTS = [
    "Ada",
    "ada",
    "Adé",
    "Ade\u0301",
    "",
    '"Ada"',
    "A\tda",
    "\uff21",
    "\U0001f4da",
    "back\\slash",
]
_INTEGERS = [
    "+5",
    "-5",
    "007",
    "",
    " 5",
    "5 ",
    "5.0",
    "\u0665",
    "32768",
    "2147483648",
    "9223372036854775808",
    "x",
]
_DECIMALS = [
    "",
    "+1.5",
    "-2",
    "1e3",
    "1E-3",
    ".5",
    "5.",
    "NaN",
    "Infinity",
    "1e999",
    "1f",
    "0x1p3",
    "1.5\t",
    ".",
]
_TIMES = [
    *(
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:55",
        "9999-12-31 23:00:00",
        "2024-02-29 00:00:00",
    ),
    *(
        "2023-02-29 00:00:00",
        "2024-03-11 24:00:00",
        "2024-03-11 06:00:60",
        "2024-3-11 06:00:00",
    ),
    *("2024-03-11T06:00:00", "2024-03-11", " 2024-03-11 06:00:00", ""),
]
_PROSE = [
    "fox",
    "Fox",
    "fox,",
    "an",
    "",
    "",
    "it's",
    "naïve_1",
    "a\tb",
    "a\u00a0b",
    "\U0001f98a\U0001f98a",
    "!?!",
]
_SIDE_LINES = [
    "\ufeffmarked",
    "key=value",
    "key=value",
    "",
    None,
    "100% fox.den",
    "a_c [x]",
]
_PROBES = [
    "key",
    "KEY",
    "",
    None,
    "%",
    "k_y",
    "k.y",
    "[x]",
    "value\nkey",
    "valuekey",
    "\ufeff",
    '"',
    " ",
]


def write_edge_case_tables(data_dir: Path) -> str:
    gen = _EdgeCaseGenerator()
    burst = [(seq, 3, seq, at(300), "Sudden") for seq in range(10**6, 10**6 + 100)]
    late_events = [
        ride_event(10**6 + i, 900 + i, "START", 10_800 + 10 * i, received=500_000)
        for i in range(3)
    ]
    records_by_table = {
        tables.RIDE_EVENTS: gen.numbered(400, gen.ride_event) + late_events,
        tables.RIDE_FARES: gen.numbered(200, gen.fare),
        tables.RIDE_LINES: gen.numbered(300, gen.ride_line),
        tables.FARE_LINES: gen.numbered(300, gen.fare_line),
        tables.ORDER_LINES: gen.numbered(300, gen.order_line),
        tables.BOOK_ORDERS: gen.numbered(200, gen.book_order),
        tables.TITLE_FEED: gen.numbered(200, gen.message) + burst,
        tables.ORDER_CELLS: gen.numbered(400, gen.cell),
        tables.TEXT_LINES: gen.numbered(100, lambda seq: (seq, gen.prose(" "))),
        tables.DOCUMENTS: gen.numbered(
            50, lambda seq: (seq, gen.prose(" \n\r"), gen.choice(["en", "EN", None]))
        ),
        tables.LOOKUP_PROBES: enumerate(_PROBES * 2),
        tables.SIDE_LINES: enumerate(_SIDE_LINES),
        tables.SIDE_NUMBERS: [(10,), (None,), (9,), (-4,), (9,)],
    }
    for table, records in records_by_table.items():
        pq.write_table(arrow_table(table, records), table.path_in(str(data_dir)))
    return str(data_dir)


class _EdgeCaseGenerator(random.Random):
    def __init__(self) -> None:
        super().__init__(7)

    def numbered(self, count: int, make_record) -> list[tuple]:
        """Generate records with unique sequence numbers that are unordered, have gaps and may be negative."""
        return [make_record(seq) for seq in self.sample(range(-1000, 10**6), count)]

    def key(self, cardinality: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(cardinality)

    def mostly(self, default, edge_cases: Sequence, edge_case_rate: float = 0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def moment(self) -> float:
        return self.mostly(self.choice(_SECONDS), _EXTREME_SECONDS)

    def point(self) -> tuple:
        return self.mostly(
            self.choice(_VALID_POINTS + _BOUNDARY_POINTS), _INVALID_POINTS
        )

    def ride_event(self, seq: int) -> tuple:
        start = self.moment()
        return ride_event(
            seq,
            self.key(150),
            self.choice(["START", "END"]),
            start,
            start + self.choice(_DURATIONS),
            pickup=self.point(),
            dropoff=self.point(),
            passengers=self.mostly(2, [None, 32_767, -1]),
            taxi=self.key(20),
            driver=self.mostly(self.key(5), [None]),
            received=start
            + self.choice([0, 99.9995, 100, 110, 199.999, 200, 210, 9000]),
        )

    def fare(self, seq: int) -> tuple:
        return fare(
            seq,
            self.key(170),
            self.moment(),
            self.choice(_AMOUNTS),
            tip=self.choice(_AMOUNTS),
            tolls=self.choice(_AMOUNTS),
            payment=self.choice(_PAYMENTS),
            taxi=self.key(20),
            driver=self.mostly(self.key(5), [None]),
        )

    def integer(self, cardinality: int = 60) -> str:
        return self.mostly(str(self.key(cardinality)), _INTEGERS)

    def decimal(self) -> str:
        return self.mostly(
            self.choice(["12.25", "0.1", "-73.99", "40.75"]),
            [*_DECIMALS, " 1.5 ", "-1e39"],
            0.15,
        )

    def time(self) -> str:
        return self.mostly(
            f"2024-03-11 06:0{self.randrange(2)}:{self.choice(['00', '09', '10'])}",
            _TIMES,
            0.2,
        )

    def line(self, separator: str, *tokens: str) -> str | None:
        text = separator.join(tokens)
        malformed = [
            text + separator * 2,
            f"{text}{separator}more",
            separator + text,
            "\ufeff" + text,
        ]
        return self.mostly(text, [None, "", *malformed, text[:9]], 0.2)

    def ride_line(self, seq: int) -> tuple:
        kind = self.mostly(self.choice(["START", "END"]), ["start", "PAUSE", ""])
        numbers = [self.decimal() for _ in range(4)] + [
            self.integer() for _ in range(3)
        ]
        return (
            seq,
            f"rides-{self.key(3)}.gz",
            self.line(",", self.integer(), kind, self.time(), self.time(), *numbers),
        )

    def fare_line(self, seq: int) -> tuple:
        ids = [self.integer() for _ in range(3)]
        amounts = [self.decimal() for _ in range(3)]
        return (
            seq,
            f"fares-{self.key(3)}.gz",
            self.line(",", *ids, self.time(), self.choice(_PAYMENTS[:7]), *amounts),
        )

    def order_line(self, seq: int) -> tuple:
        price = self.mostly(self.decimal(), ["1e300", "21,9"], 0.02)
        tokens = (
            self.integer(),
            _TEXTS[self.key(len(_TEXTS))],
            self.choice(_TEXTS),
            price,
        )
        return seq, f"orders-{self.key(4)}.txt", self.line(" ", *tokens)

    def book_order(self, seq: int) -> tuple:
        return (
            seq % 7,
            self.choice([*_TEXTS, None]),
            self.choice([*_TEXTS, None]),
            self.choice(_AMOUNTS[3:]),
        )

    def message(self, seq: int) -> tuple:
        title = self.mostly(_TEXTS[self.key(len(_TEXTS))], [None, " Ada", "two\nlines"])
        return (
            seq,
            self.key(3),
            seq + 1000,
            at(self.moment() + self.choice([0, 0, 0.000001, 4.999999, 300])),
            title,
        )

    def cell(self, seq: int) -> tuple:
        column = self.choice(
            [("cf1", "name"), ("cf2", "amount"), ("cf3", "groupId"), ("cf3", "groupid")]
        )
        offsets = [
            -601_001,
            -601_000,
            -1001,
            -1000,
            -1,
            0,
            1999,
            2000,
            1_498_999,
            1_499_000,
        ]
        ts_ms = self.mostly(
            _CUTOFF_MS + self.choice(offsets), [0, -1, 2**63 - 1, -(2**63)]
        )
        value = self.line(
            ",", self.choice(_TEXTS), "web", self.decimal(), self.integer(8)
        )
        return seq, f"row{self.key(15)}", *column, ts_ms, value

    def prose(self, separators: str) -> str | None:
        words = self.choices(_PROSE, k=self.randrange(1, 9))
        return self.mostly(
            self.choice(separators).join(words), [None, "", " ", "   ", "\t"], 0.2
        )
