"""Generate small input tables with a high proportion of edge cases.

All data is synthetic, including the malformed text. Values are drawn from small pools so that
ties, duplicates and boundary values occur frequently.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import make_calendar_row

NAN, INF = float("nan"), float("inf")
HOT_ORDER_NUMBER = "hot"
FEED_START = datetime(2025, 3, 3)

# The last two sort differently by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [None, "", " ", "a ", "A", "Ａ", "😀"]
LOCATIONS = (
    ["WEB"] * 8 + ["LC00001", "LC00003", "LC00102", "lc00001"] * 2 + EDGE_CASE_STRINGS
)
ITEMS = ["bag"] * 12 + ["SK100000007", "milk", "tea"] * 4 + EDGE_CASE_STRINGS
BAD_DATES = [
    *(
        None,
        "",
        "soon",
        "2023-02-29",
        "2023-13-1",
        "23-1-1",
        "0000-01-01",
        "2023-001-01",
    ),
    *(
        "2023-04-03 ",
        "2023-04-03\n",
        "2023-04-03T00:00",
        "+2023-04-03",
        "２０２３-04-03",
        "2023-4",
    ),
]
AMOUNTS = [1.0, 2.0, 5.0] * 6 + [
    0.0,
    -0.0,
    -2.0,
    0.1 + 0.2,
    1.005,
    -1.005,
    2.675,
    0.125,
    1e-7,
]
AMOUNTS += [NAN, INF, -INF]
PRICES = [1.0, 2.0] * 10 + [0.25, 0.24, 4.0, 4.01, 8.0, 8.5, 1.005, 0.0, -1.0, NAN, INF]
QUANTITIES = [1] * 8 + [2, 2, 3, 30, 0, -1, -2]
FIELD_TEXT = [
    *(
        "",
        " 7 ",
        "\t7",
        "+007",
        "-0",
        "2147483647",
        "2147483648",
        "-2147483648",
        "1.0",
        ".5",
        "5.",
    ),
    *(
        ".",
        "1e3",
        "1E-2",
        "1e",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1_0",
        "٣",
        "1,5",
        '"1"',
    ),
]
GAPS = [timedelta(hours=hours) for hours in (0, 0, 0, 1, -1, 3)]
GAPS += [timedelta(hours=1, microseconds=1), timedelta(seconds=-3599)]
DELAYS = [timedelta(seconds=2)] * 8 + [
    timedelta(hours=h) for h in (0, 24, -24, 23, -23, 9000)
]
DELAYS += [timedelta(hours=24, microseconds=1), timedelta(hours=-24, microseconds=-1)]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        month_starts = [
            date(year, month, 1) for year in (2023, 2024) for month in range(1, 13)
        ]
        self.days = [
            start + timedelta(days) for start in month_starts for days in (0, 2, 10, 28)
        ]
        self.days += [
            date(2020, 12, 31),
            date(2021, 1, 3),
            date(2021, 12, 31),
            date(2024, 12, 30),
        ]
        self.orders = [f"o{i}" for i in range(400)] + EDGE_CASE_STRINGS

    def repeat_some(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.sample(rows, len(rows) // 12)
        self.random.shuffle(rows)
        return rows

    def spell(self, day: date) -> str:
        return f"{day.year}-{day.month:0{self.pick([1, 2])}}-{day.day:0{self.pick([1, 2])}}"

    def date_id(self, day: date | None = None) -> str | None:
        if self.random.random() < 0.1:
            return self.pick(BAD_DATES + ["1999-12-31", "9999-12-31", "0001-1-1"])
        return self.spell(day or self.pick(self.days))

    def order(self) -> str | None:
        return (
            HOT_ORDER_NUMBER if self.random.random() < 0.3 else self.pick(self.orders)
        )

    def header(self, order: str | None) -> tuple:
        return order, self.pick(LOCATIONS), self.date_id()

    def line(self, order: str | None) -> tuple:
        line_num = self.pick([1, 1, 2, 2, 3, 4, 5, 0, -1, 64, 65, 2**31 - 1])
        line_num = (
            self.random.randrange(1, 400) if order == HOT_ORDER_NUMBER else line_num
        )
        is_rare = self.random.random() < 0.1
        item = f"rare{self.random.randrange(80)}" if is_rare else self.pick(ITEMS)
        return (
            order,
            line_num,
            item,
            self.pick(QUANTITIES),
            self.pick(PRICES),
            self.pick(AMOUNTS),
        )

    def calendar(self) -> list[tuple]:
        days = self.days[2:] + [
            FEED_START.date() + timedelta(offset) for offset in range(11)
        ]
        rows = [list(make_calendar_row(day, self.spell(day))) for day in days]
        for row in self.random.sample(rows, 20):
            row[self.random.randrange(1, 10)] += self.pick([-1, 1, 100])
        bad_date_rows = [(bad_date, *rows[0][1:]) for bad_date in BAD_DATES]
        return self.repeat_some([tuple(row) for row in rows] + bad_date_rows)

    def star(self) -> tuple[list[tuple], list[tuple], list[tuple]]:
        headers = [self.header(order) for order in self.orders[20:] + self.orders[-40:]]
        headers += [
            (HOT_ORDER_NUMBER, "WEB", "2023-4-3"),
            (HOT_ORDER_NUMBER, None, "2024-04-03"),
        ]
        lines = [self.line(self.order()) for _ in range(2600)]
        for original in self.orders[30:50]:
            for duplicate in (f"{original}-again", f"a-{original}"):
                headers += [
                    (duplicate, *row[1:]) for row in headers if row[0] == original
                ]
                lines += [
                    (duplicate, 9, *row[2:]) for row in lines if row[0] == original
                ]
        return self.repeat_some(headers), self.repeat_some(lines), self.calendar()

    def changes(self) -> list[tuple]:
        rows = []
        for change_id in self.random.sample(range(1000), 300):
            changed_at = datetime(2025, 3, 9, self.pick([1, 2, 3]), 30)
            state = self.pick(
                [("WEB", "2023-04-03"), ("WEB", "2023-4-3"), (None, None), None]
            )
            header = (self.order(), *(state or self.header(None)[1:]))
            rows.append(
                (
                    change_id,
                    self.pick([1, 2, 5]),
                    changed_at,
                    self.random.random() < 0.2,
                    *header,
                )
            )
        return rows

    def text_lines(self, prefix: str, records: list[tuple]) -> list[tuple]:
        lines = ["", "   ", "\t", ",", "a;b;c", "x" * 3000]
        for record in records:
            fields = ["" if value is None else str(value) for value in record]
            if self.random.random() < 0.25:
                fields[self.random.randrange(len(fields))] = self.pick(FIELD_TEXT)
            lines.append(
                self.pick([",", ",", " , "]).join(fields) + self.pick([""] * 30 + [","])
            )
        rows = [
            (f"{prefix} {self.pick('abcA')}.csv", i, line)
            for i, line in enumerate(lines, 1)
        ]
        return rows + [(f"{prefix}-blank.csv", 1, " ")]

    def swaps(self) -> list[tuple]:
        def make_swap(swap_id: int) -> tuple:
            requested, offered = (self.line(None)[2] for _ in range(2))
            return (
                swap_id,
                *self.header(None)[1:],
                requested,
                offered,
                self.pick([True, False, None]),
            )

        rows = [make_swap(swap_id) for swap_id in range(600)]
        return rows + [(-1 - swap_id, *rest) for swap_id, *rest in rows[:50]]

    def message(self, message_id: int, sent_at: datetime, record: tuple) -> tuple:
        return message_id, sent_at, sent_at + self.pick(DELAYS), *record

    def feeds(self) -> tuple[list[tuple], list[tuple]]:
        """Generate twelve days of header and line messages spanning a DST transition."""
        headers, lines = [], []
        for i in range(500):
            sent_at = FEED_START + timedelta(minutes=30 * self.random.randrange(576))
            order = self.pick(
                [f"live{i}"] * 4 + [HOT_ORDER_NUMBER, HOT_ORDER_NUMBER, None, ""]
            )
            header = order, self.pick(LOCATIONS), self.date_id(sent_at.date())
            headers.append(self.message(i, sent_at, header))
            for _ in range(self.pick([0, 1, 1, 2, 3])):
                lines.append(
                    self.message(
                        -len(lines), sent_at + self.pick(GAPS), self.line(order)
                    )
                )
        return self.repeat_some(headers), self.repeat_some(lines)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return edge-case rows for every input table, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    headers, lines, calendar = gen.star()
    header_feed, line_feed = gen.feeds()
    batches = [(*gen.line(gen.order()), gen.pick([-1, 1, 2, 7])) for _ in range(400)]
    return {
        "order_headers": headers,
        "order_lines": lines,
        "calendar_days": calendar,
        "line_batches": gen.repeat_some(batches),
        "header_changes": gen.changes(),
        "header_csv": gen.text_lines("headers", headers),
        "line_csv": gen.text_lines("lines", lines),
        "calendar_csv": gen.text_lines("calendar", calendar),
        "header_feed": header_feed,
        "line_feed": line_feed,
        "item_swaps": gen.swaps(),
    }
