"""Small synthetic feeds that cover the edge cases the table schemas allow.

They include nulls throughout, extreme IDs and sequence numbers, fractional seconds, timestamps
before 1970 and across midnight, gaps exactly on every threshold, and skew from one row duplicated
until it makes up about a third of its table.
"""

import random
from datetime import UTC, datetime

from clicktide.sources import tables
from tests.support import at

IDS = [1, 2, 3, 7, -7, 0, 2**63 - 1, -(2**63)]
URLS = [
    "/",
    "/a",
    "/A",
    "/b?x=1",
    "/é",
    "/e\u0301",
    "/～",
    "/🎁",
    "",
    "/a.css",
    "/a.css?v=1",
]
URLS += ["/a.PNG", "/x?f=a.png", "/a.js\n"]
IP_ADDRESSES = ["192.0.2.1", "192.0.2.2", "192.0.2.1 ", "2001:db8::1", ""]
TIME_STEPS_SECONDS = [0, 0, 0, 0.000001, 0.25, 1, 1, 1, 2, 3, 5]
TIME_GAPS_SECONDS = [60, 300, 899, 900, 1800, 1801, 3600]
LAGS_SECONDS = [1, 2, 5, 6, 7, 30, 61, 62, 300, 661, 700, 4000]
PRE_EPOCH_TIME = datetime(1969, 12, 31, 23, 59, 58, 500_000, tzinfo=UTC)

# Deliberately malformed field values.
MALFORMED_NUMBERS = [
    "",
    " 7",
    "7 ",
    "7.0",
    "+7",
    "007",
    "-0",
    "--7",
    "٧",
    "7\u2028",
    "1e3",
    '"7"',
    "n/a",
]
MALFORMED_NUMBERS += [
    str(2**31),
    str(2**63),
    "0" * 30 + "7",
    "1741478400000",
    "9999999999",
    "17",
]
MALFORMED_LOG_TIMES = [
    "30/02/2025:00:00:00",
    "9/03/2025:00:00:00",
    "09/03/2025:24:00:00",
    "",
]
MALFORMED_LOG_TIMES += [
    "09/03/2025:00:00:60",
    "09/Mar/2025:00:00:00",
    "29/02/2024:02:30:00",
]
MALFORMED_LOG_TIMES += [
    "09/03/0000:00:00:00",
    "29/02/1900:00:00:00",
    "[09/03/2025:00:00:00",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def times(self, count: int):
        now = -600
        for index in range(count):
            now += (
                self.pick(TIME_GAPS_SECONDS)
                if self.chance(0.04)
                else self.pick(TIME_STEPS_SECONDS)
            )
            now = now + 86_400 if index == count * 3 // 4 else now
            now = int(now) if self.chance(0.5) else now
            yield at(now - self.pick(LAGS_SECONDS) if self.chance(0.2) else now)

    def records(self, count: int, make_fields) -> list[tuple]:
        """Build rows from ``make_fields(index)`` and a timestamp, then inject edge cases."""
        return self.disturbed(
            [(*make_fields(i), ts) for i, ts in enumerate(self.times(count))]
        )

    def disturbed(self, clean_rows: list[tuple]) -> list[tuple]:
        rows = [
            tuple(None if self.chance(0.03) else value for value in row)
            for row in clean_rows
        ]
        rows.insert(len(rows) // 3, (*clean_rows[0][:-1], PRE_EPOCH_TIME))
        middle = len(clean_rows) // 2
        for _ in range(middle):
            rows.insert(
                self.random.randrange(middle, len(rows) - middle // 2),
                clean_rows[middle],
            )
        seqs = sorted(self.random.sample(range(-10_000, 10_000), len(rows) - 2))
        return [
            (seq, *row)
            for seq, row in zip([-(2**63), *seqs, 2**63 - 1], rows, strict=True)
        ]

    def code(self, valid_codes: list[str], index: int, count: int) -> str:
        """Pick a valid code or, occasionally, a malformed variant.

        The row that will be duplicated always gets the first valid code.
        """
        if index == count // 2:
            return valid_codes[0]
        code = self.pick(valid_codes)
        return (
            self.pick([code.swapcase(), f"{code} ", ""]) if self.chance(0.05) else code
        )

    def orders_and_receipts(self) -> tuple[list[tuple], list[tuple]]:
        events, receipts = [], []
        for order_id, created_at in enumerate(self.times(120)):
            start = (created_at - at(0)).total_seconds()
            create_offsets = range(self.pick([0, 1, 1, 2]))
            events += [
                (order_id, "create", "", at(start + offset))
                for offset in create_offsets
            ]
            for _ in range(self.pick([0, 1, 1, 2])):
                paid_at = start + self.pick(
                    [-5, 0, 0, 1, 60, 899.999999, 900, 901, 5000]
                )
                tx_id = self.pick(
                    [f"t{order_id}"] * 4 + [f"T{order_id}", "t0", "t0", " ", ""]
                )
                events.append(
                    (order_id, self.pick(["pay"] * 8 + ["refund"]), tx_id, at(paid_at))
                )
                for _ in range(self.pick([0, 1, 1, 2])):
                    lag = self.pick([-6, -5, -4, -3, 0, 3, 3.000001, 4, 5, 6, 7200])
                    receipts.append(
                        (tx_id, self.pick(["card", "Card", ""]), at(paid_at + lag))
                    )

        def arrival_time(row):
            return row[-1].timestamp() + (
                self.pick(LAGS_SECONDS) * 5 if self.chance(0.2) else 0
            )

        return tuple(
            self.disturbed(sorted(rows, key=arrival_time))
            for rows in (events, receipts)
        )

    def line(self, feed: str, row: tuple) -> str:
        *values, ts = ("" if value is None else value for value in row[1:])
        fields = [str(value).replace("\n", "") for value in values]
        if feed == "access":
            time = ts and f"{ts:%d/%m/%Y:%H:%M:%S}"
            time = self.pick(MALFORMED_LOG_TIMES) if self.chance(0.1) else time
            fields = [*fields[:2], "-", time, "+0800", *fields[2:]]
            separator = " "
        else:
            fields = [*fields, ts and str(int(ts.timestamp()))]
            separator = ","
        if self.chance(0.2):
            fields[self.random.randrange(len(fields))] = self.pick(MALFORMED_NUMBERS)
        text = separator.join(fields)
        malformed = [
            "",
            text[: len(text) // 2],
            f"{text}{separator}extra",
            f"{text}\r",
            f" {text}",
        ]
        return self.pick(malformed) if self.chance(0.1) else text

    def landed_lines(self, feeds: dict[str, list[tuple]]) -> list[tuple]:
        lines = [
            ("mystery", "other", 1, "1,2,3"),
            ("receipt", "whole", 1, "t1,card,1741478400"),
        ]
        lines += [("behavior", "marked", 1, "\N{BYTE ORDER MARK}1,1,1,pv,1741478400")]
        lines += [("behavior", "marked", 2, "1,1,1,pv,1741478400\n1,1,1,pv,1741478400")]
        for feed, rows in feeds.items():
            for index, row in enumerate(rows):
                lines.append(
                    (feed, f"{feed}/{index % 3}", index // 3 + 1, self.line(feed, row))
                )
        return [(seq, *line) for seq, line in enumerate(lines)]

    def topic(self, behavior_rows: list[tuple]) -> list[tuple]:
        records = []
        for offset, row in enumerate(behavior_rows):
            payload = None if self.chance(0.03) else self.line("behavior", row)
            records.append((offset, self.pick([0, 0, 1, 5]), at(offset), payload))
            if self.chance(0.4):
                records.append(self.pick([records[0], self.pick(records)]))
        return records

    def reviews(self, logins: list[tuple]) -> list[tuple]:
        login_seqs = [row[0] for row in logins] + [None, 20_000]
        verdicts = ["attack", "attack", "owner", "unsure", "Attack", None]
        return [
            (seq, self.pick(login_seqs), self.pick(verdicts), None)
            for seq in range(600)
        ]

    def commits(self) -> list[tuple]:
        groups = ["Consumer-Group", "consumer-group ", "", None]
        shards = [0, 1, 5, 9, None]
        offsets = [-1, 0, 100, 200, 2**63 - 1, None]
        commits = [
            (self.pick(groups), self.pick(shards), self.pick(offsets))
            for _ in range(30)
        ]
        group_positions = [(0, 300), (0, 120), (0, None), (1, -1), (9, 0)]
        commits += [("consumer-group", *position) for position in group_positions] + [
            ("lost", 9, 0)
        ]
        return [(seq, *commit, at(-seq)) for seq, commit in enumerate(commits)]


def make_tables(seed: int) -> dict[tables.Table, list[tuple]]:
    """Generate the rows of every table, in arrival order."""
    generator = _EdgeCaseGenerator(seed)
    pick, num_rows = generator.pick, 300

    def pick_code(index: int, *valid_codes: str) -> str:
        return generator.code(list(valid_codes), index, num_rows)

    behaviors = ("pv", "pv", "cart", "buy", "fav")
    methods = ("GET", "GET", "POST")
    behavior = generator.records(
        num_rows,
        lambda i: (pick(IDS), pick(IDS), pick([1, 2, -3]), pick_code(i, *behaviors)),
    )
    access = generator.records(
        num_rows,
        lambda i: (
            pick(IP_ADDRESSES),
            pick(["-", "7"]),
            pick_code(i, *methods),
            pick(URLS),
        ),
    )
    app_events = generator.records(
        num_rows,
        lambda i: (
            f"device-{generator.random.randrange(60)}",
            pick_code(i, "INSTALL", "DOWNLOAD", "PURCHASE", "UNINSTALL"),
            pick_code(i, "mail", "store"),
        ),
    )
    clicks = generator.records(
        num_rows,
        lambda i: (pick(IDS[:4]), pick([1, -1]), pick_code(i, "north", "süd"), "town"),
    )
    logins = generator.records(
        num_rows,
        lambda i: (
            pick(IDS[:2] * 3 + IDS),
            pick(IP_ADDRESSES),
            pick_code(i, "fail", "fail", "success"),
        ),
    )
    orders, receipts = generator.orders_and_receipts()
    feeds = {
        "behavior": behavior,
        "access": access,
        "ad_click": clicks,
        "login": logins,
    }
    return {
        tables.BEHAVIOR_LOG: behavior,
        tables.ACCESS_LOG: access,
        tables.APP_EVENTS: app_events,
        tables.AD_CLICK_LOG: clicks,
        tables.LOGIN_LOG: logins,
        tables.ORDER_LOG: orders,
        tables.RECEIPT_LOG: receipts,
        tables.LANDED_LINES: generator.landed_lines(
            {**feeds, "order": orders, "receipt": receipts}
        ),
        tables.BEHAVIOR_TOPIC: generator.topic(behavior),
        tables.LOGIN_REVIEWS: generator.reviews(logins),
        tables.OFFSET_COMMITS: generator.commits(),
    }
