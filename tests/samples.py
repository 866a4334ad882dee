"""Small sample tables for the tests. All records and corrupted values are synthetic."""

from __future__ import annotations

import csv
import io
import itertools
import random
from datetime import datetime, timedelta

from lapsebook.sources.schemas import SOURCES

# Small enough to calculate the expected results by hand. Student 3 is intentionally missing.
EXAMPLE_TABLES = {
    "raw_students": [
        (1, "2026-01-01", "ES", "Paid", "relocator", "english"),
        (2, "2026-01-01", "US", "CRM", "exam_prepper", "french"),
        (4, "2026-01-01", "DE", "WoM", "relocator", "german"),
    ],
    "raw_payments": [
        (101, 1, "2026-02-01 10:00:00", "8", "20"),
        (102, 1, "2026-03-01 10:00:00", "8", "20"),
        (103, 1, "2026-03-29 10:00:00", "8", "20"),
        (201, 2, "2026-03-20 23:00:00", "4", "10"),
        (301, 3, "2026-04-11 08:00:00", "6", "15"),
        (401, 4, "2026-04-20 09:00:00", "4", "10"),
    ],
    "raw_lessons": [
        (1, 1, "2026-02-01 09:00:00", "1"),
        (2, 1, "2026-02-01 10:00:00", "2"),
        (3, 1, "2026-03-01 09:59:59", "1"),
        (4, 1, "2026-03-01 10:00:00", "2"),
        (5, 1, "2026-03-25 12:00:00", "2"),
        (6, 1, "2026-04-01 12:00:00", "2"),
        (7, 2, "2026-03-21 12:00:00", "2"),
        (8, 2, "2026-03-21 13:00:00", "2"),
        (9, 2, "2026-04-17 22:00:00", "1"),
        (10, 3, "2026-04-12 12:00:00", "1"),
        (11, 1, "2026-04-20 12:00:00", "1"),
    ],
}

SKEWED_ACCOUNT_ID = 7
CYCLE_LENGTH = timedelta(days=28)
ONE_MICROSECOND = timedelta(microseconds=1)

INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2026",
    "2026-02-30 10:00:00",
    "2026-01-05 24:00:00",
    "9/1/2026",
]
INVALID_NUMBERS = [None, "", "8h", "1,5", "NaN", "1e12"]
COUNTRIES = ["ES", "ES", "ES", "US", "US", "es", " ES", "", None, 'a,"b"']
COUNTRIES += ["\N{LATIN SMALL LETTER E WITH ACUTE}", "e\N{COMBINING ACUTE ACCENT}"]

# Cycle starts that exercise New York's DST gap and overlap, plus one far outside the usual range.
EDGE_CASE_STARTS = [
    datetime(2026, 3, 8, 2, 30),
    datetime(2025, 10, 5, 1, 30),
    datetime(1969, 12, 20),
]


class _Faker:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.ids = itertools.count(1000)

    def mostly(self, default, alternatives, probability=0.06):
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else default
        )

    def moment(self, start=datetime(2025, 9, 1), days=240) -> datetime:
        timestamp = start + timedelta(seconds=self.random.randrange(days * 86_400))
        return self.mostly(
            timestamp, [timestamp.replace(hour=0, minute=0, second=0)], 0.15
        )

    def time_text(self, timestamp: datetime) -> str | None:
        return self.mostly(
            self.mostly(str(timestamp), [f" {timestamp.isoformat()} "]),
            INVALID_TIMESTAMPS,
            0.04,
        )

    def student(self, student_id) -> tuple:
        choose = self.random.choice
        attribute_choices = (
            COUNTRIES,
            ["Paid", "CRM", None],
            ["relocator", "", None],
            ["english", "a=b"],
        )
        return (
            student_id,
            self.time_text(self.moment()),
            *map(choose, attribute_choices),
        )

    def payment(self, student_id, timestamp: datetime) -> tuple:
        plan_hours = self.mostly(
            self.random.choice("448"), ["0", "-4", "7.5", "5", *INVALID_NUMBERS], 0.15
        )
        price = self.mostly("20", ["18.985", "0", "-3", " 31.5 ", "$5", None], 0.3)
        return (
            next(self.ids),
            student_id,
            self.time_text(timestamp),
            plan_hours,
            price,
        )

    def lesson(self, student_id, timestamp: datetime) -> tuple:
        typical_hours = self.random.choice(["0.5", "1.0", "1.5"])
        hours = self.mostly(
            typical_hours, ["-1.0", "-2", "0", "0.415", "25", *INVALID_NUMBERS], 0.2
        )
        lesson_id = self.mostly(next(self.ids), [None, 1, 2], 0.03)
        return (lesson_id, student_id, self.time_text(timestamp), hours)

    def refund(self, payment_id) -> tuple:
        refund_types = [
            "refund",
            "chargeback",
            " ChargeBack ",
            "chargebac\N{KELVIN SIGN}",
            "",
            None,
        ]
        amount = self.mostly(
            self.random.choice(["5", "19.995", "160", "-20"]), INVALID_NUMBERS, 0.1
        )
        refund_ts = self.time_text(self.moment(days=260))
        return (
            next(self.ids),
            payment_id,
            refund_ts,
            self.random.choice(refund_types),
            amount,
        )

    def starts(self, first_start: datetime) -> list[datetime]:
        offsets = [
            ONE_MICROSECOND,
            -ONE_MICROSECOND,
            timedelta(seconds=1),
            timedelta(hours=-5),
            -CYCLE_LENGTH,
            CYCLE_LENGTH,
        ]
        offsets += [timedelta(days=days) for days in (-9, 1, 7, 8)]
        renewals = range(self.random.randint(0, 6))
        intervals = (
            CYCLE_LENGTH + self.mostly(timedelta(), offsets, 0.5) for _ in renewals
        )
        return list(itertools.accumulate(intervals, initial=first_start))

    def bookings(self, start: datetime) -> list[datetime]:
        boundaries = [
            start,
            start - ONE_MICROSECOND,
            start + CYCLE_LENGTH,
            start + CYCLE_LENGTH - ONE_MICROSECOND,
        ]
        count = self.random.randint(0, 5)
        return [
            self.mostly(self.moment(start, 31), boundaries, 0.2) for _ in range(count)
        ]

    def feed(self, existing_rows: list[tuple], make_record) -> list[tuple]:
        """Generate a change feed with out-of-order events, duplicates and a few hot keys."""
        keys = [row[0] for row in self.random.sample(existing_rows, 25)] + [
            existing_rows[6][0]
        ] * 10
        changes = []
        for change_id in range(1, 70):
            record = make_record()
            key = self.mostly(
                self.random.choice(keys), [None, record[0], record[0]], 0.3
            )
            received_at = self.moment(datetime(2026, 4, 18), 13)
            changes.append(
                (change_id, received_at, self.random.random() < 0.25, key, *record[1:])
            )
        changes += self.random.sample(changes, 8)
        return sorted(changes, key=lambda change: change[1])


def export_lines(tables: dict[str, list[tuple]]) -> list[tuple]:
    """Serialize the source tables as CSV lines across several files, mixed with invalid lines."""
    malformed_lines = [
        None,
        "",
        "   ",
        "export finished",
        "1,2",
        '5,"cut, off',
        "1,2,3,4,5,6,7",
        "# note",
    ]
    malformed_lines += ["\t", "7,8,x,1\r9,9,y,2", "ends in a return\r"]
    lines = [("audit_log", "audit.csv", 2, "a,b,c,d")]
    for source in SOURCES:
        buffer = io.StringIO()
        csv.writer(buffer).writerows(tables[source.name])
        for part, records in enumerate(
            itertools.batched(buffer.getvalue().splitlines() + malformed_lines, 90)
        ):
            header = "\N{BYTE ORDER MARK}" * (part % 2) + ",".join(source.raw_columns)
            for line_no, line in enumerate([header, *records], start=1):
                lines.append((source.name, f"{source.name}_{part}.csv", line_no, line))
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables with many edge cases, skewed so that one account has a third of the rows."""
    fake = _Faker(seed)
    payer_ids = [*range(1, 50), None, None]
    first_starts = EDGE_CASE_STARTS + [fake.moment() for _ in payer_ids]
    cycles = [
        (payer_id, start)
        for payer_id, first_start in zip(payer_ids, first_starts)
        for start in fake.starts(first_start)
    ]
    cycles += [(SKEWED_ACCOUNT_ID, fake.moment()) for _ in range(len(cycles) // 2)]
    fake.random.shuffle(cycles)

    students = [fake.student(student_id) for student_id in [*range(1, 46), 60, 61]]
    payments = [fake.payment(payer_id, start) for payer_id, start in cycles]
    lessons = [
        fake.lesson(payer_id, booked_at)
        for payer_id, start in cycles
        for booked_at in fake.bookings(start)
    ]
    student_ids = [60, 99, *payer_ids]
    lessons += [
        fake.lesson(fake.random.choice(student_ids), fake.moment()) for _ in range(60)
    ]
    lessons += fake.random.sample(lessons, 20) + [lessons[0]] * 10
    fake.random.shuffle(lessons)

    def choose_payer_id():
        return fake.random.choice(payer_ids[::3])

    sources = {
        "raw_students": students,
        "raw_payments": payments,
        "raw_lessons": lessons,
    }
    tables = {
        **sources,
        "student_feed": fake.feed(students, lambda: fake.student(next(fake.ids))),
        "payment_feed": fake.feed(
            payments, lambda: fake.payment(choose_payer_id(), fake.moment())
        ),
        "lesson_feed": fake.feed(
            lessons, lambda: fake.lesson(choose_payer_id(), fake.moment())
        ),
        "export_lines": export_lines(sources),
    }
    refunded_ids = fake.random.choices(
        [None, 5, *(row[0] for row in payments[:60])], k=150
    )
    refunds = [fake.refund(payment_id) for payment_id in refunded_ids]
    return tables | {"raw_refunds": refunds + refunds[:20]}
