"""Synthetic marketplace tables with as many edge cases as their key constraints allow.

Values have low cardinality, so nulls, ties, duplicates, overlaps and exact boundary values are common. The data
is also skewed: one key and one seller each account for a third of the rows.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal

from rowtrail import FAR_FUTURE, Source
from rowtrail.marketplace import project

_RUN_AT = project.SOURCES_AS_OF
_EXTRACT_TIMES = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 12, 7, 0, 0, 250000),
    datetime(2023, 11, 5, 6, 30),
]
# The reports' as-of timestamps, both occurrences of an ambiguous DST hour, and a few others.
_TIMESTAMPS = [
    datetime(2022, 10, 30),
    datetime(2022, 11, 6, 5, 30),
    datetime(2022, 11, 6, 6, 30),
    datetime(2023, 1, 1),
    datetime(2023, 2, 1),
    datetime(2023, 2, 20),
    datetime(2023, 2, 24),
    _RUN_AT,
]
_TEXTS = [None, "", " ", "a-b", "a", "b", "_null_", "é", "é"]
_STATUSES = [None, "", "placed", " Paid", "paid", "on_hold", "DELIVERED ", "İN_TRANSIT"]
_PRICES = [None, 0, -1, 100, 110, 111, 2**63 - 1, -(2**63)]
_AMOUNTS = [None, Decimal("0.00"), Decimal("-0.50"), Decimal("9999999999.99")]
_ID_TEXTS = [None, "", " 1 ", "+2", "-0", "1.0", "3\n", str(2**63)]
_TIME_TEXTS = [
    None,
    "",
    "2023-02-29",
    " 2023-03-12 02:30:00.10",
    "0001-01-01",
    "2023-03-01 24:00:00",
    "2023-03",
]


class EdgeCaseTableGenerator:
    """Generates rows for every input table from a single random seed."""

    def __init__(self, seed: int, size: int = 300) -> None:
        self._dice = random.Random(seed)
        self._pick = self._dice.choice
        self._size = size

    def rows(self) -> dict[Source, list[tuple]]:
        ids = self._version_ids()
        listing_history = [
            (scd_id, self._version_key(), *self._listing(), "t1", *self._stamps())
            for scd_id in ids
        ]
        return {
            project.LISTING_SOURCE: self._repeated(self._listing),
            project.LISTING_EXTRACTS: self._extracts(self._listing),
            project.LISTING_HISTORY: listing_history,
            project.LISTING_DIM: self._dimension(listing_history),
            project.LISTING_DETAILS: self._extracts(self._details),
            project.TICKET_PURCHASES: self._deliveries(self._purchase),
            project.STATUS_SOURCE: self._repeated(
                lambda: (*self._order(), self._pick([None, "post"]))
            ),
            project.STATUS_EXTRACTS: self._extracts(self._order),
            project.STATUS_HISTORY: [
                (scd_id, *self._order(), *self._stamps()) for scd_id in ids
            ],
            project.STATUS_STAGED: self._repeated(lambda: self._staged(ids)),
            project.STATUS_FEED: self._deliveries(
                lambda: (self._operation(), *self._order())
            ),
            project.STATUS_INSERTS: self._repeated(
                lambda: tuple(map(self._pick, (_ID_TEXTS, _TEXTS, _TIME_TEXTS)))
            ),
            project.LISTING_RECOVERED: [
                (*row, ts)
                for ts in _TIMESTAMPS[4:7]
                for row in self._repeated(self._listing)
            ],
        }

    def _key(self) -> int | None:
        return self._dice.choices(
            [1, None, self._dice.randrange(2, self._size // 3)], [3, 1, 5]
        )[0]

    def _time(self) -> datetime:
        return self._pick(_TIMESTAMPS) + timedelta(
            microseconds=self._pick([0, 0, 0, -1, 1])
        )

    def _time_or_null(self) -> datetime | None:
        return self._time() if self._dice.random() < 0.9 else None

    def _stamps(self) -> tuple:
        return self._time(), self._time(), self._pick([None, FAR_FUTURE, self._time()])

    def _operation(self) -> str:
        return self._pick(["insert", "insert", "update", "delete", "Delete"])

    def _listing(self) -> tuple:
        return (
            self._key(),
            self._key(),
            self._pick([None, 1, 1, 1, 11]),
            self._pick(_PRICES),
        )

    def _order(self) -> tuple:
        return self._key(), self._pick(_STATUSES), self._time_or_null()

    def _purchase(self) -> tuple:
        return (
            self._key(),
            self._pick([None, 1, 2**31 - 1]),
            self._pick(_AMOUNTS),
            self._time_or_null(),
        )

    def _details(self) -> tuple:
        """Generate a mostly null listing details row, so that rows often differ in only one column."""
        seats = [
            {"section": None, "row_label": None},
            {"section": "A", "row_label": None},
        ]
        domains = (
            _TEXTS,
            seats,
            [[], [None], [1, 2], [2, 1]],
            [0, -1],
            _AMOUNTS,
            _TEXTS,
        )
        return self._key(), *[
            self._pick(domain) if self._dice.random() < 0.25 else None
            for domain in domains
        ]

    def _staged(self, ids: list[str]) -> tuple:
        scd_id = self._pick([self._pick(ids), f"new-{self._key()}"])
        return (
            scd_id,
            self._operation(),
            *self._order(),
            self._time(),
            self._time(),
            self._time(),
        )

    def _version_ids(self) -> list[str]:
        """Generate version IDs, some of which collide with those the next run would assign."""
        return [
            hashlib.md5(f"{key * 5}|{_RUN_AT}".encode()).hexdigest()
            for key in range(self._size)
        ]

    def _version_key(self) -> str | None:
        return self._pick([None, *[f"key-{self._dice.randrange(3 * self._size)}"] * 9])

    def _dimension(self, history: list[tuple]) -> list[tuple]:
        rows_by_key = {}
        for _, listing_key, *values, _, _, _, _ in history:
            list_id, seller_id, event_id, _ = self._pick(
                [values, values, self._listing()]
            )
            key = (
                self._pick([listing_key, listing_key, None])
                or f"orphan-{len(rows_by_key)}"
            )
            rows_by_key[key] = (
                key,
                list_id or 1,
                seller_id,
                event_id,
                self._pick(_PRICES),
                *self._stamps(),
            )
        return list(rows_by_key.values())

    def _repeated(self, row_factory: Callable[[], tuple]) -> list[tuple]:
        rows = [row_factory() for _ in range(self._size * 2 // 3)]
        return rows + rows[::7]

    def _extracts(self, row_factory: Callable[[], tuple]) -> list[tuple]:
        return [
            (*row, extracted_at)
            for extracted_at in _EXTRACT_TIMES
            for row in self._repeated(row_factory)
        ]

    def _deliveries(self, row_factory: Callable[[], tuple]) -> list[tuple]:
        """Generate sequenced rows arriving around a week boundary (Monday 00:00) or one hour after a change."""
        arrival_times = [
            datetime(2023, 2, 20, 1),
            datetime(2023, 2, 26, 23, 59, 59, 999999),
            datetime(2023, 3, 6),
        ]
        rows = [
            (sequence_number, *row_factory(), self._pick(arrival_times))
            for sequence_number in range(self._size)
        ]
        return rows + rows[::7]
