"""Small synthetic marketplace dataset with hand-calculated expected results for every job."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta
from decimal import Decimal

from rowtrail import FAR_FUTURE
from rowtrail.marketplace import project

# UTC timestamps. A and B are both 01:30 in Montreal (DST ends), RUN is the live source run time, E1-E3 extract times.
A = datetime(2022, 11, 6, 5, 30)
B = datetime(2022, 11, 6, 6, 30)
C = datetime(2023, 1, 10, 12)
MISSED = datetime(2023, 2, 1, 12)
D = datetime(2023, 2, 10, 12)
RUN, E1, E2, E3 = (datetime(2023, 3, day, 12) for day in (1, 5, 6, 7))
DEC30, DEC31, FEB15, FEB20 = map(
    datetime.fromisoformat, ("2022-12-30", "2022-12-31", "2023-02-15", "2023-02-20")
)
# The same timestamps in Montreal local time.
LA, LC, LMISSED, LD, LRUN, L1, L2, L3 = (
    ts - timedelta(hours=5) for ts in (B, C, MISSED, D, RUN, E1, E2, E3)
)
END, DAY = "9999-12-31 23:59:59.999", 86_400.0
PRICE, ONE = Decimal("12.54"), Decimal("1.00")


def _md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def _date_range(start: datetime, num_days: int) -> list[date]:
    return [start.date() + timedelta(days=offset) for offset in range(num_days)]


TABLES = {
    project.LISTING_HISTORY: [
        ("a", "1-x", 1, 10, 1, 100, "", A, A, B),
        ("b", "1-x", 1, 20, 1, 100, "", B, B, C),
        ("c", "1-c", 1, 10, 1, 100, "", C, C, None),
        ("d", "2-d", 2, 10, 1, 50, "", A, A, C),
        ("e", "2-e", 2, 10, 2, 50, "", C, C, None),
        ("f", "3-f", 3, None, 1, None, "", A, A, None),
        ("g", "3-g", 3, 30, 1, 30, "", D, D, None),
        ("h", None, None, 40, 1, 1, "", C, C, C),
    ],
    project.LISTING_DIM: [
        ("1-o", 1, 10, 1, 90, LA, LA, LA),
        ("1-p", 1, None, 1, None, LA, LA, LC),
        ("1-c", 1, 10, 1, 110, LD, LC, None),
        ("2-d", 2, 10, 1, 55, LA, LA, None),
        ("3-g", 3, 31, 1, 30, LD, LD, None),
    ],
    project.LISTING_SOURCE: [
        *[
            (1, 10, 1, 120),
            (1, 10, 1, 120),
            (2, 20, 2, 50),
            (3, 30, 1, 30),
            (3, 30, 1, 31),
        ],
        *[(4, 10, 1, 70), (None, 1, 1, 1)],
    ],
    project.LISTING_EXTRACTS: [
        *[
            (1, 10, 1, 100, E1),
            (1, 10, 1, 100, E1),
            (2, 20, 2, 50, E1),
            (None, 1, 1, 1, E1),
        ],
        *[(1, 10, 1, 110, E2), (3, 30, 1, 30, E2), (3, 30, 1, 31, E2)],
        *[(1, 20, 1, 111, E3), (2, 20, 2, None, E3), (3, 30, 1, 30, E3)],
    ],
    project.LISTING_RECOVERED: [
        (1, 50, 1, 105, MISSED),
        (3, 30, 1, 30, MISSED),
        (1, 10, 1, 110, D),
        (3, 30, 1, 30, D),
    ],
    project.LISTING_DETAILS: [
        (1, "Post", None, [1, 2], 2, PRICE, None, E1),
        (2, "mail", None, None, 1, ONE, "x", E1),
        (1, " post", None, [2, 1], 2, PRICE, None, E2),
        (2, "mail", None, None, 1, ONE, "x", E2),
        (2, "mail", None, None, 5, ONE, "x", E2),
        (1, " post", None, [2, 1], 3, PRICE, None, E3),
    ],
    project.TICKET_PURCHASES: [
        *[(1, 1, 2, 10 * ONE, B, D), (1, 1, 2, 10 * ONE, B, D)],
        *[
            (2, 3, None, -ONE, C, D),
            (3, None, 1, None, None, D),
            (4, 2, 1, 5 * ONE, C, C),
        ],
    ],
    project.STATUS_HISTORY: [
        ("p", 1, "Placed", None, DEC30, DEC30, DEC31),
        ("q", 1, "paid", None, DEC31, DEC31, FEB20),
        ("r", 1, " delivered", None, FEB20, FEB20, FAR_FUTURE),
        ("s", 2, None, None, DEC31, DEC31, FEB15),
        ("t", 3, "paid", None, FEB15, FEB15, None),
        ("u", 4, "paid", None, DEC31, DEC31, FAR_FUTURE),
    ],
    project.STATUS_SOURCE: [
        *[
            (1, "returned", FEB20, "post"),
            (3, "paid", FEB20, None),
            (5, "placed", None, None),
        ],
        *[(6, "a", FEB20, None), (6, "b", FEB20, None), (None, "x", FEB20, None)],
    ],
    project.STATUS_EXTRACTS: [
        *[(1, "paid", C, E1), (2, None, None, E1), (None, "", C, E1)],
        *[(1, " PAID", D, E2), (2, "Cancelled", D, E2)],
        *[(1, "DELIVERED", RUN, E3), (2, "paid", C, E3)],
    ],
    project.STATUS_STAGED: [
        *[(scd_id, "update", 0, "", None, FEB20, FEB20, RUN) for scd_id in "ptuv"],
        ("u", "delete", 4, None, None, FEB20, FEB20, FEB20),
        *[
            (scd_id, "insert", 0, status, None, FEB20, FEB20, FAR_FUTURE)
            for scd_id, status in zip("rvvww", "aaaab")
        ],
    ],
    project.STATUS_FEED: [
        *[
            (1, "insert", 4, "packed", C, RUN),
            (1, "insert", 4, "packed", C, RUN),
            (3, "update", 4, "paid", D, RUN),
        ],
        *[
            (4, "insert", 9, "placed", RUN, RUN),
            (2, "update", 4, "lost", D, E2),
            (5, "delete", 9, None, E2, E2),
        ],
        (6, "update", None, "x", None, E2),
    ],
    project.STATUS_INSERTS: [(" 7", "new", "2023-01-10"), ("1.5", "bad", None)],
}

_ORPHAN_ROWS = [("1-o", 90, LA, LA), ("1-p", None, LA, LC)]
_PUBLISHED_COLUMNS = "listing_key total_price row_updated_at valid_to"
_OLD_STATUSES = [
    (1, DEC30, f"{DEC31}"),
    (1, DEC31, f"{FEB20}"),
    (2, DEC31, f"{FEB15}"),
    (3, FEB15, None),
]

# Maps each job name to the columns to compare (empty means all) and the expected rows.
EXPECTED_RESULTS: dict[str, tuple[str, list[tuple]]] = {
    "listing_snapshot_job": (
        "list_id seller_id t1_key valid_from valid_to",
        [
            *[(1, 10, _md5("100"), E1, E3), (1, 20, _md5("111"), E3, None)],
            *[(2, 20, _md5("50"), E1, None), (3, 30, _md5("30"), E3, None)],
        ],
    ),
    "listing_snapshot_run": (
        "list_id valid_from valid_to",
        [
            *[
                (1, A, B),
                (1, B, C),
                (1, C, None),
                (2, A, C),
                (2, C, RUN),
                (2, RUN, None),
            ],
            *[(3, A, None), (3, D, None), (4, RUN, None), (None, C, C)],
        ],
    ),
    "snapshot_change_set": (
        "change_type scd_id valid_to",
        [
            ("insert", _md5(f"2|{RUN}"), None),
            ("update", "e", RUN),
            ("insert", _md5(f"4|{RUN}"), None),
        ],
    ),
    "snapshot_hard_deletes": (
        "list_id valid_from valid_to closed_by",
        [
            (1, E1, E3, "update"),
            (1, E3, None, None),
            (2, E1, E2, "delete"),
            (2, E3, None, None),
            (3, E3, None, None),
        ],
    ),
    "snapshot_price_threshold": (
        "list_id total_price valid_from valid_to",
        [
            (1, 100, E1, E3),
            (1, 111, E3, None),
            (2, 50, E1, E3),
            (2, None, E3, None),
            (3, 30, E3, None),
        ],
    ),
    "snapshot_all_columns": (
        "list_id changed_columns valid_from valid_to",
        [
            (1, None, E1, E2),
            (1, "delivery,seat_numbers", E2, E3),
            (1, "num_tickets", E3, None),
            (2, None, E1, None),
        ],
    ),
    "snapshot_query_composite_key": (
        "",
        [
            *[(10, 1, 1, 100, E1, E2), (10, 1, 1, 110, E2, E3), (20, 2, 1, 50, E1, E2)],
            *[
                (20, 1, 1, 111, E3, None),
                (20, 2, 1, None, E3, None),
                (30, 1, 1, 30, E3, None),
            ],
        ],
    ),
    "snapshot_key_expression": (
        "",
        [
            (_md5(f"1/post|{E1}"), 1, "Post", 2, PRICE, E1, E3),
            (_md5(f"1/post|{E3}"), 1, " post", 3, PRICE, E3, None),
            (_md5(f"2/mail|{E1}"), 2, "mail", 1, ONE, E1, E3),
        ],
    ),
    "history_backfill": (
        "list_id version_no total_price valid_from valid_to",
        [
            *[(1, 1, 100, E1, E2), (1, 2, 110, E2, E3), (1, 3, 111, E3, None)],
            *[(2, 1, 50, E1, E3), (2, 2, None, E3, None), (3, 1, 30, E3, None)],
        ],
    ),
    "status_snapshot_job": (
        "status valid_from valid_to",
        [
            *[("paid", E1, f"{E2}"), (" PAID", E2, f"{E3}"), ("DELIVERED", E3, END)],
            *[(None, E1, f"{E2}"), ("Cancelled", E2, f"{E3}"), ("paid", E3, END)],
        ],
    ),
    "snapshot_restart_after_stop": (
        "valid_from valid_to",
        [(E1, E2), (E2, E3), (E3, None)] * 2,
    ),
    "status_snapshot_run": (
        "id valid_from valid_to",
        [
            *_OLD_STATUSES,
            (1, FEB20, f"{RUN}"),
            (4, DEC31, END),
            (1, RUN, END),
            (3, RUN, END),
            (5, RUN, END),
        ],
    ),
    "snapshot_added_column": (
        "id carrier",
        [(1, "post"), *[(key, None) for key in (1, 1, 1, 2, 3, 3, 4, 5)]],
    ),
    "snapshot_event_time_deletes": (
        "id valid_from valid_to",
        [*_OLD_STATUSES, (1, FEB20, END), (4, DEC31, f"{RUN}"), (3, FEB20, END)],
    ),
    "snapshot_preflight": (
        "",
        [
            *[("null_key", None, 1), ("repeated_key", 6, 2), ("null_time", 5, 1)],
            *[("same_time", 1, 1), ("wrong_marker", 3, 1)],
        ],
    ),
    "snapshot_first_load": (
        "id valid_from",
        [(5, None), *[(key, FEB20) for key in (1, 3, 6, 6, None)]],
    ),
    "snapshot_merge_staged": (
        "scd_id valid_to",
        [
            *zip(
                "pqrstuv",
                [f"{DEC31}", f"{FEB20}", END, f"{FEB15}", f"{RUN}", f"{FEB20}", END],
            )
        ],
    ),
    "snapshot_event_time": (
        "status valid_from valid_to",
        [
            ("paid", C, D),
            (" PAID", D, RUN),
            ("DELIVERED", RUN, None),
            ("Cancelled", D, None),
        ],
    ),
    "snapshot_custom_strategy": (
        "status valid_from valid_to",
        [
            ("paid", E1, E3),
            ("DELIVERED", E3, None),
            (None, E1, E2),
            ("Cancelled", E2, E3),
            ("paid", E3, None),
        ],
    ),
    "snapshot_sql_source": (
        "order_code stage valid_from valid_to",
        [
            *[("order-1", "under_way", E1, E3), ("order-1", "fulfilled", E3, None)],
            *[
                ("order-2", "unknown", E1, E2),
                ("order-2", "undone", E2, E3),
                ("order-2", "under_way", E3, None),
            ],
        ],
    ),
    "status_load_and_snapshot_job": (
        "id status valid_from valid_to",
        [
            (4, "paid", datetime(2023, 3, 6), END),
            (9, "placed", datetime(2023, 3, 6), END),
        ],
    ),
    "listing_dimension_job": (
        _PUBLISHED_COLUMNS,
        [
            *[("1-20230305070000", 111, L2, L3), ("1-20230307070000", 111, L3, None)],
            *[("2-20230305070000", None, L3, None), ("3-20230307070000", 30, L3, None)],
        ],
    ),
    "dimension_catch_up_after_stop": (
        "list_id total_price row_updated_at valid_to",
        [(1, 111, L1, L3), (1, 111, L3, None), (2, None, L3, None), (3, 30, L3, None)],
    ),
    "dimension_sentinel_deletes": (
        "list_id total_price row_updated_at valid_to",
        [
            (1, 111, L2, f"{L3}"),
            (1, 111, L3, END),
            (2, 50, L1, f"{L2}"),
            (2, None, L3, END),
            (3, 30, L3, END),
        ],
    ),
    "dimension_many_type1_columns": (
        "delivery num_tickets row_updated_at valid_to",
        [("Post", 2, L1, L2), (" post", 3, L3, None), ("mail", 1, L1, None)],
    ),
    "status_dimension_event_time": (
        "",
        [
            ("1-20230305070000", 1, "paid", RUN, L2, LC, LRUN),
            ("1-20230307070000", 1, "DELIVERED", RUN, LRUN, LRUN, None),
            ("2-20230306070000", 2, "Cancelled", D, LD, LD, None),
        ],
    ),
    "listing_dimension_rebuild": (
        _PUBLISHED_COLUMNS,
        [
            *[("1-c", 120, LRUN, None), ("2-d", 50, LA, LC), ("2-e", 50, LC, None)],
            *[("3-f", None, LA, None), ("3-g", 30, LD, None)],
        ],
    ),
    "listing_dimension_refresh": (
        _PUBLISHED_COLUMNS,
        [
            *[
                *_ORPHAN_ROWS,
                ("1-c", 120, LRUN, None),
                ("2-d", 50, LA, LC),
                ("2-e", 50, LC, None),
            ],
            *[("3-f", None, LA, None), ("3-g", 30, LD, None)],
        ],
    ),
    "dimension_refresh_preview": (
        "listing_key inserted closed overwritten",
        [
            *[("1-c", False, False, True), ("2-d", False, True, True)],
            *[("2-e", True, False, False), ("3-f", True, False, False)],
        ],
    ),
    "listing_daily_cycle": (
        _PUBLISHED_COLUMNS,
        [
            *[*_ORPHAN_ROWS, ("1-c", 111, L2, L3), ("1-20230307070000", 111, L3, None)],
            *[
                ("2-d", 50, LA, LC),
                ("2-e", 50, LC, LRUN),
                ("2-20230301070000", None, L3, None),
            ],
            *[
                ("3-f", 30, LA, L3),
                ("3-g", 30, LD, None),
                ("3-20230307070000", 30, L3, None),
            ],
            ("4-20230301070000", 70, LRUN, None),
        ],
    ),
    "dimension_late_restatement": (
        "listing_key total_price valid_from valid_to",
        [
            *[
                *_ORPHAN_ROWS,
                ("1-c", 110, LC, LMISSED),
                ("1-20230201070000", 105, LMISSED, LD),
            ],
            *[
                ("1-20230210070000", 110, LD, None),
                ("2-d", 55, LA, LC),
                ("2-e", 50, LC, None),
            ],
            *[("3-f", None, LA, LMISSED), ("3-g", 30, LMISSED, None)],
        ],
    ),
    "warehouse_build_all": (
        "",
        [
            *[
                ("status_snapshot", *run)
                for run in [(E1, 2, 0, 0, 2), (E2, 2, 2, 0, 4), (E3, 2, 2, 0, 6)]
            ],
            *[
                ("listing_snapshot", *run)
                for run in [(E1, 2, 0, 0, 2), (E2, 0, 0, 0, 2), (E3, 2, 1, 0, 4)]
            ],
            *[
                ("listing_dimension", *run)
                for run in [(E1, 2, 0, 0, 2), (E2, 0, 0, 1, 2), (E3, 2, 1, 2, 4)]
            ],
        ],
    ),
    "append_typed_rows": ("id", [*zip([1, 3, 5, 6, 6, None, 7])]),
    "update_where": (
        "status",
        [*zip(["returned", "expired", "placed", "a", "b", "x"])],
    ),
    "upsert_by_key": (
        "",
        [
            (1, 20, 1, 111),
            (2, 20, 2, None),
            (3, 30, 1, 30),
            (4, 10, 1, 70),
            (None, 1, 1, 1),
        ],
    ),
    "current_versions_view": ("scd_id", [("r",), ("u",)]),
    "starter_models_build": (
        "",
        [
            *[("first", "unique", 8, 2, False), ("first", "not_null", 8, 2, False)],
            *[("second", "unique", 2, 1, False), ("second", "not_null", 2, 0, True)],
        ],
    ),
    "check_unique": ("", [(E1, 1, 2, 1), (E2, 3, 2, 2)]),
    "check_not_null": ("id null_columns", [(2, "status,updated_at"), (None, "id")]),
    "check_report": (
        "column_name check_name table_rows failures passed",
        [
            *[("list_id", "unique", 7, 2, False), ("list_id", "not_null", 7, 1, False)],
            *[("id", "unique", 6, 1, False), ("id", "not_null", 6, 1, False)],
            *[
                ("scd_id", check, row_count, 0, True)
                for check in ("unique", "not_null")
                for row_count in (8, 6)
            ],
            *[
                ("listing_key", "unique", 8, 1, False),
                ("listing_key", "not_null", 8, 1, False),
            ],
            *[
                ("listing_key", "unique", 5, 0, True),
                ("listing_key", "not_null", 5, 0, True),
            ],
        ],
    ),
    "history_integrity_audit": (
        "",
        [("f", "extra_open", 3, A, None), ("h", "null_key", None, C, C)],
    ),
    "version_key_collisions": ("", [("1-x", 2, A, B, "repeated_hour")]),
    "dimension_history_reconcile": (
        "",
        [
            *[
                ("1-x", "ambiguous", 2),
                ("2-e", "unpublished", 1),
                ("3-f", "unpublished", 1),
                ("1-o", "orphan", 0),
            ],
            *[
                ("1-p", "orphan", 0),
                ("3-g", "values_differ", 1),
                ("2-d", "interval_differs", 1),
            ],
        ],
    ),
    "dimension_rebuild_preview": (
        "",
        [("1-c", 1, 110, 120, True), ("2-d", 2, 55, 50, False)],
    ),
    "history_source_drift": (
        "",
        [(10, 2, 0, 0, 1, 1, 0), (None, 1, 0, 1, 0, 0, 0), (30, 1, 0, 1, 0, 0, 0)],
    ),
    "row_fingerprints": (
        "fingerprint",
        [
            *[
                (_md5(f"{prefix}-12.54-_null_"),)
                for prefix in ("Post-2", " post-2", " post-3")
            ],
            *[(_md5(f"mail-{num_tickets}-1.00-x"),) for num_tickets in (1, 1, 5)],
        ],
    ),
    "version_keys_local_time": (
        "change_id version_key collides",
        [
            *[
                (1, "4-20230110070000", False),
                (2, "4-20230210070000", True),
                (3, "4-20230210070000", True),
            ],
            *[
                (4, "9-20230301070000", False),
                (5, "9-20230306070000", False),
                (6, None, False),
            ],
        ],
    ),
    "history_marker_migration": (
        "scd_id valid_to",
        [*zip("abcdefgh", [f"{B}", f"{C}", END, f"{C}", END, END, END, f"{C}"])],
    ),
    "history_repair_intervals": (
        "scd_id valid_to repaired",
        [
            ("f", D, True),
            *[
                (*version, False)
                for version in zip("abcdeg", [B, C, None, C, None, None])
            ],
        ],
    ),
    "history_takeover": (
        "list_id seller_id valid_from valid_to",
        [
            *[(1, 10, A, B), (1, 20, B, C), (1, 10, C, E3), (1, 20, E3, None)],
            *[
                (2, 10, A, C),
                (2, 10, C, E1),
                (2, 20, E1, None),
                (3, None, A, D),
                (3, 30, D, None),
            ],
        ],
    ),
    "history_rollback": (
        "scd_id valid_to action",
        [
            *[
                ("p", f"{DEC31}", "kept"),
                ("q", END, "reopened"),
                ("r", END, "withdrawn"),
            ],
            *[("s", f"{FEB15}", "kept"), ("t", None, "kept"), ("u", END, "kept")],
        ],
    ),
    "history_compaction": (
        "scd_id valid_to merged_versions",
        [
            ("a", B, 1),
            ("b", C, 1),
            ("c", None, 1),
            ("d", None, 2),
            ("f", None, 1),
            ("g", None, 1),
            ("h", C, 1),
        ],
    ),
    "history_late_splice": (
        "id valid_from valid_to",
        [
            *_OLD_STATUSES,
            (1, FEB20, END),
            (4, DEC31, f"{C}"),
            (4, C, f"{D}"),
            (4, D, END),
        ],
    ),
    "history_archive": (
        "scd_id stored_in closed_month",
        [
            ("p", "archive", "2022-12"),
            *[(scd_id, "active", None) for scd_id in "qrstu"],
        ],
    ),
    "listings_as_of": (
        "",
        [(1, "b", 20, 1, 100, B), (2, "d", 10, 1, 50, A), (3, "f", None, 1, None, A)],
    ),
    "purchase_version_lookup": (
        "purchase_id scd_id",
        [(1, "b"), (2, "f"), (3, None), (4, "e")],
    ),
    "seller_revenue_as_was_as_is": (
        "",
        [(20, 1, 10, 0, 0), (None, 2, -1, 1, 0), (10, 1, 5, 2, 15), (30, 0, 0, 1, -1)],
    ),
    "listing_seller_tenures": (
        "",
        [
            *[
                (1, 10, 2, 2, LA, None, 110, 90, 110),
                (1, None, 1, 1, LA, LC, None, None, None),
            ],
            *[(2, 10, 1, 1, LA, None, 55, 55, 55), (3, 31, 1, 1, LD, None, 30, 30, 30)],
        ],
    ),
    "dimension_previous_and_latest": (
        "listing_key version_no previous_seller_id latest_seller_id latest_price is_current",
        [
            *[
                ("1-o", 1, None, 10, 110, False),
                ("1-p", 2, 10, 10, 110, False),
                ("1-c", 3, None, 10, 110, True),
            ],
            *[("2-d", 1, None, 10, 55, True), ("3-g", 1, None, 31, 30, True)],
        ],
    ),
    "seller_peak_inventory": ("", [(10, 2, A, 2), (20, 1, B, 0), (30, 1, D, 1)]),
    "seller_handover_groups": (
        "",
        [(10, 10, 2), (20, 10, 2), (30, 30, 1), (40, 40, 1)],
    ),
    "most_versioned_listings": (
        "",
        [(1, 1, 3, 2, A, C), (2, 2, 2, 1, A, C), (3, 3, 2, 1, A, D)],
    ),
    "history_timeline_join": (
        "",
        [
            (1, 10, "Post", E1, E2),
            (1, 10, " post", E2, E3),
            (1, 20, " post", E3, None),
            (2, 20, "mail", E1, None),
        ],
    ),
    "history_diff_between": (
        "",
        [
            (1, "changed", "paid", " delivered"),
            (2, "removed", None, None),
            (3, "added", None, "paid"),
        ],
    ),
    "status_transition_counts": (
        "",
        [
            ("Placed", "paid", 1, 1, DAY, DAY),
            ("paid", " delivered", 1, 1, 51 * DAY, 51 * DAY),
        ],
    ),
    "status_daily_counts": (
        "",
        [
            (DEC30.date(), "Placed", 1),
            *[
                (day, *status_count)
                for day in _date_range(DEC31, 46)
                for status_count in [("paid", 2), (None, 1)]
            ],
            *[(day, "paid", 3) for day in _date_range(FEB15, 5)],
            *[(FEB20.date(), "paid", 2), (FEB20.date(), " delivered", 1)],
        ],
    ),
    "order_milestones": (
        "id paid_at latest_status seconds_to_deliver",
        [
            (1, DEC31, " delivered", 52 * DAY),
            (2, None, None, None),
            (3, FEB15, "paid", None),
            (4, DEC31, "paid", None),
        ],
    ),
    "extract_change_profile": ("", [(E2, 0, 1, 1, 0, 0, 0), (E3, 2, 0, 0, 0, 1, 0)]),
    "stream_status_current": ("", [(4, "paid", D, 3)]),
    "stream_status_history": (
        "",
        [(4, "packed", C, f"{D}"), (4, "paid", D, END), (9, "placed", RUN, f"{E2}")],
    ),
    "stream_feed_checks": ("", [(RUN, 4, 1, 0, 0, 2), (E2, 3, 0, 1, 1, 1)]),
    "stream_purchase_revenue": (
        "",
        [(1, B.date(), 1, 2, 10), (1, C.date(), 1, 0, -1), (2, C.date(), 1, 1, 5)],
    ),
    "stream_listing_dimension": (
        "list_id total_price row_updated_at valid_from versions",
        [(1, 111, L3, L3, 2), (2, None, L3, L1, 1), (3, 30, L3, L3, 1)],
    ),
}
