"""Synthetic shop dataset, small enough to compute each job's expected output by hand."""

from datetime import UTC, date, datetime
from decimal import Decimal

FIRST_FILE = "orders_2025-02-01.csv"
SECOND_FILE = "orders_2025-02-03.csv"
LOADED_AT = datetime(2025, 2, 1, 12, tzinfo=UTC)


def _add_row_numbers(*rows: tuple) -> list[tuple]:
    return [(*row, row_no) for row_no, row in enumerate(rows, start=1)]


def _at(day: int, hour: int, minute: int) -> datetime:
    return datetime(2025, 1, day, hour, minute, tzinfo=UTC)


SMALL_SHOP = {
    "dim_customers": [
        ("C1", "Ann", "ann@s.test", "India", None),
        ("C2", "Bo", "bo@s.test", "Canada", date(2025, 1, 1)),
        ("C3", "Cy", "cy@s.test", "India", None),
        ("C4", "Di", "di@s.test", "Canada", None),
        (None, "Nobody", "no@s.test", "Germany", None),
    ],
    "dim_products": [
        ("P1", "Kite", "Toys", Decimal(4)),
        ("P2", "Atlas", "Books", Decimal(10)),
        ("P3", "Ball", "Toys", Decimal(1)),
        (None, "Ghost", "Home", Decimal(1)),
    ],
    "fact_orders": [
        ("O1", "C1", "P1", 1, date(2025, 1, 5), Decimal("10.00"), "Shipped"),
        ("O1", "C1", "P1", 1, date(2025, 1, 5), Decimal("10.00"), "Shipped"),
        (None, "C1", "P2", 1, date(2025, 3, 2), Decimal("5.01"), "Cancelled"),
        ("O2", "C2", "P3", 2, date(2025, 1, 5), Decimal("20.00"), "Pending"),
        ("O3", "C2", "P2", 0, date(2025, 1, 6), Decimal("-3.00"), "shipped"),
        ("O4", "c1", "P9", 1, date(2025, 2, 1), Decimal("7.00"), "Pending"),
        ("O5", "C2", "P9", 1, date(2025, 2, 1), Decimal("8.01"), "Pending"),
    ],
    "fct_web_events": [
        (1, "C1", "view", _at(1, 23, 50), "/"),
        (2, "C1", "add_to_cart", _at(2, 0, 20), "/"),
        (3, "C1", "checkout", _at(2, 0, 20), None),
        (4, "C1", "purchase", _at(2, 0, 20), None),
        (5, "C9", "add_to_cart", _at(2, 9, 0), None),
        (6, "C9", "view", _at(2, 9, 0), None),
        (7, "C9", "Add_to_cart", _at(2, 9, 1), None),
    ],
    "stored_rejects": [
        ("rej_orders", "O9", "invalid quantity", LOADED_AT),
        ("rej_orders", "O9", "invalid quantity", LOADED_AT),
        ("rej_orders", "O8", "Invalid quantity", LOADED_AT),
        ("rej_orders", None, "unknown status", LOADED_AT),
        ("rej_legacy", "K1", "other", LOADED_AT),
    ],
    "raw_customers": _add_row_numbers(
        ("C1", "Ann", "ANN@s.test", "in", None),
        ("C3", "Cyd", "cy@s.test", " IN", "03/04/2025"),
        ("C5", "Eve", "bo@s.test", "uk", "28/03/2025"),
        ("C6", "Eve", "bo@s.test", "uk", "soon"),
        ("C7", "Gil", "NA", "Mars", "2025-01-02"),
        ("C1", "Ann", "ann@s.test", "in", None),
    ),
    "raw_products": _add_row_numbers(
        ("P1", "Kite", "toys", "$4.01"),
        ("P2", "Atlas", "BOOKS", "10"),
        ("P3", "Ball", "toys", "0"),
        ("P4", "Rake", "garden", "1,299.00"),
        ("P2", "Atlas", "BOOKS", "11"),
    ),
    "raw_orders": _add_row_numbers(
        ("O1", "C1", "P1", "1", "2025-01-05", "10", "shipped", FIRST_FILE),
        ("O2", "C5", "P1", "2.5", "01/02/2025", None, "pending", FIRST_FILE),
        ("O6", "C3", "P2", "1", None, "$20", "cancelled", FIRST_FILE),
        ("O7", "C6", "P1", "1", "2025-01-05", "3", "pending", FIRST_FILE),
        ("O8", "C2", "P1", "1", "2025-01-05", None, "pending", SECOND_FILE),
        ("O9", "C5", "P3", "1", "2025-01-05", "2", "pending", SECOND_FILE),
        ("O10", "C1", "P2", "0", "2025-01-05", None, "lost", SECOND_FILE),
        ("O10", "C1", "P2", "2", "2025-01-05", None, "pending", SECOND_FILE),
        ("UNSET", None, "P1", "1", "2025-01-05", "1", "pending", SECOND_FILE),
        ("UNSET", "C1", "P1", "1", "2025-01-05", "1", "pending", SECOND_FILE),
        ("UNSET", "C3", "P1", "1", "2025-01-05", "1", "shipped", SECOND_FILE),
    ),
    "raw_web_events": _add_row_numbers(
        ("C1", "view", 1000, "/"),
        (" C1", "NA", None, None),
        ("C7", "view", 1000, ""),
        (None, "view", -5, "/"),
    ),
    "backfill_orders": _add_row_numbers(
        ("O1", "C1", "P1", "1", "5-Jan-2023", "4", "pending", "w"),
        ("O1", "C1", "P1", "1", "5-Jan-2023", "4", "pending", "w"),
        ("O1", "C1", "P1", "1", "soon", "-4", "pending", "x"),
        (None, "C1", "P1", "1", "5-Jan-2023", "0.004", "pending", "y"),
        ("O2", "C2", "P1", "1", "5-Jan-2023", "4", "pending", "z"),
    ),
    # Each letter is one record; "-" has only missing values.
    "outlet_orders": _add_row_numbers(
        *(
            (f"{letter}{padding}" if letter != "-" else "NA", *[None] * 6, source_file)
            for source_file, letters, padding in [
                ("first", "abc-", ""),
                ("again", "-ccba", " "),
                ("cut", "ab", ""),
                ("other", "c-xyz", ""),
                ("longer", "-cwxyz", ""),
                ("unrelated", "-pq", ""),
            ]
            for letter in letters
        )
    ),
    "file_ledger": [(FIRST_FILE, LOADED_AT), ("orders_2025-01-31.csv", LOADED_AT)],
}
