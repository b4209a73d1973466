"""Small versions of every input table, populated with edge-case values.

All names, addresses and malformed strings here are synthetic test data.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starhouse.config import CATEGORIES, STATUSES
from starhouse.sources.tables import TABLE_SCHEMAS

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
EMOJI = "\N{GRINNING FACE}"
ACCENTED = "\N{LATIN SMALL LETTER E WITH ACUTE}"

TEXTS = [
    *(
        "Ann Lee",
        "ann lee",
        "Anne Lee",
        "Ann Le",
        "Ann  Lee",
        f"Ann L{ACCENTED}e",
        "A",
        "B",
        "AB",
    ),
    *(
        f"Ann Lee{EMOJI}",
        f"{EMOJI}nn Lee",
        "Lee, Ann",
        'Ann "Al" Lee',
        '"',
        '""',
        '"Ann',
        "\\",
    ),
    *(
        'a\\"b',
        "a\\",
        "two\nlines",
        "two\r\nlines",
        "two\rlines",
        "\n",
        " ",
        " NA",
        "#note",
        ",",
    ),
    *(
        f"{BYTE_ORDER_MARK}Ann",
        "x" * 3000,
        "x" * 2999 + "y",
        "[1]",
        '{"a": 1}',
        "a\0b",
        "\0",
    ),
]
GOOD_DATES = [
    *(
        "2025-01-02",
        "2025-1-2",
        "01/02/2025",
        "2/1/2025",
        "13/01/2025",
        "02-JAN-2025",
        "3/3/2025",
    ),
    *(
        "5-mar-2025",
        "2024-02-29",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        "12/31/1969",
    ),
]
BAD_DATES = [
    *(
        "2025-02-29",
        "0000-01-01",
        "01/02/25",
        "13/13/2025",
        "00/01/2025",
        "2025-01-02 10:00",
        "",
    ),
    *(
        "02-Sept-2025",
        "+2025-01-02",
        "20250102",
        "12025-01-02",
        "soon",
        " ",
        "N/A",
        None,
    ),
]
NUMBERS = [
    *(
        "1",
        "2",
        "3",
        "10",
        "2.7",
        "+2",
        "2.",
        ".5",
        "1e1",
        "25E-1",
        "0.9999995",
        "0.9999994",
        "0",
    ),
    *(
        "-1",
        "12.345",
        "12.355",
        "0.005",
        "19.99",
        "999999999999.999",
        "1e12",
        "0.0000004",
        "007",
    ),
    *(
        "1,000",
        "1 0",
        "1_0",
        "inf",
        "0x1F",
        "1d",
        "1e",
        ".",
        "-",
        "two",
        "NaN",
        "",
        " ",
        None,
    ),
]
MONEY = [*NUMBERS, "$5", "$ 5.50", "5$", "$$7", "1$0", "-$3", "$", "$NA"]
TIMES = [
    *(1_742_385_963_584 + step * 900_000 for step in range(8)),
    *(0, -1, -1500, -62_135_596_800_000, 253_402_300_799_999),
]
BAD_TIMES = [None, -62_135_596_800_001, 253_402_300_800_000, -(2**63), 2**63 - 1]
ORDER_FILES = [
    *(
        "orders_2025-01-02.csv",
        "orders_2025-02-01.csv",
        "orders_2025-02-30.csv",
        "orders_.csv",
    ),
    *(
        "orders_2024-12-31.csv",
        "orders_a b+c%20[1]{x}=#.csv",
        "orders_Z.csv",
        "orders_*.csv",
    ),
    *(
        "ORDERS_1.csv",
        "orders_2025-01-02.csv.tmp",
        "_orders_1.csv",
        f"orders_{ACCENTED}10:30.csv",
    ),
]
HEADER = "order_id,customer_id,product_id,quantity,order_date,amount,status"
LINE = "O1,C1,P1,2,2025-01-02,9.50,shipped"
BRANCH_FILES = {
    "orders_plain.csv": [
        HEADER,
        LINE,
        "",
        LINE,
        "O2,C2",
        " ",
        ",,,,,,",
        "O3,NA, NA,a\\,b",
    ],
    "orders_quoted.csv": [
        '"status","order_id"',
        '"a,b","say ""hi"""',
        '"",""""',
        '"a\\",NULL',
    ],
    "orders_marked.csv": [f"{BYTE_ORDER_MARK} Amount{NO_BREAK_SPACE},ORDER_ID", "1,O1"],
    "orders_late_header.csv": [BYTE_ORDER_MARK, "", "order_id", f"{BYTE_ORDER_MARK}O1"],
    "orders_header_only.csv": [HEADER],
    "orders_blank.csv": ["", ""],
    "orders_unknown.csv": [f"{HEADER},coupon", f"{LINE},x,y"],
    "orders_unnamed.csv": ["order_id,"],
    "orders_repeated.csv": ["order_id,Order_Id", "1,2"],
    "orders_wide.csv": [HEADER, LINE, f"{LINE},"],
    "orders_draft.csv.tmp": [HEADER, LINE],
    "ordersX1.csv": [HEADER, LINE],
}


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Write all tables to ``data_dir``. Rows use schema column order; omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_rows(seed: int, loadable: bool) -> dict[str, list[tuple]]:
    """Generate rows for every table. Unless ``loadable``, clean rows may lack required values."""
    rng = random.Random(seed)
    pick = rng.choice

    def pad_randomly(value):
        prefix, suffix = pick(
            [("", "")] * 6 + [(" ", ""), ("\t", NO_BREAK_SPACE), ("", WIDE_SPACE)]
        )
        return value and f"{prefix}{value}{suffix}"

    def make_key(prefix, cardinality):
        key = f"{prefix}{rng.randrange(cardinality)}"
        return pad_randomly(
            pick([key] * 12 + [f"{prefix}0", key.lower(), None, "null", " "])
        )

    def pick_required(valid, invalid):
        return pick(valid if loadable else valid * 3 + invalid)

    def pick_weighted(common, rare):
        return pad_randomly(pick(common) if rng.random() < 0.7 else pick(rare))

    def add_row_numbers(rows):
        edge_case_numbers = [-(2**62), -70_000, -1, 0, 2**40, 2**41 + 1, 2**62]
        row_numbers = edge_case_numbers + rng.sample(range(1, 300_000), len(rows))
        return [(*row, number) for row, number in zip(rows, row_numbers, strict=False)]

    def make_orders(count, files):
        rows = [
            (
                *(
                    make_key("O", 400),
                    make_key("C", 60),
                    make_key("P", 30),
                    pick_weighted(["1", "2", "2.5"], NUMBERS),
                ),
                pad_randomly(pick_required(GOOD_DATES, BAD_DATES)),
                pad_randomly(pick(MONEY)),
                pick_weighted(
                    ["pending", "SHIPPED", *STATUSES], ["lost", "", None, "Delivered"]
                ),
                pick(files),
            )
            for _ in range(count)
        ]
        return add_row_numbers(rows + rows[:5] + [(None,) * 7 + (files[0],)])

    emails = [f"user{number}@shop.test" for number in range(150)]
    edge_case_emails = [
        "USER1@SHOP.TEST",
        "a@b",
        "a b@c.d",
        "a@@c.d",
        "a@.d",
        "a@..d",
        "@c.d",
        "NA",
        None,
    ]
    countries = ["us", "U.S.A", "Canada", "UK"]
    customers = [
        (
            make_key("C", 60),
            pad_randomly(pick_required(TEXTS, [None, "NA"])),
            pick_weighted(emails, edge_case_emails),
            pick_weighted(countries[:2], [*countries, "France", "n/a", None]),
            pick_weighted(GOOD_DATES[:3], GOOD_DATES + BAD_DATES),
        )
        for _ in range(160)
    ]
    products = [
        (
            make_key("P", 30),
            pad_randomly(pick_required(TEXTS, [None, ""])),
            pick_weighted(["books", "TOYS", *CATEGORIES], ["Garden", "", None]),
            pad_randomly(pick(MONEY)),
        )
        for _ in range(100)
    ]
    events = [
        (
            make_key("C", 60),
            pick_required(["view", "View ", "", "null"], [None]),
            pick_required(TIMES, BAD_TIMES),
            pick([*TEXTS, None]),
        )
        for _ in range(200)
    ]
    orphan_events = [("nobody", None, ts_ms, None) for ts_ms in BAD_TIMES]

    days = [date(2025, 1, 2) - timedelta(offset) for offset in range(0, 90, 4)] + [
        date(1, 1, 1)
    ]
    amounts = [
        "10.00",
        "10.01",
        "0.00",
        "-3.50",
        "19.99",
        "9999999999999999.99",
        "0.01",
    ]
    fact_orders = [
        (
            pick([f"O{rng.randrange(500)}"] * 9 + [None]),
            pick([f"C{rng.randrange(80)}"] * 9 + ["c1", " C1", ""]),
            f"P{rng.randrange(45)}",
            pick([1, 1, 2, 0, -1, 2**62]),
            pick(days),
            Decimal(pick(amounts)),
            pick([*STATUSES, "Cancelled", "shipped", "Shipped ", ""]),
        )
        for _ in range(300)
    ]
    base_time = datetime(1969, 12, 31, 20, tzinfo=UTC)
    offset_seconds = [
        step * 1800 + offset for step in range(16) for offset in (0, 0, 1, 900)
    ]
    csv_lines = [(name, line) for name, lines in BRANCH_FILES.items() for line in lines]
    return {
        "raw_customers": add_row_numbers(customers + customers[:5] + [(None,) * 5]),
        "raw_products": add_row_numbers(products + products[:5] + [(None,) * 4]),
        "raw_orders": make_orders(500, ORDER_FILES),
        "raw_web_events": add_row_numbers(
            events + events[:5] + orphan_events + [(None,) * 4]
        ),
        "backfill_orders": make_orders(
            60, [f"orders_old_{number}.csv" for number in range(8)]
        ),
        "order_csv_lines": [
            (number * 50_000 - 7, *line) for number, line in enumerate(csv_lines)
        ],
        "file_ledger": [
            (name, base_time + timedelta(days=pick([0, 1])))
            for name in [*ORDER_FILES[1:6:2], "orders_gone.csv", "orders_z.csv"]
        ],
        "dim_customers": [
            (
                customer_id,
                pick(TEXTS),
                email,
                pick(["Canada", "ALL", ""]),
                pick([*days[:2], None]),
            )
            for customer_id, email in zip(
                [f"C{number}" for number in range(20, 75)]
                + [None] * (0 if loadable else 2),
                rng.sample(emails, 60),
                strict=False,
            )
        ],
        "dim_products": [
            (
                product_id,
                pick(TEXTS),
                pick(["Books", "books", "Toys"]),
                Decimal(pick(NUMBERS[:5])),
            )
            for product_id in [f"P{number}" for number in range(10, 40)] + [None, None]
        ]
        + [("P0", "yacht", "Toys", Decimal("999999999999.999999"))],
        "fact_orders": fact_orders + fact_orders[:10],
        "fct_web_events": [
            (
                number * 3 - (100 if loadable else 1000),
                pick(["C20", "C20", "C21", "c21", "", f"C{rng.randrange(80)}"]),
                "view",
                base_time + timedelta(seconds=pick(offset_seconds)),
                pick(["/", "/a", "/A", "", None]),
            )
            for number in range(150)
        ],
        "stored_rejects": [
            (
                pick(["rej_orders", "rej_orders", "rej_customers", "rej_legacy"]),
                pick(["K1", "K1", f"K{number}", None]),
                pick(["invalid quantity", "invalid quantity", "Invalid quantity", ""]),
                base_time,
            )
            for number in range(150)
        ],
        "outlet_orders": add_row_numbers(
            [
                (
                    make_key("O", 6 + size),
                    *[pick([None, "NA"])] * 6,
                    f"orders_{size}.csv",
                )
                for size in range(1, 14)
                for _ in range(size)
            ]
        ),
    }
