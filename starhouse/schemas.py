"""Schema definitions for the source files and all stored tables."""

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
NUMBER = DecimalType(18, 6)
MONEY = DecimalType(18, 2)
NUMBER_OR_MONEY = DecimalType(22, 6)
NUMBER_TOTAL = DecimalType(38, 6)
MONEY_TOTAL = DecimalType(38, 2)


def columns(base: StructType | None = None, /, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by the named columns."""
    new_fields = [
        StructField(name, data_type) for name, data_type in column_types.items()
    ]
    return StructType([*(base or []), *new_fields])


CUSTOMER_FIELDS = columns(
    customer_id=TEXT, name=TEXT, email=TEXT, country=TEXT, signup_date=TEXT
)
PRODUCT_FIELDS = columns(product_id=TEXT, product_name=TEXT, category=TEXT, price=TEXT)
ORDER_FIELDS = columns(
    order_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    quantity=TEXT,
    order_date=TEXT,
    amount=TEXT,
    status=TEXT,
)
EVENT_FIELDS = columns(user_id=TEXT, event=TEXT, ts_ms=BIGINT, page=TEXT)

# ``row_no`` is the ingestion order: unique within a table and increasing, but not consecutive.
RAW_CUSTOMERS = columns(CUSTOMER_FIELDS, row_no=BIGINT)
RAW_PRODUCTS = columns(PRODUCT_FIELDS, row_no=BIGINT)
RAW_ORDERS = columns(ORDER_FIELDS, source_file=TEXT, row_no=BIGINT)
RAW_WEB_EVENTS = columns(EVENT_FIELDS, row_no=BIGINT)
CSV_LINES = columns(row_no=BIGINT, source_file=TEXT, line_text=TEXT)
FILE_LEDGER = columns(filename=TEXT, loaded_at=TIMESTAMP)

DIM_CUSTOMERS = columns(
    customer_id=TEXT, name=TEXT, email=TEXT, country=TEXT, signup_date=DATE
)
DIM_PRODUCTS = columns(product_id=TEXT, product_name=TEXT, category=TEXT, price=NUMBER)
FACT_ORDERS = columns(
    order_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    quantity=BIGINT,
    order_date=DATE,
    amount=MONEY,
    status=TEXT,
)
FCT_WEB_EVENTS = columns(
    id=BIGINT, user_id=TEXT, event=TEXT, event_ts=TIMESTAMP, page=TEXT
)

CLEAN_CUSTOMERS = StructType([StructField("row_no", BIGINT), *DIM_CUSTOMERS])
CLEAN_PRODUCTS = StructType([StructField("row_no", BIGINT), *DIM_PRODUCTS])
CLEAN_ORDERS = columns(
    row_no=BIGINT,
    order_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    quantity=NUMBER,
    order_date=DATE,
    amount=NUMBER_OR_MONEY,
    status=TEXT,
    source_file=TEXT,
)
CLEAN_WEB_EVENTS = columns(
    row_no=BIGINT, user_id=TEXT, event=TEXT, event_ts=TIMESTAMP, page=TEXT
)

ALL_REJECTS = columns(
    reject_table=TEXT, record_key=TEXT, reason=TEXT, rejected_at=TIMESTAMP
)


def with_rejection_columns(schema: StructType) -> StructType:
    """Extend ``schema`` with the rejection reason and timestamp columns of a quarantine table."""
    return columns(schema, reason=TEXT, rejected_at=TIMESTAMP)


class Entity(NamedTuple):
    """Table names, schemas and constraints for one record type, from raw layer to warehouse.

    In the warehouse, each ``unique`` column is an independent upsert key: an incoming row replaces
    existing rows that match on any of them. ``required`` columns must not be null.
    """

    name: str
    record_key: str
    fields: StructType
    staged_schema: StructType
    clean_schema: StructType
    warehouse_table: str
    warehouse_schema: StructType
    unique: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def staged_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def clean_table(self) -> str:
        return f"clean_{self.name}"

    @property
    def reject_table(self) -> str:
        return f"rej_{self.name}"


CUSTOMERS = Entity(
    name="customers",
    record_key="customer_id",
    fields=CUSTOMER_FIELDS,
    staged_schema=RAW_CUSTOMERS,
    clean_schema=CLEAN_CUSTOMERS,
    warehouse_table="dim_customers",
    warehouse_schema=DIM_CUSTOMERS,
    unique=("customer_id", "email"),
    required=("name", "email", "country"),
)
PRODUCTS = Entity(
    name="products",
    record_key="product_id",
    fields=PRODUCT_FIELDS,
    staged_schema=RAW_PRODUCTS,
    clean_schema=CLEAN_PRODUCTS,
    warehouse_table="dim_products",
    warehouse_schema=DIM_PRODUCTS,
    unique=("product_id",),
    required=("product_name", "category", "price"),
)
ORDERS = Entity(
    name="orders",
    record_key="order_id",
    fields=ORDER_FIELDS,
    staged_schema=RAW_ORDERS,
    clean_schema=CLEAN_ORDERS,
    warehouse_table="fact_orders",
    warehouse_schema=FACT_ORDERS,
    unique=("order_id",),
    required=(
        "customer_id",
        "product_id",
        "quantity",
        "order_date",
        "amount",
        "status",
    ),
)
WEB_EVENTS = Entity(
    name="web_events",
    record_key="user_id",
    fields=EVENT_FIELDS,
    staged_schema=RAW_WEB_EVENTS,
    clean_schema=CLEAN_WEB_EVENTS,
    warehouse_table="fct_web_events",
    warehouse_schema=FCT_WEB_EVENTS,
    unique=(),
    required=("user_id", "event", "event_ts"),
)
DIMENSIONS = (CUSTOMERS, PRODUCTS)
FACTS = (ORDERS, WEB_EVENTS)
ENTITIES = (*DIMENSIONS, *FACTS)
