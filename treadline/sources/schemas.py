"""Schema definitions and foreign keys for the nine core tables and three raw feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"
SENSOR_VALUE = "decimal(6,2)"


@dataclass(frozen=True)
class TableSchema:
    """A table's ordered columns and their Spark types. The first ``key_width`` columns form its primary key.

    ``bookkeeping`` defines metadata columns that jobs store with each row, such as the ID of the source
    change. They are hidden from readers of the declared table. Those in ``derived`` are computed from their SQL
    expressions on every write. A stored table is partitioned by the time or ID column in ``partitioned_by``, or
    optionally by the date column ``day``.
    """

    name: str
    types: Mapping[str, str]
    key_width: int = 1
    defaults: Mapping[str, object] = field(default_factory=dict)
    bookkeeping: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    day: str | None = None
    partitioned_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_width]

    @property
    def values(self) -> list[str]:
        return self.columns[self.key_width :]

    @property
    def ddl(self) -> str:
        return ddl(self.types)


def ddl(types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())


CALENDAR = TableSchema(
    "calendar",
    {
        "date_key": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "day": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
)

PRODUCTS = TableSchema(
    "products",
    {
        "product_id": "string",
        "sku": "string",
        "model_name": "string",
        "category": "string",
        "size": "string",
        "speed_rating": "string",
        "msrp": "decimal(10,2)",
        "launch_date": "date",
    },
)

CUSTOMERS = TableSchema(
    "customers",
    {
        "customer_id": "string",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone": "string",
        "loyalty_tier": "string",
        "segment": "string",
        "home_zip": "string",
        "home_state": "string",
        "home_country": "string",
        "signup_date": "date",
    },
    defaults={"home_country": "US"},
    bookkeeping={
        "changed_ts": "timestamp_ntz",
        "feed_id": "bigint",
        "action": "string",
    },
    partitioned_by="customer_id",
)

STORES = TableSchema(
    "stores",
    {
        "store_id": "string",
        "store_name": "string",
        "store_type": "string",
        "region": "string",
        "state": "string",
        "country": "string",
        "open_date": "date",
    },
    defaults={"country": "US"},
)

SALES_ORDERS = TableSchema(
    "sales_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "store_id": "string",
        "order_date": "date",
        "subtotal": MONEY,
        "discount": MONEY,
        "tax": MONEY,
        "shipping": MONEY,
        "total": MONEY,
        "payment_method": "string",
        "status": "string",
    },
    bookkeeping={"line_count": "bigint", "touched": "boolean"},
    day="order_date",
    partitioned_by="order_id",
)

SALES_ORDER_ITEMS = TableSchema(
    "sales_order_items",
    {
        "order_item_id": "string",
        "order_id": "string",
        "product_id": "string",
        "quantity": "int",
        "unit_price": MONEY,
        "line_total": MONEY,
    },
    bookkeeping={
        "changed_ts": "timestamp_ntz",
        "change_id": "bigint",
        "original": f"struct<order_id: string, product_id: string, line_total: {MONEY}>",
    },
    partitioned_by="order_item_id",
)

TIRE_TELEMETRY = TableSchema(
    "tire_telemetry",
    {
        "telemetry_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "reading_ts": "timestamp_ntz",
        "miles": "int",
        "avg_speed_mph": SENSOR_VALUE,
        "ambient_temp_f": SENSOR_VALUE,
        "road_condition": "string",
        "tread_depth_32nds": SENSOR_VALUE,
        "tire_pressure_psi": SENSOR_VALUE,
        "location": "string",
    },
    bookkeeping={"line_id": "bigint", "reading_date": "date"},
    derived={"reading_date": "date(reading_ts)"},
    day="reading_date",
    partitioned_by="reading_ts",
)

WARRANTY_CLAIMS = TableSchema(
    "warranty_claims",
    {
        "claim_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "claim_date": "date",
        "claim_reason": "string",
        "resolution": "string",
        "reimbursed_amount": MONEY,
    },
    day="claim_date",
)

SERVICE_EVENTS = TableSchema(
    "service_events",
    {
        "service_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "service_date": "date",
        "service_type": "string",
        "store_id": "string",
        "notes": "string",
    },
    day="service_date",
)

ORDER_ITEM_CHANGES = TableSchema(
    "order_item_changes",
    {
        "change_id": "bigint",
        "changed_ts": "timestamp_ntz",
        "change_type": "string",
        **SALES_ORDER_ITEMS.types,
    },
)

CUSTOMER_FEED = TableSchema(
    "customer_feed",
    {"feed_id": "bigint", "changed_ts": "timestamp_ntz", "payload": "string"},
)

TELEMETRY_LINES = TableSchema(
    "telemetry_lines",
    {"line_id": "bigint", "file_name": "string", "line_text": "string"},
)

CORE_TABLES = {
    schema.name: schema
    for schema in (
        CALENDAR,
        PRODUCTS,
        CUSTOMERS,
        STORES,
        SALES_ORDERS,
        SALES_ORDER_ITEMS,
        TIRE_TELEMETRY,
        WARRANTY_CLAIMS,
        SERVICE_EVENTS,
    )
}
FEEDS = {
    schema.name: schema
    for schema in (ORDER_ITEM_CHANGES, CUSTOMER_FEED, TELEMETRY_LINES)
}
DECLARED_TABLES = {**CORE_TABLES, **FEEDS}

# Schema of the materialized sales fact: order lines joined to their order headers.
FACT_SALES = TableSchema(
    "fact_sales",
    {
        "order_item_id": "string",
        "order_id": "string",
        "customer_id": "string",
        "store_id": "string",
        "order_date": "date",
        "product_id": "string",
        "quantity": "int",
        "unit_price": MONEY,
        "line_total": MONEY,
        "order_total": MONEY,
        "status": "string",
        "payment_method": "string",
    },
    day="order_date",
)

# Valid values for a reading's road_condition and location.
ROAD_CONDITIONS = ("Dry", "Wet", "Snow", "Ice", "Off-road")
WHEEL_LOCATIONS = ("front_left", "front_right", "rear_left", "rear_right")

# No table identifies a vehicle or an individual tire. A tire set (a customer's tires of one product) is the finest
# grain shared by sales, readings, claims and visits; readings also identify the wheel.
TIRE_SET_KEY = ["customer_id", "product_id"]
WHEEL_KEY = [*TIRE_SET_KEY, "location"]
# Timestamps are not unique, so telemetry_id is the tiebreaker.
READING_ORDER = ["reading_ts", "telemetry_id"]


class ForeignKey(NamedTuple):
    """A column that references its parent table's primary key. Not enforced on load."""

    child: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("sales_orders", "customer_id", "customers"),
    ForeignKey("sales_orders", "store_id", "stores"),
    ForeignKey("sales_orders", "order_date", "calendar"),
    ForeignKey("sales_order_items", "order_id", "sales_orders"),
    ForeignKey("sales_order_items", "product_id", "products"),
    ForeignKey("tire_telemetry", "customer_id", "customers"),
    ForeignKey("tire_telemetry", "product_id", "products"),
    ForeignKey("warranty_claims", "customer_id", "customers"),
    ForeignKey("warranty_claims", "product_id", "products"),
    ForeignKey("service_events", "customer_id", "customers"),
    ForeignKey("service_events", "product_id", "products"),
    ForeignKey("service_events", "store_id", "stores"),
)
