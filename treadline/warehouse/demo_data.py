"""Synthetic data of any size for demos and load tests.

Every value is derived from its row number, so the output is deterministic across runs and partitionings,
no table needs a shuffle, and all foreign keys resolve.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    date_add,
    date_sub,
    format_string,
    lit,
    timestamp_add,
    try_mod,
    when,
)

from treadline.functions.dates import midnight
from treadline.functions.ids import pick_round_robin, format_padded_id
from treadline.functions.money import ORDER_AMOUNTS
from treadline.functions.text import normalize_text
from treadline.sources.schemas import (
    CORE_TABLES,
    FOREIGN_KEYS,
    ROAD_CONDITIONS,
    WHEEL_LOCATIONS,
)
from treadline.warehouse.load import conform_table
from treadline.warehouse.order_lines import MAX_LINES_PER_ORDER, generate_order_lines

# Categorical values, assigned round-robin to the generated rows.
CATEGORIES = ("All-Season", "Performance", "Winter", "Off-Road")
SPEED_RATINGS = ("H", "V", "W", "Y", "T")
SEGMENTS = ("Retail", "Fleet")
HOME_STATES = ("CA", "TX", "NY", "IL", "FL", "OH")
STORE_TYPES = ("Company", "Dealer", "Online")
REGIONS = ("Northeast", "Midwest", "South", "West", "Mountain")
STORE_STATES = ("NY", "IL", "TX", "FL", "CA", "CO", "WA", "AZ")
PAYMENT_METHODS = ("Visa", "ACH", "Net30", "Mastercard")
SERVICE_TYPES = ("Rotation", "Balance", "Alignment", "Repair")
CLAIM_REASONS = ("Premature wear", "Puncture", "Defect", "Sidewall", "Other")
RESOLUTIONS = ("Approved", "Denied", "Approved", "Partial credit", "Denied")

# Dollars added to the list price by category.
CATEGORY_PREMIUMS = {"Performance": 60, "Off-Road": 40, "Winter": 30}

# An order is refunded or cancelled if its number is a multiple of the respective value; refunds take precedence.
REFUND_EVERY, CANCEL_EVERY = 97, 53

# ID prefix and minimum number of digits for each table.
ID_FORMATS = {
    "products": ("PRD-", 4),
    "customers": ("CUST-", 6),
    "stores": ("STR-", 4),
    "sales_orders": ("ORD-", 8),
    "tire_telemetry": ("TEL-", 9),
    "service_events": ("SVC-", 8),
    "warranty_claims": ("CLM-", 8),
}

_SMALLEST_TASK, _LARGEST_TASK = 25_000, 5_000_000


@dataclass(frozen=True)
class Volumes:
    """Number of rows to generate per table. Order lines are derived from orders, at about 3.4 per order."""

    products: int = 40
    customers: int = 3_000
    stores: int = 120
    sales_orders: int = 60_000
    tire_telemetry: int = 200_000
    service_events: int = 20_000
    warranty_claims: int = 4_000


def generate_row_numbers(spark: SparkSession, count: int) -> DataFrame:
    """Generate row numbers ``n`` from 1 to ``count``, scaling the number of partitions with the row count."""
    parallelism = min(
        count // _SMALLEST_TASK + 1, spark.sparkContext.defaultParallelism
    )
    return spark.range(
        1, count + 1, numPartitions=max(parallelism, count // _LARGEST_TASK)
    ).toDF("n")


class DemoDataGenerator:
    """Generates the core tables over the date range of ``calendar``. Fact rows exclude its last day."""

    def __init__(self, calendar: DataFrame, row_counts: Volumes = Volumes()):
        self._calendar = calendar
        self._volumes = row_counts
        self._first_day, self._last_day = calendar.agg(
            F.min("date_key"), F.max("date_key")
        ).first()
        if self._first_day is None:
            raise ValueError("demo data needs a calendar with at least one day")
        self._days = max((self._last_day - self._first_day).days, 1)

    def tables(self) -> dict[str, DataFrame]:
        """Return all nine core tables, with the orders not yet priced."""
        return {
            "calendar": self._calendar,
            "products": self.build_products(),
            "customers": self.build_customers(),
            "stores": self.build_stores(),
            "sales_orders": self.build_orders(),
            "sales_order_items": self.build_order_items(),
            "tire_telemetry": self.build_telemetry(),
            "warranty_claims": self.build_warranty_claims(),
            "service_events": self.build_service_events(),
        }

    def build_products(self) -> DataFrame:
        n = col("n")
        premium = pick_round_robin(
            n, [CATEGORY_PREMIUMS.get(category, 0) for category in CATEGORIES]
        )
        return self._table(
            "products",
            sku=format_padded_id("SKU-", n, 5),
            model_name=format_padded_id("Model ", n, 3),
            category=pick_round_robin(n, CATEGORIES),
            size=format_string(
                "%d/%dR%d",
                _cyclic_sequence(200, 101),
                _cyclic_sequence(35, 35),
                _cyclic_sequence(15, 7),
            ),
            speed_rating=pick_round_robin(n, SPEED_RATINGS),
            msrp=_cyclic_sequence(80, 121) + premium,
            launch_date=_cyclic_date_sequence(date(2022, 1, 1), 720),
        )

    def build_customers(self) -> DataFrame:
        n = col("n")
        return self._table(
            "customers",
            first_name=format_padded_id("First", n, 1),
            last_name=format_padded_id("Last", n, 1),
            email=concat(normalize_text(self._id("customers", n)), lit("@example.com")),
            phone=format_padded_id("555-", _cyclic_sequence(1000, 9000), 4),
            loyalty_tier=_choose_by_divisor(
                {5: "Gold", 3: "Silver"}, otherwise="Bronze"
            ),
            segment=pick_round_robin(n, SEGMENTS),
            home_zip=_cyclic_sequence(10000, 90000),
            home_state=pick_round_robin(n, HOME_STATES),
            signup_date=date_sub(lit(self._last_day), _cyclic_sequence(0, 1000)),
        )

    def build_stores(self) -> DataFrame:
        n = col("n")
        return self._table(
            "stores",
            store_name=format_padded_id("Store ", n, 1),
            store_type=pick_round_robin(n, STORE_TYPES),
            region=pick_round_robin(n, REGIONS),
            state=pick_round_robin(n, STORE_STATES),
            open_date=_cyclic_date_sequence(date(2020, 1, 1), 1200),
        )

    def build_orders(self) -> DataFrame:
        return self._table(
            "sales_orders",
            order_date=_cyclic_date_sequence(self._first_day, self._days),
            **dict.fromkeys(ORDER_AMOUNTS, lit(0)),
            payment_method=pick_round_robin(col("n"), PAYMENT_METHODS),
            status=_choose_by_divisor(
                {REFUND_EVERY: "Refunded", CANCEL_EVERY: "Cancelled"},
                otherwise="Completed",
            ),
        )

    def build_order_items(self) -> DataFrame:
        n = col("n")
        orders = generate_row_numbers(
            self._calendar.sparkSession, self._volumes.sales_orders
        ).select(
            self._id("sales_orders", n).alias("order_id"),
            _cumulative_line_count(n - 1).alias("lines_before"),
            _cumulative_line_count(n).alias("lines_through"),
        )
        return generate_order_lines(orders, max(self._volumes.products, 1))

    def build_telemetry(self) -> DataFrame:
        n, age = col("n"), _cyclic_sequence(0, 10)
        return self._table(
            "tire_telemetry",
            reading_ts=timestamp_add(
                "HOUR", _cyclic_sequence(0, self._days * 24), midnight(self._first_day)
            ),
            miles=_cyclic_sequence(10, 90),
            avg_speed_mph=_cyclic_sequence(15, 70),
            ambient_temp_f=_cyclic_sequence(-10, 120),
            road_condition=pick_round_robin(n, ROAD_CONDITIONS),
            tread_depth_32nds=12 - age * lit(Decimal("0.2")),
            tire_pressure_psi=33 + age * lit(Decimal("0.3")),
            location=pick_round_robin(n, WHEEL_LOCATIONS),
        )

    def build_service_events(self) -> DataFrame:
        return self._table(
            "service_events",
            service_date=_cyclic_date_sequence(self._first_day, self._days),
            service_type=pick_round_robin(col("n"), SERVICE_TYPES),
            notes=lit(None),
        )

    def build_warranty_claims(self) -> DataFrame:
        reimbursement_rate = _choose_by_divisor(
            {7: Decimal(0), 11: Decimal("0.5")}, otherwise=Decimal(1)
        )
        return self._table(
            "warranty_claims",
            claim_date=_cyclic_date_sequence(self._first_day, self._days),
            claim_reason=pick_round_robin(col("n"), CLAIM_REASONS),
            resolution=pick_round_robin(col("n"), RESOLUTIONS),
            reimbursed_amount=_cyclic_sequence(50, 300) * reimbursement_rate,
        )

    def _table(self, name: str, **columns: Column) -> DataFrame:
        """Build a table from ``columns``, adding its primary key and round-robin foreign keys."""
        schema = CORE_TABLES[name]
        key_columns = {schema.key[0]: self._id(name, col("n"))}
        for foreign_key in FOREIGN_KEYS:
            if foreign_key.child == name and foreign_key.parent in ID_FORMATS:
                parent_count = lit(getattr(self._volumes, foreign_key.parent))
                key_columns[foreign_key.column] = self._id(
                    foreign_key.parent, 1 + try_mod(col("n"), parent_count)
                )
        row_numbers = generate_row_numbers(
            self._calendar.sparkSession, getattr(self._volumes, name)
        )
        return conform_table(
            row_numbers.withColumns({**key_columns, **columns}), schema
        )

    def _id(self, table: str, row_number: Column) -> Column:
        """Format an ID, zero-padded to fit the table's row count so that IDs stay unique and sort in numeric order."""
        prefix, min_digits = ID_FORMATS[table]
        return format_padded_id(
            prefix, row_number, max(min_digits, len(str(getattr(self._volumes, table))))
        )


def _cumulative_line_count(order_count: Column) -> Column:
    """Count the lines in the first ``order_count`` orders. Line counts are periodic, so no running sum is needed."""

    def count_lines_for_multiples(step: int) -> Column:
        *partial_sums, lines_per_cycle = accumulate(
            (
                1 + k * step % MAX_LINES_PER_ORDER
                for k in range(1, MAX_LINES_PER_ORDER + 1)
            ),
            initial=0,
        )
        full_cycles = call_function("div", order_count, lit(step * MAX_LINES_PER_ORDER))
        return full_cycles * lines_per_cycle + pick_round_robin(
            call_function("div", order_count, lit(step)), partial_sums
        )

    return (
        count_lines_for_multiples(1)
        - count_lines_for_multiples(CANCEL_EVERY)
        + count_lines_for_multiples(CANCEL_EVERY * REFUND_EVERY)
    )


def _cyclic_sequence(min_value: int, period: int) -> Column:
    """Map the row number to a repeating range of ``period`` consecutive integers from ``min_value``."""
    return (min_value + col("n") % period).cast("int")


def _cyclic_date_sequence(start_date: date, period: int) -> Column:
    return date_add(lit(start_date), _cyclic_sequence(0, period))


def _choose_by_divisor(
    values_by_divisor: dict[int, object], otherwise: object
) -> Column:
    """Return the value for the first key that divides the row number, or ``otherwise`` if none does."""
    matches = [
        when(col("n") % divisor == 0, lit(value))
        for divisor, value in values_by_divisor.items()
    ]
    return coalesce(*matches, lit(otherwise))
