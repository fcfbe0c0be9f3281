"""Synthetic tables that cover the edge cases their key constraints allow.

Every non-key column contains nulls; labels differ only in case, whitespace or Unicode normalization; timestamps tie,
and some fall in a daylight saving gap; some foreign keys are orphaned; and the data is heavily skewed toward one
order, one wheel and one duplicated reading. All names, addresses and malformed records are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from treadline.sources.schemas import ROAD_CONDITIONS, TIRE_TELEMETRY, WHEEL_LOCATIONS

# These IDs sort differently under code point, UTF-16 code unit and locale-specific collations.
_EDGE_CASE_IDS = ["", " ", "a", "A", "a ", "\u00e9", "e\u0301", "\uff5e", "\U0001f697"]
_BOUNDARY_DAYS = [
    date(2024, 1, 1),
    date(2024, 1, 2),
    date(2024, 2, 29),
    date(2024, 7, 1),
    date(2024, 12, 31),
]
_BURST_STARTS = [
    datetime(1969, 12, 31, 22),
    datetime(2000, 1, 1),
    datetime(2023, 12, 31, 22),
    datetime(2024, 3, 10, 0, 30),
    datetime(2024, 10, 2, 22),
    datetime(2024, 11, 3),
    datetime(2024, 12, 31, 22),
]


def calendar() -> list[dict]:
    """Return two years of calendar rows with a few dates missing."""
    days = [
        date(2023, 1, 1) + timedelta(days=offset)
        for offset in range(731)
        if offset % 97 != 50
    ]
    return [
        {
            "date_key": day,
            "year": day.year,
            "quarter": (day.month + 2) // 3,
            "month": day.month,
            "month_name": day.ctime()[4:7],
            "day": day.day,
            "day_of_week": day.isoweekday(),
            "day_name": day.ctime()[:3],
            "is_weekend": day.isoweekday() > 5,
        }
        for day in days
    ]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables from the given random seed."""
    generator = _RowGenerator(seed)
    hot_reading = generator.reading("R-hot")
    return {
        "calendar": calendar(),
        "products": [generator.product(key) for key in generator.products],
        "stores": [generator.store(key) for key in generator.stores],
        "customers": [generator.customer(key) for key in generator.customers],
        "sales_orders": [generator.order(key) for key in generator.orders],
        "sales_order_items": [generator.line(key) for key in generator.lines],
        "tire_telemetry": generator.with_copies(
            [generator.reading(key) for key in _make_ids("R", 4000)]
            + [hot_reading] * 1500
        ),
        "warranty_claims": [generator.claim(key) for key in _make_ids("W", 500)],
        "service_events": generator.with_copies(
            [generator.visit(key) for key in _make_ids("V", 600)]
        ),
        "order_item_changes": generator.with_copies(
            [generator.change(change_id) for change_id in range(-5, 500)]
        ),
        "customer_feed": generator.with_copies(
            [generator.feed_record(feed_id) for feed_id in range(-5, 300)]
        ),
        "telemetry_lines": [
            generator.sensor_line(line_id) for line_id in range(-5, 500)
        ],
    }


def _make_ids(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{index}" for index in range(count)] + _EDGE_CASE_IDS


class _RowGenerator(random.Random):
    products, stores, customers = (
        _make_ids("P", 12),
        _make_ids("S", 6),
        _make_ids("C", 40),
    )
    orders, lines = _make_ids("O", 400), _make_ids("L", 1500)

    def with_nulls(self, row: dict, num_key_columns: int = 1) -> dict:
        return {
            name: (
                None if position >= num_key_columns and self.random() < 0.08 else value
            )
            for position, (name, value) in enumerate(row.items())
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def key_of(self, keys: list[str]) -> str:
        """Sample a possibly orphaned foreign key, skewed toward the first key and excluding the second and third."""
        return (
            keys[0]
            if self.random() < 0.35
            else self.choice([*keys[3:], "unknown", "Unknown"])
        )

    def tire_set(self) -> dict:
        if self.random() < 0.4:
            return {"customer_id": self.customers[0], "product_id": self.products[0]}
        return {
            "customer_id": self.key_of(self.customers),
            "product_id": self.key_of(self.products),
        }

    def day(self) -> date:
        if self.random() < 0.2:
            return self.choice(_BOUNDARY_DAYS) + timedelta(
                days=self.choice([0, 0, 0, 7, 8, 28, 90, 180, 181])
            )
        return date(2022, 12, 1) + timedelta(days=self.randrange(800))

    def moment(self) -> datetime:
        day = self.day()
        start = (
            self.choice(_BURST_STARTS)
            if self.random() < 0.3
            else datetime(day.year, day.month, day.day)
        )
        return start + timedelta(
            hours=2 * self.randrange(4), microseconds=self.choice([0, 0, 0, 1, -1])
        )

    def cents(self, low: int, high: int) -> Decimal:
        return Decimal(self.randint(low * 100, high * 100)).scaleb(-2)

    def product(self, key: str) -> dict:
        return self.with_nulls(
            {
                "product_id": key,
                "sku": self.choice(_EDGE_CASE_IDS),
                "model_name": self.choice([None, *_EDGE_CASE_IDS]),
                "category": self.choice(
                    ["Winter", "Winter", "winter", "Winter ", "", None]
                ),
                "size": self.choice(["225/50R17", "225/50 R17", "195/55R15", ""]),
                "speed_rating": self.choice("HV"),
                "msrp": self.choice([0, 100, self.cents(80, 200)]),
                "launch_date": self.day(),
            }
        )

    def store(self, key: str) -> dict:
        return self.with_nulls(
            {
                "store_id": key,
                "store_name": self.choice(_EDGE_CASE_IDS),
                "store_type": self.choice(["Company", "Dealer", "dealer", "Online"]),
                "region": self.choice(["West", "West ", "South", "", None]),
                "state": self.choice(["CA", "TX"]),
                "country": "US",
                "open_date": self.day(),
            }
        )

    def customer(self, key: str) -> dict:
        mailbox_id = self.randrange(25)
        phone_suffix = self.randrange(40)
        emails = [
            f"m{mailbox_id}@a.example",
            f" M{mailbox_id}@A.example ",
            "É@a.example",
            "é@a.example",
            " ",
        ]
        return self.with_nulls(
            {
                "customer_id": key,
                "first_name": self.choice(
                    ['Quo"te', "Back\\slash", "Tab\t", *_EDGE_CASE_IDS]
                ),
                "last_name": self.choice(_EDGE_CASE_IDS),
                "email": self.choice([*emails, f"555{phone_suffix}"]),
                "phone": self.choice(
                    [f"555-{phone_suffix}", f"(555) {phone_suffix}", "000-0000", "n/a"]
                ),
                "loyalty_tier": self.choice(["Gold", "Bronze"]),
                "segment": self.choice(["Retail", "Fleet"]),
                "home_zip": self.choice(["01234", 98765]),
                "home_state": "CA",
                "home_country": self.choice(["US", "MX"]),
                "signup_date": self.day().isoformat(),
            }
        )

    def order(self, key: str) -> dict:
        return self.with_nulls(
            {
                "order_id": key,
                "customer_id": self.key_of(self.customers),
                "store_id": self.key_of(self.stores),
                "order_date": self.day(),
                **{
                    name: self.cents(0, 50)
                    for name in ("subtotal", "discount", "tax", "shipping", "total")
                },
                "payment_method": self.choice(["Card", "card", "ACH"]),
                "status": self.choice(
                    ["Completed", "Completed", "Refunded", "Cancelled", "cancelled"]
                ),
            }
        )

    def line(self, key: str) -> dict:
        quantity = self.choice([-2, 0, 1, 1, 2, 4])
        price = self.choice([0, 90, 100, self.cents(0, 250)])
        return self.with_nulls(
            {
                "order_item_id": key,
                "order_id": self.key_of(self.orders),
                "product_id": self.key_of(self.products),
                "quantity": quantity,
                "unit_price": price,
                "line_total": quantity * price
                + self.choice([0, 0, 0, 0, Decimal("0.10"), Decimal("-0.10")]),
            }
        )

    def reading(self, key: str) -> dict:
        row = {
            "telemetry_id": key,
            **self.tire_set(),
            "reading_ts": self.moment(),
            "miles": self.choice([-1, 0, self.randrange(3000), self.randrange(3000)]),
            "avg_speed_mph": self.cents(10, 80),
            "ambient_temp_f": self.cents(-20, 110),
            "road_condition": self.choice([*ROAD_CONDITIONS, "dry", "Off-Road"]),
            "tread_depth_32nds": self.choice(
                [-1, 0, 8, 10, 20, "25.5", self.cents(7, 11), self.cents(7, 11)]
            ),
            "tire_pressure_psi": self.choice(
                [0, "27.99", 28, 33, "127.5", self.cents(24, 38), self.cents(30, 36)]
            ),
            "location": self.choice(
                [*WHEEL_LOCATIONS, *["front_left"] * 6, "Front_Left"]
            ),
        }
        return row if key == "R-hot" else self.with_nulls(row)

    def claim(self, key: str) -> dict:
        return self.with_nulls(
            {
                "claim_id": key,
                **self.tire_set(),
                "claim_date": self.day(),
                "claim_reason": self.choice(["Defect", "Defect", "defect", None]),
                "resolution": self.choice(
                    ["Approved", "Denied", "Partial credit", "approved"]
                ),
                "reimbursed_amount": self.cents(0, 300),
            }
        )

    def visit(self, key: str) -> dict:
        return self.with_nulls(
            {
                "service_id": key,
                **self.tire_set(),
                "service_date": self.day(),
                "service_type": self.choice(
                    ["Rotation", "Rotation", "rotation", "Repair"]
                ),
                "store_id": self.key_of(self.stores),
                "notes": self.choice(["", 'said "ok",\n\tleft', "long " * 500]),
            }
        )

    def change(self, change_id: int) -> dict:
        order_item = self.line(
            self.choice([self.key_of(self.lines), f"L{self.randrange(1450, 1550)}"])
        )
        change_type = self.choice(["upsert", "upsert", "delete", "Delete"])
        return {
            "change_id": change_id,
            "changed_ts": self.choice(_BURST_STARTS),
            "change_type": change_type,
            **order_item,
        }

    def feed_record(self, feed_id: int) -> dict:
        fields = self.customer(
            self.choice(
                [self.key_of(self.customers), f"new{self.randrange(20)}", 7, None]
            )
        )
        fields = {name: value for name, value in fields.items() if self.random() < 0.9}
        fields["consent"] = {"home_country": "CA", "customer_id": "nested"}
        if self.random() < 0.15:
            fields["signup_date"] = self.choice(
                ["2023-02-30", "2022-7-4", "", "2024-01-01 ", "2024-01-01\n"]
            )
        text = json.dumps(
            fields, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        malformed_payloads = [
            None,
            "",
            "null",
            "[]",
            f"[{text}]",
            text[:-1],
            text + text,
            text + "]",
            text + " x",
        ]
        payload = self.choice(malformed_payloads) if self.random() < 0.2 else text
        return {
            "feed_id": feed_id,
            "changed_ts": self.choice(_BURST_STARTS),
            "payload": payload,
        }

    def sensor_line(self, line_id: int) -> dict:
        reading = self.reading(self.key_of(self.orders))
        reading["reading_ts"] = reading["reading_ts"] and reading["reading_ts"].replace(
            microsecond=0
        )
        fields = ["" if value is None else str(value) for value in reading.values()]
        if self.random() < 0.5:
            fields[self.randrange(11)] = self.choice(
                [
                    "",
                    " 1",
                    "+1",
                    "1.",
                    ".5",
                    "1e2",
                    "NaN",
                    "007",
                    "-0.005",
                    "9999.994",
                    "9999.995",
                    "1,5",
                    "٣",
                ]
                + [
                    "2147483648",
                    "-2147483648",
                    "2023-02-29 00:00:00",
                    "2024-01-01 24:00:00",
                    "2024-01-01",
                    "1\n",
                ]
            )
        text = self.choice(
            [",".join(fields)] * 20 + [None, "", ",".join(TIRE_TELEMETRY.columns)]
        )
        return {
            "line_id": line_id,
            "file_name": f"upload_{line_id // 100}.csv",
            "line_text": text,
        }
