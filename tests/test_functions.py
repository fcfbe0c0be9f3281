"""Edge case tests for column expressions."""

from __future__ import annotations

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support import collect_tuples
from treadline.functions.dates import seconds_since
from treadline.functions.ids import format_padded_id, stable_hash
from treadline.functions.money import STANDARD_PRICES, PriceRules
from treadline.functions.parsing import strict_cast
from treadline.functions.stats import correlation, latest_value, safe_divide


def evaluate(spark, values, data_type, *expressions):
    """Evaluate each expression over a column ``x`` of the given values and return the rows as tuples."""
    df = spark.tvf.explode(lit(list(values))).select(
        col("col").cast(data_type).alias("x")
    )
    return collect_tuples(
        df.select(
            [expression.alias(f"c{n}") for n, expression in enumerate(expressions)]
        )
    )


def test_order_amounts_round_half_away_from_zero(spark):
    amounts = STANDARD_PRICES.amounts(col("x")).values()
    actual = evaluate(
        spark, ["90", "-90", "0.10", "0", None], "decimal(22,2)", *amounts
    )
    assert [" ".join(map(str, row)) for row in actual] == [
        "90.00 4.50 5.99 9.99 101.48",
        "-90.00 -4.50 -5.99 9.99 -81.50",
        "0.10 0.01 0.01 9.99 10.09",
        "0.00 0.00 0.00 9.99 9.99",
        "None None None 9.99 None",
    ]


def test_custom_price_rules(spark):
    rules = PriceRules(
        discount_rate=Decimal("0.125"), tax_rate=Decimal("0.0825"), shipping=Decimal(0)
    )
    [actual] = evaluate(
        spark, ["200"], "decimal(22,2)", *rules.amounts(col("x")).values()
    )
    assert " ".join(map(str, actual)) == "200.00 25.00 14.44 0.00 189.44"


@pytest.mark.parametrize(
    ("data_type", "accepted", "rejected"),
    [
        (
            "int",
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", "+1", " 1", "1\n", "1.0", "٣", ""],
        ),
        (
            "decimal(6,2)",
            {
                "-0.005": Decimal("-0.01"),
                "9999.994": Decimal("9999.99"),
                "0" * 50 + "1." + "4" * 50: Decimal("1.44"),
            },
            ["9999.995", "1.", ".5", "1e2", "NaN", "9" * 60],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "2024-02-29T", "0000-01-01"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-01-01 24:00:00",
                "2024-01-01 23:59:60",
                "2024-01-01",
                "2024-01-01T00:00:00",
            ],
        ),
    ],
)
def test_strict_cast_accepts_only_one_format_per_type(
    spark, data_type, accepted, rejected
):
    actual = evaluate(
        spark, [*accepted, *rejected], "string", strict_cast(col("x"), data_type)
    )
    assert [value for (value,) in actual] == [
        *accepted.values(),
        *[None] * len(rejected),
    ]


def test_padded_ids_are_not_truncated(spark):
    assert evaluate(
        spark, [7, 12345], "bigint", format_padded_id("P-", col("x"), 4)
    ) == [("P-0007",), ("P-12345",)]


def test_stable_hash_matches_md5_prefix(spark):
    texts = ["", "ORD-1-0", "é\U0001f697"]
    expected = [
        (int(hashlib.md5(text.encode()).hexdigest()[:15], 16),) for text in texts
    ]
    assert evaluate(spark, texts, "string", stable_hash(col("x"))) == expected


def test_seconds_since_ignores_daylight_saving_time(spark):
    actual = evaluate(
        spark,
        ["2024-03-11 00:00:00.000001"],
        "timestamp_ntz",
        seconds_since("x", date(2024, 3, 10)),
    )
    assert actual == [(Decimal("86400.000001"),)]


def test_undefined_statistics_are_null(spark):
    x = col("x")
    [actual] = evaluate(
        spark,
        [28, 32, 36, None],
        "double",
        correlation(x, 9 - x / 4),
        correlation(x, lit(0.1)),
        correlation(x, when(x == 28, 1)),
        safe_divide(F.sum(x), lit(0)),
        latest_value(when(x < 36, x), "x"),
    )
    assert actual == (pytest.approx(-1), None, None, None, 32)
