"""Tests that run reports on small synthetic datasets and compare them with hand-calculated values."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta

import pytest

from tests.awkward_tables import calendar
from tests.support import assert_same_rows, records, write_tables
from treadline.catalog import jobs

PRODUCTS = records(
    "product_id model_name category", ("P", "Frost", "Winter"), ("Q", "Frost", "Winter")
)
WHEEL = {"customer_id": "C", "product_id": "P", "location": "front_left"}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, **tables):
        return jobs()[name](
            spark,
            write_tables(
                tmp_path, **{"calendar": calendar(), "products": PRODUCTS, **tables}
            ),
        )

    return run_job


def sales(columns: str, *rows) -> dict[str, list[dict]]:
    """Build one single-line order per row. The product defaults to P."""
    indexed_rows = enumerate(records(columns, *rows))
    sales_rows = [
        {"order_id": i, "order_item_id": i, "product_id": "P", **row}
        for i, row in indexed_rows
    ]
    return {"sales_orders": sales_rows, "sales_order_items": sales_rows}


def readings(columns: str, *rows) -> list[dict]:
    return [
        {"telemetry_id": f"T{n:02d}", **WHEEL, **row}
        for n, row in enumerate(records(columns, *rows))
    ]


def test_abnormal_wear_flags_one_outlier_among_ten_models(run):
    depths = [(n, "2024-10-03", 10) for n in range(10)] + [
        (n, "2024-10-13", 9.9 if n else 9) for n in range(10)
    ]
    result_df = run(
        "abnormal_wear",
        products=records("product_id model_name", *[(n, n) for n in range(11)]),
        tire_telemetry=readings(
            "product_id reading_ts tread_depth_32nds",
            *depths,
            (1, "2024-10-02 23:59:59", 20),
        ),
    )
    normal_rows = [(str(n), 2, 0.01, -1 / math.sqrt(10), False) for n in range(1, 10)]
    assert_same_rows(
        result_df,
        [("0", 2, 0.1, 2.8460498942, True), *normal_rows, ("10", 0, None, None, False)],
    )


def test_seasonal_tread_wear_compares_monthly_mean_with_model_mean(run):
    depths = [
        ("P", "2023-01-31", 10),
        ("Q", "2024-01-01", 8),
        ("P", "2024-01-02", 9),
        ("P", "2024-07-01", 5),
    ]
    rows = readings(
        "product_id reading_ts tread_depth_32nds", *depths, ("P", "2024-07-02", None)
    )
    result_df = run("seasonal_tread_wear", tire_telemetry=rows)
    assert_same_rows(
        result_df, [("Frost", 1, 3, 9.0, 8.0, 1.0), ("Frost", 7, 1, 5.0, 8.0, -3.0)]
    )


def test_tied_stores_and_regions_share_a_rank(run):
    revenues = [("A", 30), ("B", 10), ("C", 30), ("D", 10), ("unknown", 15), (None, 5)]
    result_df = run(
        "revenue_contribution",
        stores=records(
            "store_id region",
            ("A", "West"),
            ("B", "West"),
            ("C", "South"),
            ("D", "South"),
        ),
        **sales(
            "store_id line_total order_date",
            *[(*row, "2024-05-01") for row in revenues],
            ("A", 99, "2023-12-31"),
        ),
    )
    assert_same_rows(
        result_df,
        [
            ("A", "West", 30, 0.3, 1, 40, 0.4, 1),
            ("B", "West", 10, 0.1, 4, 40, 0.4, 1),
            ("C", "South", 30, 0.3, 1, 40, 0.4, 1),
            ("D", "South", 10, 0.1, 4, 40, 0.4, 1),
            ("unknown", None, 15, 0.15, 3, 20, 0.2, 3),
            (None, None, 5, 0.05, 6, 20, 0.2, 3),
        ],
    )


def test_revenue_trend_fills_twelve_months_with_null_change_in_first_month(run):
    sales_tables = sales(
        "order_date line_total",
        ("2023-12-31", 7),
        ("2024-01-01", 10),
        ("2024-03-31", 4),
    )
    months = [
        (1, 10, None),
        (2, 0, -10),
        (3, 4, 4),
        (4, 0, -4),
        *[(month, 0, 0) for month in range(5, 13)],
    ]
    assert_same_rows(
        run("category_revenue_trend", **sales_tables),
        [(2024, month, "Winter", *rest) for month, *rest in months],
    )


def test_claim_factors_are_ranked_by_absolute_correlation(run):
    result_df = run(
        "claim_factor_correlation",
        tire_telemetry=readings(
            "customer_id tire_pressure_psi miles avg_speed_mph road_condition",
            ("A", 28, 2, 50, "Ice"),
            ("B", 32, 3, 50, None),
            ("C", 36, 1, 50, None),
        ),
        warranty_claims=records(
            "claim_id customer_id product_id",
            (1, "A", "P"),
            (2, "A", "P"),
            (3, "B", "P"),
        ),
    )
    non_null_correlations = [
        ("tire_pressure_psi", 3, -1.0, 1),
        ("road_ice", 3, math.sqrt(3) / 2, 2),
        ("miles", 3, 0.5, 3),
    ]
    null_correlations = [("ambient_temp_f", 0, None, 4), ("avg_speed_mph", 3, None, 5)]
    assert_same_rows(
        result_df.where("position <= 5"), [*non_null_correlations, *null_correlations]
    )


def test_rolling_window_includes_sale_after_27_days_but_not_28(run):
    sales_tables = sales(
        "order_date customer_id line_total",
        ("2024-05-01", "C", 10),
        ("2024-05-02", "C", 5),
    )
    metrics_by_date = {
        row.date_key: row[2:]
        for row in run("rolling_region_metrics", **sales_tables).collect()
    }
    actual = [
        metrics_by_date[date(2024, 5, 1) + timedelta(day_offset)]
        for day_offset in (-1, 0, 27, 28, 29)
    ]
    assert actual == [(0, 0, 0), (10, 1, 1), (15, 2, 1), (5, 1, 1), (0, 0, 0)]


def test_claim_lookback_covers_previous_90_days_and_excludes_claim_date(run):
    rows = readings(
        "reading_ts tire_pressure_psi tread_depth_32nds",
        ("2024-03-31 23:59:59", 1, 1),
        ("2024-04-01 00:00:00", 27, 9),
        ("2024-06-29 23:59:59", 28, None),
        ("2024-06-30 00:00:00", 2, 2),
    )
    claims = records(
        "claim_id customer_id product_id claim_date",
        ("K", "C", "P", "2024-06-30"),
        ("L", "C", "P", None),
    )
    result_df = run(
        "readings_before_claim", tire_telemetry=rows * 2, warranty_claims=claims
    )
    assert_same_rows(result_df, [("K", 2, 1, 27.5, 9), ("L", 0, 0, None, None)])


def test_survival_censors_recent_purchase_at_end_of_observation(run):
    purchases = [
        ("A", "2024-01-01"),
        ("B", "2024-01-01"),
        ("C", "2024-01-01"),
        ("D", "2024-12-16"),
    ]
    claim_rows = [
        ("A", "2024-01-11"),
        ("A", "2024-02-01"),
        ("B", "2024-01-21"),
        ("C", "2023-12-31"),
    ]
    claims = records(
        "claim_id product_id customer_id claim_date",
        *[(n, "P", *row) for n, row in enumerate(claim_rows)],
    )
    result_df = run(
        "claim_free_survival",
        warranty_claims=claims,
        **sales("customer_id order_date", *purchases),
    )
    assert_same_rows(
        result_df, [("Winter", 10, 4, 1, 0.75), ("Winter", 20, 2, 1, 0.375)]
    )


def test_reading_with_multiple_faults_is_counted_once(run):
    rows = readings(
        "location reading_ts miles tread_depth_32nds tire_pressure_psi",
        ("bad", "2000-01-01", -1, 0, 87.5),
        ("bad", "2024-01-01", 0, 25.5, None),
        ("bad", None, None, 20, 80),
        ("sound", "2024-01-01", 5, 8, 32),
    )
    assert_same_rows(
        run("faulty_sensors", tire_telemetry=rows),
        [("C", "P", "bad", 3, 2, 1, 1, 2, 1)],
    )


def test_price_volume_mix_and_range_effects_sum_to_revenue_change(run):
    sales_tables = sales(
        "product_id order_date quantity line_total",
        ("P", "2023-01-01", 10, 100),
        ("P", "2024-12-31", 10, 120),
        ("Q", "2023-12-31", 10, 300),
        ("Q", "2024-01-01", 20, 600),
        ("new", "2024-06-01", 1, 50),
    )
    products = [*PRODUCTS, {"product_id": "new", "category": "Winter"}]
    result_df = run("revenue_change_drivers", products=products, **sales_tables)
    assert_same_rows(result_df, [("Winter", 400, 770, 20.0, 200.0, 100.0, 50)])


def test_tread_depth_is_interpolated_except_across_tire_replacement(run):
    rows = readings(
        "reading_ts tread_depth_32nds",
        ("2024-01-22", 10),
        ("2024-03-12", 1),
        ("2024-03-12", 5),
        ("2024-04-20", 0),
        ("2024-05-01", 12),
    )
    result_df = run("wheel_monthly_snapshot", tire_telemetry=rows).selectExpr(
        "month(month)", "day(before_ts)", "day(after_ts)", "tread_depth_32nds"
    )
    assert_same_rows(
        result_df,
        [(2, 22, 12, 9.0), (3, 22, 12, 6.1), (4, 12, 1, 5.0), (5, 1, 1, 12.0)],
    )


def test_sale_is_attributed_to_customer_version_effective_at_start_of_day(run):
    def make_payload(tier: str) -> str:
        return json.dumps({"customer_id": "C", "loyalty_tier": tier})

    feed = records(
        "feed_id changed_ts payload",
        (1, "2024-03-01 00:00:00", make_payload("Gold")),
        (2, "2024-02-01 12:00:00", make_payload("Lost")),
        (3, "2024-02-01 12:00:00", make_payload("Silver")),
        (4, "2024-02-10 00:00:00", make_payload("Silver")),
        (5, "2024-03-01 00:00:00", make_payload("Cut off")[:-1]),
    )
    orders = [
        ("C", "2024-02-01", 1),
        ("C", "2024-02-02", 10),
        ("C", "2024-03-01", 100),
        ("C", None, 1000),
    ]
    result_df = run(
        "customer_history",
        customers=records("customer_id loyalty_tier", ("C", "Bronze")),
        customer_feed=feed,
        **sales("customer_id order_date line_total", *orders),
    )
    silver_from = datetime(2024, 2, 1, 12)
    gold_from = datetime(2024, 3, 1)
    assert_same_rows(
        result_df.drop("customer_id", "segment", "home_state"),
        [
            (1, "Bronze", None, silver_from, 1),
            (2, "Silver", silver_from, gold_from, 10),
            (3, "Gold", gold_from, None, 100),
        ],
    )
