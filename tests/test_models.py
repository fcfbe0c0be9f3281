"""Tests for fitted models and sketches against local brute-force results or holdout data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_dataframe,
    records,
    make_star,
    collect_tuples,
)
from treadline.customers.queries import product_recommendations
from treadline.customers.recommendations import recommend_products
from treadline.operators.kmeans import cluster_rows
from treadline.plans.star import Star
from treadline.sales import sketches
from treadline.sales.forecast import forecast_demand
from treadline.sales.queries import (
    approx_model_buyer_overlap,
    approx_orders_and_buyers,
    product_demand_forecast,
)
from treadline.sources.scratch import materialize
from treadline.telemetry.queries import driving_profile_clusters, wear_factor_regression
from treadline.telemetry.wear import fit_wear_factors
from treadline.warranty.adjusted_rates import adjust_claim_rates
from treadline.warranty.lifetimes import fit_weibull
from treadline.warranty.queries import (
    adjusted_claim_rates,
    claim_age_weibull_fit,
    claim_risk_model,
    warranty_reserve,
)
from treadline.warranty.risk import score_claim_risk

SALES = "sales_order_items JOIN sales_orders USING (order_id)"
CUTOFF = date(2024, 7, 1)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def select(data_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def filter_before_cutoff(star: Star) -> Star:
    return star.over(
        sales_orders=star["sales_orders"].where(col("order_date") < CUTOFF)
    )


def test_wear_factors_match_least_squares_over_all_intervals(spark, data_dir):
    intervals = select(
        data_dir,
        """SELECT lag(tread_depth_32nds) OVER wheel - tread_depth_32nds AS loss, miles, 1,
                  tire_pressure_psi, avg_speed_mph, ambient_temp_f, road_condition IS NOT DISTINCT FROM 'Off-road'
           FROM (SELECT DISTINCT * FROM tire_telemetry)
           WHERE COLUMNS(['customer_id', 'product_id', 'location', 'reading_ts', 'tread_depth_32nds']) IS NOT NULL
           WINDOW wheel AS (PARTITION BY customer_id, product_id, location ORDER BY reading_ts, telemetry_id)
           QUALIFY abs(loss) <= 2 AND miles > 0""",
    )
    intervals = np.array(
        [interval for interval in intervals if None not in interval], dtype=float
    )
    coefficients = np.linalg.lstsq(
        intervals[:, 2:] * intervals[:, [1]] / 1000, intervals[:, 0], rcond=None
    )[0].tolist()
    terms = ["base", "pressure", "speed", "temperature", "off_road"]
    assert_same_rows(
        wear_factor_regression(spark, data_dir),
        [(*fit, len(intervals)) for fit in zip(terms, coefficients)],
    )


def test_wear_factors_are_null_when_a_feature_is_constant(spark):
    columns = "telemetry_id reading_ts miles avg_speed_mph ambient_temp_f road_condition tread_depth_32nds"
    rows = [
        (
            n,
            f"2024-01-{n:02d}",
            90 * n,
            n * n % 17,
            n % 5,
            ["Dry", "Off-road"][n % 2],
            9,
        )
        for n in range(1, 21)
    ]
    wheel = {
        "customer_id": "C",
        "product_id": "P",
        "location": "front_left",
        "tire_pressure_psi": "32.10",
    }
    readings = make_dataframe(
        spark, "tire_telemetry", [{**wheel, **row} for row in records(columns, *rows)]
    )
    assert {fit[1:] for fit in collect_tuples(fit_wear_factors(readings))} == {
        (None, 19)
    }


def survival_times_by_category(
    data_dir: str,
) -> dict[str | None, list[tuple[int, bool]]]:
    """Return (days observed, ended in a claim) for each tire set, grouped by category."""
    survival_times = defaultdict(list)
    for category, days, failed in select(
        data_dir,
        f"""WITH subjects AS (
                SELECT customer_id, product_id, category, min(order_date) AS start
                FROM {SALES} JOIN products USING (product_id)
                WHERE customer_id IS NOT NULL AND order_date <= '2024-12-31' GROUP BY ALL
            ), ends AS (
                SELECT subjects.*, min(claim_date) FILTER (claim_date BETWEEN start AND '2024-12-31') AS failed
                FROM subjects LEFT JOIN warranty_claims USING (customer_id, product_id) GROUP BY ALL
            )
            SELECT category, coalesce(failed, DATE '2024-12-31') - start + 1, failed IS NOT NULL FROM ends""",
    ):
        survival_times[category].append((days, failed))
    return survival_times


def test_weibull_fits_maximize_likelihood(spark, data_dir):
    survival_times = survival_times_by_category(data_dir)
    fits = collect_tuples(claim_age_weibull_fit(spark, data_dir))
    assert Counter(fit[0] for fit in fits) == Counter(list(survival_times))
    for category, subjects, failures, shape, scale, first_year_share in fits:
        days, failed = map(np.array, zip(*survival_times[category]))
        assert (subjects, failures, shape is None) == (
            len(days),
            failed.sum(),
            len(set(days[failed])) < 2,
        )
        if shape is not None:
            hazards = (days / scale) ** shape
            log_ratios = np.log(days / scale)
            assert hazards.sum() == pytest.approx(failures, rel=1e-9)
            assert failures / shape + log_ratios[failed].sum() == pytest.approx(
                hazards @ log_ratios, rel=1e-9
            )
            assert first_year_share == pytest.approx(
                1 - np.exp(-((365 / scale) ** shape))
            )


def test_weibull_fit_with_large_shape_does_not_overflow(spark):
    lifetimes = spark.sql("VALUES ('a', 999, 5, 5), ('a', 1000, 5, 5), ('b', 3, 9, 9)")
    fits = (
        fit_weibull(lifetimes.toDF("category", "age_days", "ended", "failures"))
        .orderBy("category")
        .collect()
    )
    assert fits[0].shape > 1000 and 1000 < fits[0].scale_days < 1001
    assert fits[1][3:] == (None, None, None)


def test_warranty_reserve_sums_claim_probabilities_of_claim_free_tire_sets(
    spark, awkward_dir
):
    survival_times = survival_times_by_category(awkward_dir)
    avg_payouts = dict(
        select(
            awkward_dir,
            """SELECT category, avg(coalesce(reimbursed_amount, 0)) FROM warranty_claims NATURAL JOIN products
               WHERE claim_date <= '2024-12-31' GROUP BY ALL""",
        )
    )
    expected = []
    for category, _, _, shape, scale, _ in collect_tuples(
        claim_age_weibull_fit(spark, awkward_dir)
    ):
        ages, claims, cost = (
            np.array([days for days, failed in survival_times[category] if not failed]),
            None,
            None,
        )
        if shape:
            survival_now, survival_at_horizon = (
                np.exp(-((days / scale) ** shape)) for days in (ages, ages + 100)
            )
            claims = float((1 - survival_at_horizon / survival_now).sum())
            cost = claims * avg_payouts[category]
        expected.append((category, len(ages), claims, avg_payouts.get(category), cost))
    assert_same_rows(warranty_reserve(spark, awkward_dir, days=100), expected)


def test_adjusted_rates_satisfy_fixed_point_equations(spark, data_dir):
    counts = select(
        data_dir,
        f"""SELECT customer_id, product_id, n, coalesce(k, 0)
            FROM (SELECT customer_id, product_id, count(DISTINCT order_id) AS n FROM {SALES} GROUP BY ALL)
            LEFT JOIN (SELECT customer_id, product_id, count(*) AS k FROM warranty_claims GROUP BY ALL)
                USING (customer_id, product_id)
            WHERE customer_id IS NOT NULL AND product_id IS NOT NULL""",
    )
    pairs = pd.DataFrame(counts, columns=["customer_id", "product_id", "n", "k"])
    base_rate = pairs.k.sum() / pairs.n.sum()
    actual = (
        adjusted_claim_rates(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("product_id")
        .sort_index()
    )

    def compute_factors(group_key: str, other_factors: pd.Series) -> pd.Series:
        sums = (
            pairs.assign(weighted=pairs.n * other_factors)
            .groupby(group_key)[["k", "weighted"]]
            .sum()
        )
        return (1 + sums.k) / (1 + base_rate * sums.weighted)

    customer_factors = compute_factors(
        "customer_id", pairs.product_id.map(actual.product_factor)
    )
    np.testing.assert_allclose(
        actual.product_factor,
        compute_factors("product_id", pairs.customer_id.map(customer_factors)),
        1e-9,
    )
    np.testing.assert_allclose(
        actual.adjusted_rate_pct, 100 * base_rate * actual.product_factor
    )
    np.testing.assert_array_equal(
        actual[["orders", "claim_count"]], pairs.groupby("product_id")[["n", "k"]].sum()
    )


def test_adjusted_rates_match_closed_form_and_handle_no_claims(spark):
    sales = spark.sql("VALUES (1, 'c', 'p'), (2, 'd', 'q')").toDF(
        "order_id", "customer_id", "product_id"
    )
    # With a base rate of 1/2, the factors solve x * (1 + x / 2) = 1 + claims.
    rates = adjust_claim_rates(sales, sales.where("order_id = 1"))
    assert_same_rows(
        rates.select("product_id", "product_factor"),
        [("p", 5**0.5 - 1), ("q", 3**0.5 - 1)],
    )
    assert_same_rows(
        adjust_claim_rates(sales, sales.limit(0)),
        [("p", 1, 0, 1.0, 0.0), ("q", 1, 0, 1.0, 0.0)],
    )


def test_claim_risk_meets_auc_threshold_on_holdout(spark, large_dir):
    scored = claim_risk_model(spark, large_dir).toArrow().to_pandas()
    num_positives = scored.claimed.sum()
    num_negatives = (~scored.claimed).sum()
    auc = (
        scored.risk.rank()[scored.claimed].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert min(num_positives, num_negatives) >= 200 and auc >= 0.65


def test_claim_risk_has_no_label_leakage(spark, awkward_dir):
    star = Star.at(spark, awkward_dir)
    cutoff = date(2024, 1, 1)
    scored = score_claim_risk(star, cutoff)
    holdout = select(
        awkward_dir,
        """SELECT customer_id, product_id, count(claim_id) > 0
           FROM (SELECT customer_id, product_id FROM tire_telemetry GROUP BY ALL HAVING min(reading_ts) >= '2024-01-01')
           LEFT JOIN warranty_claims USING (customer_id, product_id)
           WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL""",
    )
    assert_same_rows(scored.drop("risk"), holdout)
    assert all(0 <= row[-1] <= 1 for row in collect_tuples(scored))
    training_claims = star["warranty_claims"].join(
        scored, ["customer_id", "product_id"], "left_anti"
    )
    scored_without_holdout_claims = score_claim_risk(
        star.over(warranty_claims=training_claims), cutoff
    )
    assert_same_rows(
        scored_without_holdout_claims.drop("claimed"), scored.drop("claimed")
    )


def test_forecast_outperforms_prior_year_monthly_mean(spark, large_dir):
    baseline = dict(
        select(
            large_dir,
            f"""SELECT product_id, coalesce(sum(quantity), 0) / 12 FROM {SALES}
                WHERE order_date BETWEEN '2023-07-01' AND '2024-06-30' GROUP BY ALL""",
        )
    )
    rows = collect_tuples(product_demand_forecast(spark, large_dir))
    error = sum(abs(forecast - actual) for _, _, actual, forecast in rows)
    assert error <= 0.9 * sum(
        abs(baseline.get(product, 0) - actual) for product, _, actual, _ in rows
    )


def test_forecast_covers_every_product_without_data_leakage(spark, awkward_dir):
    star = Star.at(spark, awkward_dir)
    forecast = forecast_demand(star, CUTOFF)
    units_sold = select(
        awkward_dir,
        f"""SELECT grid.product_id, month_start, coalesce(sum(quantity), 0)
            FROM (SELECT product_id, make_date(2024, unnest(range(7, 13)), 1) AS month_start FROM products) AS grid
            LEFT JOIN (FROM {SALES}) AS sales
                ON sales.product_id = grid.product_id AND date_trunc('month', order_date) = month_start
            GROUP BY ALL""",
    )
    assert_same_rows(forecast.drop("forecast_units"), units_sold)
    assert all(row[-1] >= 0 for row in collect_tuples(forecast))
    history_only_forecast = forecast_demand(filter_before_cutoff(star), CUTOFF)
    assert_same_rows(
        history_only_forecast.drop("actual_units"), forecast.drop("actual_units")
    )


def forecast_from(spark, units: dict[str, int]) -> list[float]:
    """Return six monthly forecasts for a single product, given its units sold by order date."""
    star = make_star(
        spark,
        products=[{"product_id": "P"}],
        sales_orders=[{"order_id": day, "order_date": day} for day in units],
        sales_order_items=[
            {"order_id": day, "product_id": "P", "quantity": qty}
            for day, qty in units.items()
        ],
    )
    return [row[-1] for row in sorted(collect_tuples(forecast_demand(star, CUTOFF)))]


def test_forecast_is_robust_to_short_history_and_outliers(spark):
    units = {
        "2024-02-15": 10,
        "2024-03-15": 10,
        "2024-04-15": 5000,
        "2024-05-15": 10,
        "2024-06-15": 10,
    }
    assert forecast_from(spark, units) == pytest.approx([10.0] * 6, rel=1e-9)


def test_forecast_captures_seasonality_and_uses_oldest_months(spark):
    years = (2021, 2022, 2023, 2024)
    units = {
        f"{year}-{month:02d}-15": 25_000 if month >= 10 else 5000
        for year in years
        for month in range(1, 13)
    }
    assert forecast_from(spark, units) == pytest.approx([5000] * 3 + [25_000] * 3)
    july, august, *_ = forecast_from(
        spark, units | {"2021-07-15": 6000, "2023-08-15": 500_000}
    )
    assert 5050 < july < 5500 and august == pytest.approx(5000, rel=0.01)


def test_forecast_extrapolates_exponential_growth(spark):
    units = {
        f"{2021 + n // 12}-{n % 12 + 1:02d}-15": round(10_000 * 2 ** (n / 12))
        for n in range(48)
    }
    assert forecast_from(spark, units) == pytest.approx(
        list(units.values())[-6:], rel=0.12
    )


def first_purchases(data_dir: str) -> tuple[dict[str, set], dict[str, set]]:
    """Return each customer's products, split by first purchase date: before the cutoff, and on or after it."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, first_order_date in select(
        data_dir,
        f"""SELECT customer_id, product_id, min(order_date) FROM {SALES} JOIN products USING (product_id)
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""",
    ):
        (history if first_order_date < CUTOFF else holdout)[customer].add(product)
    return history, holdout


def test_recommends_up_to_five_unpurchased_products_per_buyer(
    spark, awkward_dir, awkward_rows
):
    history, _ = first_purchases(awkward_dir)
    recommendations = defaultdict(list)
    for customer, rank, product in collect_tuples(
        product_recommendations(spark, awkward_dir)
    ):
        recommendations[customer].append((rank, product))
    assert recommendations.keys() == history.keys()
    for customer, purchased in history.items():
        candidates = {
            product["product_id"] for product in awkward_rows["products"]
        } - purchased
        ranks, products = zip(*sorted(recommendations[customer]))
        assert ranks == (1, 2, 3, 4, 5)[: len(candidates)]
        assert len(candidates.intersection(products)) == len(ranks)


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    history, holdout = first_purchases(large_dir)
    recommendations = defaultdict(set)
    for customer, _, product in collect_tuples(
        product_recommendations(spark, large_dir)
    ):
        recommendations[customer].add(product)
    assert recommendations.keys() == history.keys()
    assert all(
        len(recommendations[customer] - purchased) == 5
        for customer, purchased in history.items()
    )

    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    returning = history.keys() & holdout.keys()
    baseline = {
        customer: [p for p in best_sellers if p not in history[customer]][:5]
        for customer in returning
    }
    hits, baseline_hits = (
        sum(not holdout[c].isdisjoint(recs[c]) for c in returning)
        for recs in (recommendations, baseline)
    )
    assert len(returning) >= 200 and hits >= 1.5 * baseline_hits


def test_recommendations_have_no_data_leakage(spark, awkward_dir):
    star = Star.at(spark, awkward_dir)
    assert_same_rows(
        recommend_products(filter_before_cutoff(star), CUTOFF),
        recommend_products(star, CUTOFF),
    )


def test_recommendations_prefer_matching_size_and_handle_too_few_candidates(spark):
    sizes = {
        "owned": "225/50R17",
        "fits": "225/50 R17",
        "popular": "195/55R15",
        "sizeless": None,
    }
    purchases = [
        ("one", "owned"),
        ("other", "popular"),
        ("other", "retired"),
        *[("all", product) for product in sizes],
    ]
    star = make_star(
        spark,
        products=records("product_id size", *sizes.items()),
        sales_orders=records(
            "order_id customer_id order_date",
            *[(c, c, "2024-01-01") for c in dict(purchases)],
        ),
        sales_order_items=records("order_id product_id", *purchases),
    )
    recommendations = recommend_products(star, CUTOFF).where("customer_id != 'other'")
    assert_same_rows(
        recommendations,
        [("one", 1, "fits"), ("one", 2, "popular"), ("one", 3, "sizeless")],
    )


def test_driving_profile_clusters_match_reference_kmeans_inertia(spark, data_dir):
    actual = driving_profile_clusters(spark, data_dir)
    features = select(
        data_dir,
        """SELECT customer_id, avg(avg_speed_mph), avg(miles), avg(tire_pressure_psi),
                  avg((road_condition IS NOT DISTINCT FROM 'Off-road')::INT)
           FROM tire_telemetry GROUP BY ALL""",
    )
    assert_same_rows(
        actual.drop("cluster"), [row for row in features if None not in row]
    )
    assert_tight_clusters(np.array(collect_tuples(actual.drop("customer_id"))))


def test_clustering_handles_heavy_tailed_data_and_raises_if_not_converged(spark):
    rng = np.random.default_rng(0)
    samples = (
        rng.standard_t(3, (20_000, 4)) + 4 * np.eye(4)[rng.integers(4, size=20_000)]
    )
    standardized = (samples - samples.mean(axis=0)) / samples.std(axis=0)
    assert len(np.unique(np.floor(3 * np.arcsinh(standardized)), axis=0)) > 2048
    points = materialize(spark.createDataFrame(pa.table(dict(zip("abcd", samples.T)))))
    assert_tight_clusters(np.array(collect_tuples(cluster_rows(points, "abcd", 4))))
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_rows(points, "abcd", 4, max_passes=1)


def assert_tight_clusters(rows: np.ndarray) -> None:
    """Assert inertia is at most 5% above the best of ten k-means runs. Rows hold four features and a cluster label."""
    points = (rows[:, :4] - rows[:, :4].mean(axis=0)) / rows[:, :4].std(axis=0)
    clusters = rows[:, 4].astype(int)

    def squared_distances(centroids) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    def squared_distances_to_centroids(labels: np.ndarray) -> np.ndarray:
        return squared_distances(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_reference_inertia(seed: int) -> float:
        distances = squared_distances(
            np.random.default_rng(seed).choice(points, 4, replace=False)
        )
        for _ in range(100):
            distances = squared_distances_to_centroids(distances.argmin(axis=1))
        return distances.min(axis=1).sum()

    distances = squared_distances_to_centroids(clusters)
    assert set(clusters) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert distances[np.arange(len(points)), clusters].sum() <= 1.05 * min(
        map(compute_reference_inertia, range(10))
    )


def test_stored_sketches_estimate_distinct_counts_for_every_period(spark, data_dir):
    exact = select(
        data_dir,
        f"""SELECT category, ['month', 'year', NULL, 'all'][grouping(year, month) + 1], year, month,
                   count(DISTINCT order_id), count(DISTINCT customer_id)
            FROM {SALES} JOIN products USING (product_id) JOIN calendar ON date_key = order_date
            GROUP BY category, ROLLUP (year, month)""",
    )
    estimates = {
        row[:4]: row[4:]
        for row in collect_tuples(approx_orders_and_buyers(spark, data_dir))
    }
    assert estimates == {
        row[:4]: pytest.approx(row[4:], rel=0.05, abs=2) for row in exact
    }


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    sales = spark.range(600_000).selectExpr(
        "'Winter' AS category",
        "2024 AS year",
        "id % 3 + 1 AS month",
        "id AS order_id",
        "id % 100001 AS customer_id",
    )
    monthly_sketches = sketches.build_monthly_sketches(
        Star({"categorized_sales": sales})
    )
    assert monthly_sketches.agg(F.max(length("orders"))).first()[0] < 17_000
    overall = sketches.estimate_periods(monthly_sketches).where("grain = 'all'").first()
    assert overall[4:] == pytest.approx((600_000, 100_001), rel=0.03)


def test_buyer_overlap_is_estimated_for_every_model_pair(spark, data_dir):
    buyers = defaultdict(set)
    for model, customer in select(
        data_dir, f"SELECT model_name, customer_id FROM {SALES} NATURAL JOIN products"
    ):
        if None not in (model, customer):
            buyers[model].add(customer)
    estimates = sorted(collect_tuples(approx_model_buyer_overlap(spark, data_dir)))
    assert [row[:2] for row in estimates] == list(combinations(sorted(buyers), 2))
    for a, b, union, intersection in estimates:
        exact = len(buyers[a] | buyers[b]), len(buyers[a] & buyers[b])
        assert (union, intersection) == pytest.approx(
            exact, abs=max(0.05 * exact[0], 2)
        ) and 0 <= intersection <= union


def test_buyer_overlap_stays_accurate_beyond_sketch_capacity(spark):
    def make_sales(product: str, first_buyer: int, last_buyer: int):
        return spark.range(first_buyer, last_buyer + 1).selectExpr(
            f"'{product}' AS product_id", "id AS customer_id"
        )

    star = make_star(
        spark,
        products=records("product_id model_name", ("P1", "Frost"), ("P2", "Trail")),
    )
    star = star.over(
        fact_sales=make_sales("P1", 1, 300_000).union(
            make_sales("P2", 200_001, 400_000)
        )
    )
    [(*_, union, intersection)] = collect_tuples(sketches.estimate_buyer_overlap(star))
    assert (union, intersection) == pytest.approx((400_000, 100_000), abs=8_000)
