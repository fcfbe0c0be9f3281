"""Product claim rates adjusted for each customer's propensity to claim.

A tire set's claim count is modeled as Poisson with mean orders x overall rate x product factor x customer factor.
Each factor is (1 + claims) / (1 + expected claims given the other set of factors), which shrinks factors with
little history toward 1. The two sets of factors depend on each other and are solved by fixed-point iteration.

Every iteration scans all tire sets, so the solver uses Anderson acceleration: the next estimate is the combination of
recent results that minimizes the combined residual. Factors, results and residuals stay in a table with one row per
product; only the residuals' inner products are collected to the driver.
"""

from __future__ import annotations

import json
from contextlib import ExitStack

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    col,
    count,
    count_distinct,
    exp,
    from_json,
    get,
    greatest,
    least,
    lit,
    log1p,
    zeroifnull,
    zip_with,
)

from treadline.operators.keyed import filter_not_null
from treadline.session import estimate_num_partitions
from treadline.sources.schemas import TIRE_SET_KEY
from treadline.sources.scratch import cached, materialize, staged

_TOLERANCE = 1e-10
_MAX_ITERATIONS = 2000
_HISTORY_SIZE = 8


def adjust_claim_rates(sales: DataFrame, claims: DataFrame) -> DataFrame:
    """Return ``orders``, ``claim_count``, ``product_factor`` and ``adjusted_rate_pct`` for each product sold."""
    order_counts = (
        filter_not_null(sales, *TIRE_SET_KEY)
        .groupBy(TIRE_SET_KEY)
        .agg(count_distinct("order_id").alias("orders"))
    )
    claim_counts = claims.groupBy(TIRE_SET_KEY).agg(count("*").alias("claim_count"))
    tire_sets = materialize(
        order_counts.join(claim_counts, TIRE_SET_KEY, "left").fillna({"claim_count": 0})
    )
    products = tire_sets.groupBy("product_id").agg(
        F.sum("orders").alias("orders"), F.sum("claim_count").alias("claim_count")
    )
    row_count, base_rate = tire_sets.agg(
        count("*"), zeroifnull(F.sum("claim_count") / F.sum("orders"))
    ).first()

    # Repartition once for all iterations. Skew is bounded: a customer has at most one tire set per product.
    by_customer = tire_sets.repartition(
        estimate_num_partitions(sales.sparkSession, row_count), "customer_id"
    )
    with cached(
        by_customer.withColumn("expected", base_rate * col("orders"))
    ) as by_customer:
        factors = _solve_product_factors(
            by_customer, products.select("product_id", "claim_count")
        )
    return products.join(factors, "product_id").withColumn(
        "adjusted_rate_pct", 100 * base_rate * col("product_factor")
    )


def _solve_product_factors(tire_sets: DataFrame, products: DataFrame) -> DataFrame:
    """Solve for each ``product_factor``. Estimates and results are in log space, and history is newest first."""
    empty_array = array().cast("array<double>")
    state = products.withColumns(
        {"guess": lit(0.0), "results": empty_array, "residuals": empty_array}
    )
    gram_matrix, last_error = np.zeros((0, 0)), np.inf
    with ExitStack() as stack:
        for _ in range(_MAX_ITERATIONS):
            history_size = min(len(gram_matrix) + 1, _HISTORY_SIZE)
            # Delete the previous iteration's staged table once the new one is written.
            with stack.pop_all():
                state = stack.enter_context(
                    staged(
                        _update_factors(tire_sets, state, history_size),
                        tire_sets.sparkSession,
                    )
                )
            latest_residual = col("residuals")[0]
            inner_product_exprs = [
                F.sum(latest_residual * get("residuals", i))
                for i in range(_HISTORY_SIZE)
            ]
            error, *inner_products = state.agg(
                zeroifnull(F.max(F.abs(latest_residual))), *inner_product_exprs
            ).first()
            if error <= _TOLERANCE:
                return materialize(
                    state.select(
                        "product_id", exp(col("results")[0]).alias("product_factor")
                    )
                )
            if len(gram_matrix) > 1 and not error < 2 * last_error:
                # The accelerated step diverged, so restart from the previous unaccelerated result.
                state, gram_matrix = state.withColumn(
                    "guess", col("results")[1]
                ), np.zeros((0, 0))
                continue
            gram_matrix, last_error = (
                np.pad(gram_matrix, (1, 0))[:history_size, :history_size],
                error,
            )
            gram_matrix[0] = gram_matrix[:, 0] = inner_products[:history_size]
            state = state.withColumn("guess", _anderson_mix(gram_matrix))
    raise RuntimeError(f"the factors did not settle in {_MAX_ITERATIONS} passes")


def _update_factors(
    tire_sets: DataFrame, state: DataFrame, history_size: int
) -> DataFrame:
    """Run one iteration: compute customer factors from the current estimate, then product factors from those."""
    with_factors = tire_sets.join(
        state.select("product_id", exp("guess").alias("factor")), "product_id"
    )
    weighted_sum = F.sum(col("expected") * col("factor"))
    customer_factors = with_factors.groupBy("customer_id").agg(
        ((1 + F.sum("claim_count")) / (1 + weighted_sum)).alias("factor")
    )
    expected_claims = (
        tire_sets.join(customer_factors.hint("shuffle_hash"), "customer_id")
        .groupBy("product_id")
        .agg(weighted_sum.alias("due"))
    )
    log_factor = log1p("claim_count") - log1p("due")
    latest = {"results": log_factor, "residuals": log_factor - col("guess")}
    history_columns = [
        F.slice(array_prepend(name, value), 1, history_size).alias(name)
        for name, value in latest.items()
    ]
    return state.join(expected_claims, "product_id").select(
        "product_id", "claim_count", *history_columns
    )


def _anderson_mix(gram_matrix: np.ndarray) -> Column:
    """Combine recent results using weights that sum to 1 and minimize the norm of the combined residual."""
    scale = 1 / np.sqrt(gram_matrix.diagonal())
    weights = scale * np.linalg.solve(
        gram_matrix * np.outer(scale, scale) + 1e-12 * np.eye(len(gram_matrix)), scale
    )
    normalized_weights = from_json(
        lit(json.dumps((weights / weights.sum()).tolist())), "array<double>"
    )
    weighted_sum = aggregate(
        zip_with("results", normalized_weights, lambda x, w: x * w),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    latest_result = col("results")[0]
    return greatest(latest_result - 1, least(weighted_sum, latest_result + 1))
