"""Monthly product demand forecast: company demand times category seasonal index times product share.

Most products have too little volume to separate their seasonality from noise. Growth and overall seasonality are
therefore estimated from the monthly totals, with a seasonal adjustment per category. All historical months are used,
down-weighted by age and by their deviation from the same month in other years. Sales are scanned once; the model is
fitted on product-month aggregates.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    datediff,
    dayofmonth,
    explode,
    greatest,
    last_day,
    least,
    lit,
    median,
    when,
    zeroifnull,
)

from treadline.functions.dates import month_index
from treadline.functions.stats import safe_divide
from treadline.functions.text import normalize_text
from treadline.plans.star import Star
from treadline.sources.scratch import materialize

_HALF_LIFE_MONTHS = 18
# A month that deviates by this factor, for example because of a one-off deal, gets half the weight.
_OUTLIER_FACTOR = 1.5
# Additive smoothing: shrink seasonal and growth factors toward 1 with a pseudo-count of this many units.
_SMOOTHING_UNITS = 100
# Also shrink the growth factor toward 1 with a prior of this many zero-growth months.
_SMOOTHING_MONTHS = 3


def forecast_demand(star: Star, first_month: date, months: int = 6) -> DataFrame:
    """Return each product's ``forecast_units`` and ``actual_units`` for ``months`` months from ``first_month``.

    The model is fitted on all sales before ``first_month``, and no later ones. The forecast is zero before a
    product's launch, and products not yet launched use the median share in their category.
    """
    origin = lit(first_month.replace(day=1))
    offset = col("offset")
    monthly_sales = materialize(
        star["fact_sales"]
        .where(col("order_date") < add_months(origin, months))
        .groupBy(
            "product_id",
            (month_index("order_date") - month_index(origin)).alias("offset"),
        )
        .agg(zeroifnull(F.sum("quantity")).alias("units"))
        .join(star["products"], "product_id", "left_semi")
    )
    monthly_totals = dict(
        monthly_sales.where(offset < 0).groupBy("offset").agg(F.sum("units")).collect()
    )
    product_months = (
        star["products"]
        .withColumn("offset", explode(lit([*monthly_totals, *range(months)])))
        .join(
            monthly_sales.sparkSession.createDataFrame(
                forecast_company_demand(monthly_totals, months)
            ),
            "offset",
        )
        .join(monthly_sales, ["product_id", "offset"], "left")
        .withColumns(
            {
                "family": normalize_text("category"),
                "month_start": add_months(origin, offset),
                "units": zeroifnull("units"),
            }
        )
    )

    # All window partitions here are bounded by the catalog size times the number of sales and forecast months.
    product_window = Window.partitionBy("family", "product_id")
    family_window = Window.partitionBy("family")
    forecast = coalesce("share", median("share").over(family_window)) * col("exposure")
    return (
        product_months.withColumn(
            "exposure", col("demand") * _seasonal_index() * _month_fraction_available()
        )
        .withColumn(
            "share",
            safe_divide(
                _weighted_sum("units", product_window),
                _weighted_sum("exposure", product_window),
            ),
        )
        .where(offset >= 0)
        .select(
            "product_id",
            "month_start",
            col("units").alias("actual_units"),
            greatest(forecast, lit(0.0)).alias("forecast_units"),
        )
    )


def forecast_company_demand(monthly_totals: dict[int, int], months: int) -> pa.Table:
    """Return actual or forecast total ``demand`` per month ``offset``, with each historical month's ``weight``."""
    past_offsets = np.arange(min(monthly_totals, default=-1), 0)
    future_offsets = np.arange(months)
    units = np.array(
        [max(monthly_totals.get(offset, 0), 0) for offset in past_offsets], float
    )
    recency = 0.5 ** (-past_offsets / _HALF_LIFE_MONTHS)
    growth = _yearly_growth(units, recency)
    # Remove the growth trend in log space.
    detrended = np.log1p(units) - growth * past_offsets / 12
    expected = np.full(12, _weighted_median(detrended, recency))
    weights = np.zeros(len(past_offsets))
    for month in np.unique(past_offsets % 12):
        mask = past_offsets % 12 == month
        # A calendar month with only one observation falls back to the median across all months.
        baseline = (
            _weighted_median(detrended[mask], recency[mask])
            if mask.sum() > 1
            else expected[month]
        )
        weights[mask] = recency[mask] / (
            1 + ((detrended[mask] - baseline) / np.log(_OUTLIER_FACTOR)) ** 4
        )
        expected[month] = np.average(detrended[mask], weights=weights[mask])
    forecast = np.maximum(
        np.expm1(expected[future_offsets % 12] + growth * future_offsets / 12), 0
    )
    offsets = np.append(past_offsets, future_offsets).astype(np.int32)
    return pa.table(
        {
            "offset": offsets,
            "demand": np.append(units, forecast),
            "weight": np.pad(weights, (0, months)),
        }
    )


def _yearly_growth(units: np.ndarray, recency: np.ndarray) -> float:
    """Estimate year-over-year log growth as a smoothed, recency-weighted median across months."""
    log_units = np.log(units + _SMOOTHING_UNITS)
    valid_pairs = (units[12:] > 0) & (units[:-12] > 0)
    if not valid_pairs.any():
        return 0.0
    median_growth = _weighted_median(
        (log_units[12:] - log_units[:-12])[valid_pairs], recency[12:][valid_pairs]
    )
    return median_growth * valid_pairs.sum() / (valid_pairs.sum() + _SMOOTHING_MONTHS)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")


def _weighted_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(col("weight") * col(column)).over(window)


def _seasonal_index() -> Column:
    """Return the product family's share of company demand in this calendar month, relative to its overall share."""
    family_window = Window.partitionBy("family")
    season_window = Window.partitionBy("family", F.month("month_start"))
    share = safe_divide(
        _weighted_sum("units", family_window), _weighted_sum("demand", family_window)
    )
    baseline_units = share * _weighted_sum("demand", season_window)
    return safe_divide(
        _weighted_sum("units", season_window) + _SMOOTHING_UNITS,
        baseline_units + _SMOOTHING_UNITS,
    )


def _month_fraction_available() -> Column:
    """Return the fraction of the month from the product's launch onward, or 1 for months after its first sale."""
    has_sales = (col("offset") < 0) & (col("units") != 0)
    first_sale = F.min(when(has_sales, col("offset"))).over(
        Window.partitionBy("family", "product_id")
    )
    fraction = datediff(add_months("month_start", 1), "launch_date") / dayofmonth(
        last_day("month_start")
    )
    return when(col("offset") > first_sale, 1.0).otherwise(
        greatest(least(fraction, lit(1.0)), lit(0.0))
    )
