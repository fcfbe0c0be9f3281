"""Sales reports on the tables in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from treadline.functions.dates import REPORTING_DATE
from treadline.plans.star import Star
from treadline.sales import baskets, forecast, prices, revenue, sketches
from treadline.session import job
from treadline.sources.tables import Warehouse


@job
def category_revenue_for_year(
    spark: SparkSession, data_dir: str, year: int = REPORTING_DATE.year
) -> DataFrame:
    """Return revenue by month and product category for the given year."""
    return revenue.monthly_revenue_in_year(Star.at(spark, data_dir), year)


@job
def category_revenue_trend(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE, months: int = 12
) -> DataFrame:
    """Return each category's revenue trend over the trailing months, zero-filling months without sales."""
    return revenue.monthly_revenue_trend(Star.at(spark, data_dir), as_of, months)


@job
def category_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's monthly revenue with a year-over-year comparison and a year-to-date total.

    Tire sales are seasonal, so year-over-year is more informative than month-over-month.
    """
    return revenue.year_over_year(Star.at(spark, data_dir))


@job
def revenue_contribution(
    spark: SparkSession, data_dir: str, year: int = REPORTING_DATE.year
) -> DataFrame:
    """Return the revenue share and rank of every store and region for the given year.

    Ties share a rank. Orders from unknown stores are included with a null region.
    """
    return revenue.store_contribution(Star.at(spark, data_dir), year)


@job
def revenue_change_drivers(
    spark: SparkSession, data_dir: str, year: int = REPORTING_DATE.year
) -> DataFrame:
    """Decompose each category's year-over-year revenue change into price, volume, mix and assortment effects.

    The first three effects cover products that sold units in both years, and the last covers all other products.
    The four effects sum to the total change.
    """
    return revenue.change_drivers(Star.at(spark, data_dir), year)


@job
def top_models_per_region(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top tire models by revenue for each region and year."""
    return revenue.best_selling_models(Star.at(spark, data_dir), count)


@job
def rolling_region_metrics(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Return each region's rolling revenue, orders and distinct buyers for every calendar day.

    The default four-week window smooths out day-of-week effects. Repeat buyers are counted once per window.
    """
    return revenue.trailing_region_metrics(Star.at(spark, data_dir), days)


@job
def order_discount_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's discount and tax exactly across its lines, and compute net revenue per line.

    Discounts apply at the order level; allocating them lets them be summed by product without rounding loss.
    """
    return prices.allocate_discounts(Star.at(spark, data_dir))


@job
def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of charged price to list price by model and store type.

    A low ``realization`` shows where a model sells only with price cuts. Returns and products without a list price
    are excluded.
    """
    return prices.realized_prices(Star.at(spark, data_dir))


@job
def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that are repeatedly ordered together, with their lift.

    Pairs with a ``lift`` well above 1 are candidates for a bundle.
    """
    return baskets.product_affinities(Star.at(spark, data_dir)["fact_sales"])


@job
def approx_orders_and_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches per category and use them to estimate distinct orders and buyers for any period.

    Yearly and overall totals need no second scan of the sales. Estimates are usually within 2%.
    """
    sketch_table = Warehouse(spark, output_dir).table(sketches.MONTHLY_SKETCHES)
    sketch_table.replace(sketches.build_monthly_sketches(Star.at(spark, data_dir)))
    return sketches.estimate_periods(sketch_table.read())


@job
def approx_model_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of tire models.

    This shows which models reach the same buyers. The error is about 1% of the customers who bought either model.
    """
    return sketches.estimate_buyer_overlap(Star.at(spark, data_dir))


@job
def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 7, 1),
    months: int = 6,
) -> DataFrame:
    """Forecast each product's monthly units from historical sales, alongside its actual units.

    Set ``first_month`` to a past month to backtest the model, or to next month to plan inventory.
    """
    return forecast.forecast_demand(Star.at(spark, data_dir), first_month, months)
