"""Revenue reports by period and location. Revenue is the sum of line totals, regardless of order status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    rank,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from treadline.functions.money import money_or_zero, money_sum_or_zero
from treadline.functions.stats import safe_divide
from treadline.operators.keyed import union_all
from treadline.operators.ordered import prepare_ordered_rows, running_sum
from treadline.plans.sales_model import SALES_MODEL
from treadline.plans.star import Star
from treadline.sources.schemas import MONEY_TOTAL
from treadline.sources.scratch import materialize


def monthly_revenue_in_year(star: Star, year: int) -> DataFrame:
    """Return revenue per month and category for one calendar year."""
    return _filter_by_calendar(star, col("year") == year)["v_monthly_sales_by_category"]


def monthly_revenue_trend(star: Star, as_of: date, months: int = 12) -> DataFrame:
    """Return monthly revenue and month-over-month change per category for the ``months`` up to ``as_of``."""
    end_month = as_of.year * 12 + as_of.month - 1
    start_month = end_month - months + 1
    filtered_star = _filter_by_calendar(
        star, (col("year") * 12 + col("month") - 1).between(start_month, end_month)
    )
    month_spine = (
        star["products"]
        .select(
            "category",
            explode(sequence(lit(start_month), lit(end_month))).alias("number"),
        )
        .selectExpr(
            "int(number DIV 12) AS year", "number % 12 + 1 AS month", "category"
        )
    )
    revenue = col("sales_revenue")
    change = revenue - lag(revenue).over(
        Window.partitionBy("category").orderBy("year", "month")
    )
    return (
        union_all([filtered_star["v_monthly_sales_by_category"], month_spine])
        .groupBy("year", "month", "category")
        .agg(money_sum_or_zero(revenue).alias("sales_revenue"))
        .withColumn("revenue_change", change.cast(MONEY_TOTAL))
    )


def year_over_year(star: Star) -> DataFrame:
    """Return monthly revenue, year-to-date revenue and year-over-year growth per category."""
    revenue = col("sales_revenue")
    prior_revenue = col("prior_year_revenue")
    ytd_window = Window.partitionBy("category", "year").orderBy("month")
    category_window = Window.partitionBy("category").orderBy(
        col("year") * 12 + col("month")
    )
    return (
        star["v_monthly_sales_by_category"]
        .withColumn("sales_revenue", money_or_zero(revenue))
        .withColumn(
            "prior_year_revenue",
            F.max(revenue).over(category_window.rangeBetween(-12, -12)),
        )
        .select(
            "category",
            "year",
            "month",
            revenue,
            F.sum(revenue).over(ytd_window).cast(MONEY_TOTAL).alias("year_to_date"),
            prior_revenue,
            safe_divide(revenue - prior_revenue, prior_revenue).alias("growth"),
        )
    )


def store_contribution(star: Star, year: int) -> DataFrame:
    """Return revenue, share of total revenue and rank for each store and its region in ``year``."""
    sales = SALES_MODEL.query(
        _filter_by_calendar(star, col("year") == year),
        ["sales_revenue"],
        ["store_id", "region"],
    )
    # Each unknown store ID adds a row, so the row count can grow with sales volume and ranking is distributed.
    stores = materialize(
        sales.select(
            "store_id", "region", money_or_zero("sales_revenue").alias("store_revenue")
        )
    )
    revenue_counts = stores.groupBy(
        "store_revenue", (-col("store_revenue")).alias("descending")
    ).count()
    cum_counts = (
        prepare_ordered_rows(revenue_counts, [], ["descending"])
        .scan(through=running_sum(col("count")))
        .rows
    )

    # Unpartitioned windows are safe here: there is at most one row per region in the stores table, plus null.
    regions = (
        stores.groupBy(col("region").alias("region_name"))
        .agg(money_sum_or_zero("store_revenue").alias("region_revenue"))
        .withColumn("region_rank", rank().over(Window.orderBy(desc("region_revenue"))))
        .withColumn("whole", F.sum("region_revenue").over(Window.partitionBy()))
    )
    ranked = stores.join(cum_counts, "store_revenue").join(
        regions, col("region").eqNullSafe(col("region_name"))
    )
    return ranked.select(
        *stores.columns,
        safe_divide("store_revenue", "whole").alias("store_share"),
        (col("through") - col("count") + 1).cast("int").alias("store_rank"),
        "region_revenue",
        safe_divide("region_revenue", "whole").alias("region_share"),
        "region_rank",
    )


def change_drivers(star: Star, year: int) -> DataFrame:
    """Decompose each category's year-over-year revenue change into price, volume, mix and range effects."""
    is_current_year = F.year("order_date") == year
    aggregations = [
        zeroifnull(F.sum(when(is_in_year, col(measure)))).alias(f"{name}_{period}")
        for name, measure in (("revenue", "line_total"), ("units", "quantity"))
        for period, is_in_year in (
            ("before", ~is_current_year),
            ("after", is_current_year),
        )
    ]
    sales = star["fact_sales"].where(
        col("order_date").between(date(year - 1, 1, 1), date(year, 12, 31))
    )
    product_totals = (
        sales.groupBy("product_id")
        .agg(*aggregations)
        .join(star["products"], "product_id")
    )

    before = col("revenue_before")
    after = col("revenue_after")
    units_before = col("units_before")
    units_after = col("units_after")
    sold_in_both_years = (units_before > 0) & (units_after > 0)

    def sum_matched(value: Column) -> Column:
        return zeroifnull(F.sum(when(sold_in_both_years, value)))

    price = sum_matched(after - units_after * safe_divide(before, units_before))
    volume = zeroifnull(
        sum_matched(before)
        * (safe_divide(sum_matched(units_after), sum_matched(units_before)) - 1)
    )
    return product_totals.groupBy("category").agg(
        money_sum_or_zero(before).alias("revenue_before"),
        money_sum_or_zero(after).alias("revenue_after"),
        price.alias("price_effect"),
        volume.alias("volume_effect"),
        (sum_matched(after - before) - price - volume).alias("mix_effect"),
        money_sum_or_zero(when(~sold_in_both_years, after - before)).alias(
            "range_effect"
        ),
    )


def best_selling_models(star: Star, count: int = 5) -> DataFrame:
    """Return the top ``count`` models by revenue per region and year, breaking ties by model name."""
    model_sales = SALES_MODEL.query(
        star,
        ["sales_revenue", "orders_count"],
        by=["region", "year", "model_name"],
        where={"model_name": isnotnull},
    )
    rank_window = Window.partitionBy("region", "year").orderBy(
        desc("sales_revenue"), "model_name"
    )
    return (
        model_sales.withColumn("sales_revenue", money_or_zero("sales_revenue"))
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= count)
        .select(
            "region", "year", "position", "model_name", "sales_revenue", "orders_count"
        )
    )


def trailing_region_metrics(star: Star, days: int = 28) -> DataFrame:
    """Return revenue, orders and exact distinct buyers over the trailing ``days``, per region and calendar day.

    Rather than being exploded into every window that contains it, a sale emits a positive delta on its order
    date and a negative delta when it expires. A buyer counts from their first purchase until they have been
    inactive for ``days``. Running sums of these deltas give every window, at the same cost for any window length.
    """
    measure_types = {"revenue": MONEY_TOTAL, "orders": "bigint", "buyers": "bigint"}
    purchases = (
        SALES_MODEL.star_join(star, ["region"], star["order_sales"])
        .groupBy("region", "customer_id", "order_date")
        .agg(
            money_sum_or_zero("line_total").alias("revenue"),
            F.count("*").alias("orders"),
        )
    )
    # Both windows sort at most one row per day in each partition.
    buyer_window = Window.partitionBy("region", "customer_id").orderBy("order_date")
    region_window = Window.partitionBy("region").orderBy("day")

    def flag_purchase_gap(adjacent_date: Column) -> Column:
        has_gap = coalesce(
            F.abs(datediff("order_date", adjacent_date.over(buyer_window))) >= days,
            lit(True),
        )
        return (has_gap & col("customer_id").isNotNull()).cast("int")

    # The all-null sentinel row sorts first and covers the days before a region's first sale.
    deltas = (
        purchases.withColumn("arrives", flag_purchase_gap(lag("order_date")))
        .withColumn("leaves", flag_purchase_gap(lead("order_date")))
        .selectExpr(
            "region",
            f"""stack(3, order_date, revenue, orders, arrives,
                         order_date + {days}, -revenue, -orders, -leaves,
                         NULL, NULL, NULL, NULL) AS (day, revenue, orders, buyers)""",
        )
        .groupBy("region", "day")
        .agg(*[F.sum(name).alias(name) for name in measure_types])
    )
    calendar = star["calendar"]
    running_totals = deltas.select(
        "region",
        greatest("day", calendar.agg(F.min("date_key")).scalar()).alias("first"),
        least(
            lead("day").over(region_window) - 1,
            calendar.agg(F.max("date_key")).scalar(),
        ).alias("last"),
        *[
            zeroifnull(F.sum(name).over(region_window)).cast(dtype).alias(name)
            for name, dtype in measure_types.items()
        ],
    )
    date_range = when(col("first") <= col("last"), sequence("first", "last"))
    daily_metrics = running_totals.select(
        explode(date_range).alias("date_key"),
        "region",
        *[col(m).alias(f"{m}_{days}d") for m in measure_types],
    )
    return daily_metrics.join(calendar, "date_key", "left_semi")


def _filter_by_calendar(star: Star, condition: Column) -> Star:
    """Return the star schema with its sales filtered to the calendar dates matching ``condition``.

    The date range predicate is pushed down to the scan, so orders outside it are dropped before the shuffle.
    """
    dates = (
        star["calendar"].where(condition).select(col("date_key").alias("order_date"))
    )
    in_range = col("order_date").between(
        *dates.agg(F.min("order_date"), F.max("order_date")).first()
    )
    facts = ("fact_sales", "order_sales")
    return star.over(
        **{
            name: star[name].where(in_range).join(dates, "order_date", "left_semi")
            for name in facts
        }
    )
