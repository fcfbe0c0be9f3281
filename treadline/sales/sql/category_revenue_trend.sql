WITH grid AS (
    SELECT 2024 AS year, unnest(range(1, 13))::INT AS month, category FROM (SELECT DISTINCT category FROM products)
),
filled AS (
    SELECT *, (
        SELECT coalesce(sum(line_total), 0)::DECIMAL(22, 2)
        FROM sales_order_items
        JOIN sales_orders USING (order_id)
        JOIN products USING (product_id)
        JOIN calendar ON date_key = order_date
        WHERE year = grid.year AND month = grid.month AND category IS NOT DISTINCT FROM grid.category
    ) AS sales_revenue
    FROM grid
)
SELECT
    *,
    (sales_revenue - lag(sales_revenue) OVER (PARTITION BY category ORDER BY month))::DECIMAL(22, 2)
        AS revenue_change
FROM filled
