WITH sold AS (
    SELECT
        product_id, category,
        coalesce(sum(line_total) FILTER (year(order_date) = 2023), 0) AS r0,
        coalesce(sum(line_total) FILTER (year(order_date) = 2024), 0) AS r1,
        coalesce(sum(quantity) FILTER (year(order_date) = 2023), 0) AS q0,
        coalesce(sum(quantity) FILTER (year(order_date) = 2024), 0) AS q1,
        q0 > 0 AND q1 > 0 AS continues
    FROM sales_order_items JOIN sales_orders USING (order_id) JOIN products USING (product_id)
    WHERE year(order_date) IN (2023, 2024)
    GROUP BY product_id, category
)
SELECT
    category, sum(r0)::DECIMAL(22, 2) AS revenue_before, sum(r1)::DECIMAL(22, 2) AS revenue_after,
    coalesce(sum(r1 - q1 * (r0 / q0)) FILTER (continues), 0) AS price_effect,
    coalesce(sum(r0) FILTER (continues) * (sum(q1) FILTER (continues) / sum(q0) FILTER (continues) - 1), 0)
        AS volume_effect,
    coalesce(sum(r1 - r0) FILTER (continues), 0) - price_effect - volume_effect AS mix_effect,
    coalesce(sum(r1 - r0) FILTER (NOT continues), 0)::DECIMAL(22, 2) AS range_effect
FROM sold
GROUP BY category
