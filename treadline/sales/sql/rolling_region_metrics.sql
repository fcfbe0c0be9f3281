WITH sales AS (
    SELECT *
    FROM sales_order_items
    JOIN sales_orders USING (order_id)
    LEFT JOIN stores USING (store_id)
),
grid AS (
    SELECT unnest((SELECT list(date_key) FROM calendar)) AS date_key, region FROM (SELECT DISTINCT region FROM sales)
),
counted_on AS (SELECT order_date + unnest(range(28))::INT AS date_key, * FROM sales)
SELECT
    g.date_key, g.region,
    coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS revenue_28d,
    count(DISTINCT order_id) AS orders_28d,
    count(DISTINCT customer_id) AS buyers_28d
FROM grid AS g
LEFT JOIN counted_on AS c ON c.date_key = g.date_key AND c.region IS NOT DISTINCT FROM g.region
GROUP BY ALL
