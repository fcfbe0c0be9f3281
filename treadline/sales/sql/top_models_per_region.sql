WITH models AS (
    SELECT
        region, year, model_name,
        coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS sales_revenue, count(DISTINCT order_id) AS orders_count
    FROM sales_order_items
    JOIN sales_orders USING (order_id)
    JOIN products USING (product_id)
    LEFT JOIN stores USING (store_id)
    LEFT JOIN calendar ON date_key = order_date
    WHERE model_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    region, year,
    (row_number() OVER (PARTITION BY region, year ORDER BY sales_revenue DESC, model_name))::INT AS position,
    model_name, sales_revenue, orders_count
FROM models
QUALIFY position <= 5
