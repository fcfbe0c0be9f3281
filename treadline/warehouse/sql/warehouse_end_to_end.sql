WITH summed AS (
    SELECT order_id, count(*) AS line_count, sum(line_total)::DECIMAL(12, 2) AS gross,
        gross - round(gross * 0.05, 2) AS net
    FROM sales_order_items
    GROUP BY order_id
),
sales AS (
    SELECT *, row_number() OVER (PARTITION BY order_id) = 1 AS is_first
    FROM sales_order_items
    JOIN sales_orders USING (order_id)
    JOIN summed USING (order_id)
    LEFT JOIN calendar ON date_key = order_date
)
SELECT
    year, status,
    sum(line_total)::DECIMAL(22, 2) AS sales_revenue,
    sum(quantity)::BIGINT AS quantity_sold,
    count(DISTINCT order_id) AS orders_count,
    sum(line_total)::DOUBLE / count(DISTINCT order_id) AS avg_order_value,
    (sum(round(net * 1.07 + 9.99, 2)) FILTER (is_first))::DECIMAL(22, 2) AS billed_total
FROM sales
GROUP BY year, status
