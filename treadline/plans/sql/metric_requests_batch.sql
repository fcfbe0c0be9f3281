WITH sales AS (
    SELECT *
    FROM sales_order_items
    JOIN sales_orders USING (order_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN stores USING (store_id)
    LEFT JOIN calendar ON date_key = order_date
),
answers (request_no, dimension_value, metrics, amounts) AS (
    SELECT
        1, NULL::VARCHAR, ['total_revenue', 'total_units', 'distinct_orders', 'average_order_value'],
        [sum(line_total), sum(quantity), count(DISTINCT order_id), sum(line_total) / count(DISTINCT order_id)]
    FROM sales
    UNION ALL
    SELECT 2, model_name, ['sales_revenue', 'orders_count'], [sum(line_total), count(DISTINCT order_id)]
    FROM sales GROUP BY model_name
    UNION ALL
    SELECT 3, state, ['total_units'], [sum(quantity)]
    FROM sales WHERE year = 2024 GROUP BY state
    UNION ALL
    SELECT 4, month_name, ['avg_order_value'], [sum(line_total) / count(DISTINCT order_id)]
    FROM sales WHERE category = 'Winter' GROUP BY month_name
    UNION ALL
    SELECT
        5, NULL, ['sales_revenue', 'quantity_sold', 'orders_count', 'avg_order_value'],
        [sum(line_total), sum(quantity), count(DISTINCT order_id), sum(line_total) / count(DISTINCT order_id)]
    FROM sales WHERE year = 1900
)
SELECT request_no, dimension_value, unnest(metrics) AS metric, unnest(amounts)::DOUBLE AS value
FROM answers
