SELECT
    category AS product_category, model_name AS product_model, region AS store_region, state AS store_state,
    year AS order_year, month AS order_month,
    sum(line_total)::DECIMAL(22, 2) AS total_revenue,
    sum(quantity)::BIGINT AS total_units,
    count(DISTINCT order_id) AS distinct_orders,
    sum(line_total)::DOUBLE / count(DISTINCT order_id) AS average_order_value
FROM sales_order_items
JOIN sales_orders USING (order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN stores USING (store_id)
LEFT JOIN calendar ON date_key = order_date
WHERE status = 'Completed' AND store_type IN ('Company', 'Dealer')
GROUP BY ALL
