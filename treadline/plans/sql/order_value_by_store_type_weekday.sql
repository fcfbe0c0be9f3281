SELECT store_type, day_of_week, day_name, sum(line_total)::DOUBLE / count(DISTINCT order_id) AS avg_order_value
FROM sales_order_items
JOIN sales_orders USING (order_id)
LEFT JOIN stores USING (store_id)
LEFT JOIN calendar ON date_key = order_date
GROUP BY ALL
