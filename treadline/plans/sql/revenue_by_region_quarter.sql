SELECT region, year, quarter, sum(line_total)::DECIMAL(22, 2) AS sales_revenue
FROM sales_order_items
JOIN sales_orders USING (order_id)
LEFT JOIN stores USING (store_id)
LEFT JOIN calendar ON date_key = order_date
GROUP BY ALL
