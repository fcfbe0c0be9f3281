SELECT category, payment_method, count(DISTINCT order_id) AS orders_count
FROM sales_order_items
JOIN sales_orders USING (order_id)
LEFT JOIN products USING (product_id)
GROUP BY ALL
