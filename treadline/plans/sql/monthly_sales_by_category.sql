SELECT year, month, category, sum(line_total)::DECIMAL(22, 2) AS sales_revenue
FROM sales_order_items
JOIN sales_orders USING (order_id)
JOIN products USING (product_id)
JOIN calendar ON date_key = order_date
GROUP BY ALL
