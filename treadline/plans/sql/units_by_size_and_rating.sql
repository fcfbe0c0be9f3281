SELECT size, speed_rating, sum(quantity)::BIGINT AS quantity_sold
FROM sales_order_items
JOIN sales_orders USING (order_id)
LEFT JOIN products USING (product_id)
GROUP BY ALL
