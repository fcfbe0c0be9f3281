SELECT
    grouping(category, region, year)::INT AS level, category, region, year,
    sum(line_total)::DECIMAL(22, 2) AS sales_revenue,
    sum(quantity)::BIGINT AS quantity_sold,
    count(DISTINCT order_id) AS orders_count,
    sum(line_total)::DOUBLE / count(DISTINCT order_id) AS avg_order_value
FROM sales_order_items
JOIN sales_orders USING (order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN stores USING (store_id)
LEFT JOIN calendar ON date_key = order_date
GROUP BY CUBE (category, region, year)
HAVING count(*) > 0
