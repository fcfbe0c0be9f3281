SELECT
    order_date, store_id,
    sum(line_total)::DECIMAL(22, 2) AS sales_revenue,
    sum(quantity)::BIGINT AS quantity_sold,
    count(DISTINCT order_id) AS orders_count,
    sum(line_total)::DOUBLE / count(DISTINCT order_id) AS avg_order_value
FROM sales_order_items
JOIN sales_orders USING (order_id)
GROUP BY order_date, store_id
