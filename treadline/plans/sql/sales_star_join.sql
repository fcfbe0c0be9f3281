SELECT
    order_item_id, order_id, customer_id, store_id, product_id, order_date, payment_method, status,
    quantity, line_total, model_name, category, size, speed_rating, region, state, store_type,
    year, quarter, month, month_name, day_of_week, day_name
FROM sales_order_items
JOIN sales_orders USING (order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN stores USING (store_id)
LEFT JOIN calendar ON date_key = order_date
