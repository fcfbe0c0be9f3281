SELECT
    order_item_id, order_id, customer_id, store_id, order_date, product_id,
    quantity, unit_price, line_total, total AS order_total, status, payment_method
FROM sales_order_items
JOIN sales_orders USING (order_id)
