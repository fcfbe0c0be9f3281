SELECT order_id, 'no_lines' AS issue, 0::BIGINT AS line_count
FROM sales_orders ANTI JOIN sales_order_items USING (order_id)
WHERE status IS DISTINCT FROM 'Cancelled'
UNION ALL
SELECT order_id, 'cancelled_with_lines', count(*)
FROM sales_orders JOIN sales_order_items USING (order_id)
WHERE status = 'Cancelled' GROUP BY order_id
UNION ALL
SELECT order_id, 'no_header', count(*)
FROM sales_order_items ANTI JOIN sales_orders USING (order_id) GROUP BY order_id
UNION ALL
SELECT order_id, 'missing_amount', count(*)
FROM sales_order_items WHERE quantity IS NULL OR unit_price IS NULL OR line_total IS NULL GROUP BY order_id
UNION ALL
SELECT order_id, 'wrong_line_total', count(*)
FROM sales_order_items WHERE line_total <> quantity * unit_price::DECIMAL(24, 2) GROUP BY order_id
