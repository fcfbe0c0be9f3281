SELECT
    order_item_id, order_id,
    row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) AS line_no,
    row_number() OVER (ORDER BY order_id NULLS LAST, order_item_id) AS line_serial
FROM sales_order_items
