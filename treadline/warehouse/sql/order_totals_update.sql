WITH summed AS (
    SELECT order_id, count(*) AS line_count, sum(line_total)::DECIMAL(12, 2) AS gross,
        gross - round(gross * 0.05, 2) AS net
    FROM sales_order_items
    GROUP BY order_id
)
SELECT
    order_id, customer_id, store_id, order_date,
    if(line_count IS NULL, o.subtotal, gross)::DECIMAL(12, 2) AS subtotal,
    if(line_count IS NULL, o.discount, gross - net)::DECIMAL(12, 2) AS discount,
    if(line_count IS NULL, o.tax, round(net * 0.07, 2))::DECIMAL(12, 2) AS tax,
    if(line_count IS NULL, o.shipping, 9.99)::DECIMAL(12, 2) AS shipping,
    if(line_count IS NULL, o.total, round(net * 1.07 + 9.99, 2))::DECIMAL(12, 2) AS total,
    payment_method, status
FROM sales_orders AS o
LEFT JOIN summed USING (order_id)
