WITH summed AS (
    SELECT order_id, count(*) AS line_count, sum(line_total)::DECIMAL(12, 2) AS gross,
        gross - round(gross * 0.05, 2) AS net
    FROM sales_order_items
    GROUP BY order_id
)
SELECT
    order_id, line_count,
    gross::DECIMAL(12, 2) AS subtotal,
    (gross - net)::DECIMAL(12, 2) AS discount,
    round(net * 0.07, 2)::DECIMAL(12, 2) AS tax,
    9.99::DECIMAL(12, 2) AS shipping,
    round(net * 1.07 + 9.99, 2)::DECIMAL(12, 2) AS total
FROM summed
WHERE order_id IN (SELECT order_id FROM sales_orders)
