WITH summed AS (
    SELECT order_id, count(*) AS line_count, sum(line_total)::DECIMAL(12, 2) AS gross,
        gross - round(gross * 0.05, 2) AS net
    FROM sales_order_items
    GROUP BY order_id
)
SELECT
    order_id, line_count,
    total AS stored_total,
    round(net * 1.07 + 9.99, 2)::DECIMAL(12, 2) AS priced_total,
    concat_ws(
        ', ',
        CASE WHEN subtotal IS DISTINCT FROM gross THEN 'subtotal' END,
        CASE WHEN discount IS DISTINCT FROM gross - net THEN 'discount' END,
        CASE WHEN tax IS DISTINCT FROM round(net * 0.07, 2) THEN 'tax' END,
        CASE WHEN shipping IS DISTINCT FROM 9.99 THEN 'shipping' END,
        CASE WHEN total IS DISTINCT FROM priced_total THEN 'total' END
    ) AS wrong_amounts
FROM sales_orders
JOIN summed USING (order_id)
WHERE wrong_amounts <> ''
