WITH winners AS (
    SELECT * FROM order_item_changes
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_ts DESC, change_id DESC) = 1
),
merged AS (
    SELECT *, NULL::BIGINT AS change_id FROM sales_order_items ANTI JOIN winners USING (order_item_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_ts, change_type) FROM winners WHERE change_type <> 'delete'
),
touched AS (
    SELECT order_id FROM sales_order_items SEMI JOIN winners USING (order_item_id)
    UNION SELECT order_id FROM merged WHERE change_id IS NOT NULL
),
summed AS (
    SELECT order_id, count(*) AS line_count, sum(line_total)::DECIMAL(12, 2) AS gross,
        gross - round(gross * 0.05, 2) AS net
    FROM merged
    GROUP BY order_id
)
SELECT
    order_id, coalesce(line_count, 0) AS line_count,
    if(summed.line_count IS NULL, o.subtotal, gross)::DECIMAL(12, 2) AS subtotal,
    if(summed.line_count IS NULL, o.discount, gross - net)::DECIMAL(12, 2) AS discount,
    if(summed.line_count IS NULL, o.tax, round(net * 0.07, 2))::DECIMAL(12, 2) AS tax,
    if(summed.line_count IS NULL, o.shipping, 9.99)::DECIMAL(12, 2) AS shipping,
    if(summed.line_count IS NULL, o.total, round(net * 1.07 + 9.99, 2))::DECIMAL(12, 2) AS total
FROM sales_orders AS o
JOIN touched USING (order_id)
LEFT JOIN summed USING (order_id)
