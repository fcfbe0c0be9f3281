WITH summed AS (
    SELECT order_id, count(*) AS line_count, sum(line_total)::DECIMAL(12, 2) AS gross,
        gross - round(gross * 0.05, 2) AS net
    FROM sales_order_items
    GROUP BY order_id
),
amounts (table_name, amount) AS (
    SELECT 'sales_orders', sum(if(line_count IS NULL, total, round(net * 1.07 + 9.99, 2)))
    FROM sales_orders LEFT JOIN summed USING (order_id)
    UNION ALL SELECT 'sales_order_items', sum(line_total) FROM sales_order_items
    UNION ALL SELECT 'warranty_claims', sum(reimbursed_amount) FROM warranty_claims
)
SELECT table_name, "rows", amount::DECIMAL(22, 2) AS amount
FROM (VALUES
    ('calendar', (SELECT count(DISTINCT t) FROM calendar AS t)),
    ('customers', (SELECT count(DISTINCT t) FROM customers AS t)),
    ('products', (SELECT count(DISTINCT t) FROM products AS t)),
    ('sales_order_items', (SELECT count(DISTINCT t) FROM sales_order_items AS t)),
    ('sales_orders', (SELECT count(DISTINCT t) FROM sales_orders AS t)),
    ('service_events', (SELECT count(DISTINCT t) FROM service_events AS t)),
    ('stores', (SELECT count(DISTINCT t) FROM stores AS t)),
    ('tire_telemetry', (SELECT count(DISTINCT t) FROM tire_telemetry AS t)),
    ('warranty_claims', (SELECT count(DISTINCT t) FROM warranty_claims AS t))
) AS sizes (table_name, "rows")
LEFT JOIN amounts USING (table_name)
ORDER BY table_name
