WITH winners AS (
    SELECT * FROM order_item_changes
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_ts DESC, change_id DESC) = 1
),
merged AS (
    SELECT order_id, line_total FROM sales_order_items ANTI JOIN winners USING (order_item_id)
    UNION ALL
    SELECT order_id, line_total FROM winners WHERE change_type <> 'delete'
),
stages (step, stage) AS (
    VALUES (1, 'declared'), (2, 'loaded'), (3, 'streamed'), (4, 'merged')
),
writes (since, object_name, "rows", amount) AS (
    SELECT 2, 'sales_order_items', count(*), sum(line_total) FROM sales_order_items
    UNION ALL
    SELECT 2, 'fact_sales', count(*), sum(line_total) FROM sales_order_items SEMI JOIN sales_orders USING (order_id)
    UNION ALL SELECT 2, 'calendar', count(*), NULL FROM calendar
    UNION ALL SELECT 2, 'products', count(*), NULL FROM products
    UNION ALL SELECT 2, 'customers', count(*), NULL FROM customers
    UNION ALL SELECT 2, 'stores', count(*), NULL FROM stores
    UNION ALL SELECT 2, 'sales_orders', count(*), NULL FROM sales_orders
    UNION ALL SELECT 2, 'warranty_claims', count(*), NULL FROM warranty_claims
    UNION ALL SELECT 2, 'service_events', count(DISTINCT service_id), NULL FROM service_events
    UNION ALL SELECT 3, 'tire_telemetry', count(DISTINCT telemetry_id), NULL FROM tire_telemetry
    UNION ALL SELECT 3, 'fact_telemetry', count(DISTINCT telemetry_id), NULL FROM tire_telemetry
    UNION ALL SELECT 4, 'sales_order_items', count(*), sum(line_total) FROM merged
    UNION ALL SELECT 4, 'fact_sales', count(*), sum(line_total) FROM merged SEMI JOIN sales_orders USING (order_id)
)
SELECT
    stage, object_name, coalesce(arg_max("rows", since) FILTER (since <= step), 0) AS "rows",
    (arg_max_null(amount, since) FILTER (since <= step))::DECIMAL(22, 2) AS amount
FROM stages, writes
GROUP BY ALL
