WITH counts (child_table, child_column, child_rows, filled, matched, orphan_keys) AS (
    SELECT
        'sales_orders', 'customer_id', count(*), count(c.customer_id), count(p.customer_id),
        count(DISTINCT c.customer_id) - count(DISTINCT p.customer_id)
    FROM sales_orders AS c LEFT JOIN customers AS p ON c.customer_id = p.customer_id
    UNION ALL
    SELECT
        'sales_orders', 'store_id', count(*), count(c.store_id), count(p.store_id),
        count(DISTINCT c.store_id) - count(DISTINCT p.store_id)
    FROM sales_orders AS c LEFT JOIN stores AS p ON c.store_id = p.store_id
    UNION ALL
    SELECT
        'sales_orders', 'order_date', count(*), count(c.order_date), count(p.date_key),
        count(DISTINCT c.order_date) - count(DISTINCT p.date_key)
    FROM sales_orders AS c LEFT JOIN calendar AS p ON c.order_date = p.date_key
    UNION ALL
    SELECT
        'sales_order_items', 'order_id', count(*), count(c.order_id), count(p.order_id),
        count(DISTINCT c.order_id) - count(DISTINCT p.order_id)
    FROM sales_order_items AS c LEFT JOIN sales_orders AS p ON c.order_id = p.order_id
    UNION ALL
    SELECT
        'sales_order_items', 'product_id', count(*), count(c.product_id), count(p.product_id),
        count(DISTINCT c.product_id) - count(DISTINCT p.product_id)
    FROM sales_order_items AS c LEFT JOIN products AS p ON c.product_id = p.product_id
    UNION ALL
    SELECT
        'tire_telemetry', 'customer_id', count(*), count(c.customer_id), count(p.customer_id),
        count(DISTINCT c.customer_id) - count(DISTINCT p.customer_id)
    FROM tire_telemetry AS c LEFT JOIN customers AS p ON c.customer_id = p.customer_id
    UNION ALL
    SELECT
        'tire_telemetry', 'product_id', count(*), count(c.product_id), count(p.product_id),
        count(DISTINCT c.product_id) - count(DISTINCT p.product_id)
    FROM tire_telemetry AS c LEFT JOIN products AS p ON c.product_id = p.product_id
    UNION ALL
    SELECT
        'warranty_claims', 'customer_id', count(*), count(c.customer_id), count(p.customer_id),
        count(DISTINCT c.customer_id) - count(DISTINCT p.customer_id)
    FROM warranty_claims AS c LEFT JOIN customers AS p ON c.customer_id = p.customer_id
    UNION ALL
    SELECT
        'warranty_claims', 'product_id', count(*), count(c.product_id), count(p.product_id),
        count(DISTINCT c.product_id) - count(DISTINCT p.product_id)
    FROM warranty_claims AS c LEFT JOIN products AS p ON c.product_id = p.product_id
    UNION ALL
    SELECT
        'service_events', 'customer_id', count(*), count(c.customer_id), count(p.customer_id),
        count(DISTINCT c.customer_id) - count(DISTINCT p.customer_id)
    FROM service_events AS c LEFT JOIN customers AS p ON c.customer_id = p.customer_id
    UNION ALL
    SELECT
        'service_events', 'product_id', count(*), count(c.product_id), count(p.product_id),
        count(DISTINCT c.product_id) - count(DISTINCT p.product_id)
    FROM service_events AS c LEFT JOIN products AS p ON c.product_id = p.product_id
    UNION ALL
    SELECT
        'service_events', 'store_id', count(*), count(c.store_id), count(p.store_id),
        count(DISTINCT c.store_id) - count(DISTINCT p.store_id)
    FROM service_events AS c LEFT JOIN stores AS p ON c.store_id = p.store_id
)
SELECT
    child_table, child_column, child_rows,
    child_rows - filled AS null_rows, filled - matched AS orphan_rows, orphan_keys
FROM counts
