SELECT * FROM (VALUES
    ('calendar', (SELECT count(*) FROM calendar)),
    ('customers', (SELECT count(*) FROM customers)),
    ('products', (SELECT count(*) FROM products)),
    ('sales_order_items', (SELECT count(*) FROM sales_order_items)),
    ('sales_orders', (SELECT count(*) FROM sales_orders)),
    ('service_events', (SELECT count(*) FROM service_events)),
    ('stores', (SELECT count(*) FROM stores)),
    ('tire_telemetry', (SELECT count(*) FROM tire_telemetry)),
    ('warranty_claims', (SELECT count(*) FROM warranty_claims))
) AS sizes (table_name, "rows")
