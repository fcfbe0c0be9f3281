WITH expanded AS (
    SELECT if(n % 53 = 0 AND n % 97 <> 0, 0, 1 + n % 6) AS line_count
    FROM (SELECT row_number() OVER () AS n FROM sales_orders)
)
SELECT * FROM (VALUES
    ('calendar', (SELECT count(*) FROM calendar)),
    ('customers', (SELECT count(*) FROM customers)),
    ('products', (SELECT count(*) FROM products)),
    ('sales_order_items', (SELECT coalesce(sum(line_count), 0)::BIGINT FROM expanded)),
    ('sales_orders', (SELECT count(*) FROM sales_orders)),
    ('service_events', (SELECT count(*) FROM service_events)),
    ('stores', (SELECT count(*) FROM stores)),
    ('tire_telemetry', (SELECT count(*) FROM tire_telemetry)),
    ('warranty_claims', (SELECT count(*) FROM warranty_claims))
) AS sizes (table_name, "rows")
