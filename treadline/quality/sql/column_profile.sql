WITH profiles (table_name, column_name, counts) AS (
    SELECT 'calendar', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM calendar) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'products', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM products) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'customers', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM customers) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'stores', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM stores) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'sales_orders', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM sales_orders) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'sales_order_items', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM sales_order_items) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'tire_telemetry', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM tire_telemetry) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'warranty_claims', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM warranty_claims) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'service_events', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM service_events) ON COLUMNS(*)
    )
)
SELECT
    table_name, column_name, counts[1] AS "rows", counts[1] - counts[2] AS null_rows,
    counts[3] AS distinct_values, counts[1] = counts[2] AND counts[1] = counts[3] AS is_unique_key
FROM profiles
