SELECT 'dim_date' AS view_name, count(*) AS "rows", 9 AS column_count FROM calendar
UNION ALL SELECT 'dim_product', count(*), 8 FROM products
UNION ALL SELECT 'dim_customer', count(*), 11 FROM customers
UNION ALL SELECT 'dim_store', count(*), 7 FROM stores
UNION ALL SELECT 'fact_sales', count(*), 12 FROM sales_order_items JOIN sales_orders USING (order_id)
UNION ALL SELECT 'fact_telemetry', count(*), 12 FROM tire_telemetry
UNION ALL SELECT 'fact_warranty_claim', count(*), 7 FROM warranty_claims
UNION ALL SELECT 'fact_service', count(*), 7 FROM service_events
UNION ALL SELECT 'v_claim_rate_by_model', count(*), 5 FROM products
UNION ALL SELECT 'v_monthly_sales_by_category', count(*), 4 FROM (
    SELECT DISTINCT year, month, category
    FROM sales_order_items
    JOIN sales_orders USING (order_id)
    JOIN products USING (product_id)
    JOIN calendar ON date_key = order_date
)
UNION ALL SELECT 'v_tread_wear_trend', count(*), 4 FROM (
    SELECT DISTINCT model_name, category, year(reading_ts), month(reading_ts)
    FROM tire_telemetry
    JOIN products USING (product_id)
)
