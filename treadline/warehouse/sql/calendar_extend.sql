WITH used (used_on) AS (
    SELECT order_date FROM sales_orders
    UNION ALL SELECT claim_date FROM warranty_claims
    UNION ALL SELECT service_date FROM service_events
),
days AS (
    SELECT unnest(generate_series(min(used_on), max(used_on), INTERVAL 1 DAY))::DATE AS date_key FROM used
)
SELECT
    date_key, year(date_key)::INT AS year, quarter(date_key)::INT AS quarter, month(date_key)::INT AS month,
    strftime(date_key, '%b') AS month_name, day(date_key)::INT AS day, isodow(date_key)::INT AS day_of_week,
    strftime(date_key, '%a') AS day_name, isodow(date_key) > 5 AS is_weekend
FROM days
ANTI JOIN calendar USING (date_key)
