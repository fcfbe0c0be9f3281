WITH gaps AS (
    SELECT *, coalesce(reading_ts > lag(reading_ts) OVER in_time + INTERVAL 2 HOUR, true) AS opens
    FROM (SELECT DISTINCT * FROM tire_telemetry)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND reading_ts IS NOT NULL
    WINDOW in_time AS (PARTITION BY customer_id, product_id ORDER BY reading_ts, telemetry_id)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id, product_id ORDER BY reading_ts) AS trip FROM gaps
)
SELECT
    customer_id, product_id, min(reading_ts) AS started_ts, max(reading_ts) AS ended_ts, count(*) AS readings,
    max(avg_speed_mph) AS max_speed_mph, min(tire_pressure_psi) AS min_pressure_psi
FROM numbered
GROUP BY customer_id, product_id, trip
