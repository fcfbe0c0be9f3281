SELECT customer_id, product_id, window_start, count(*) AS low_readings, min(tire_pressure_psi) AS min_pressure_psi
FROM (
    SELECT *, (reading_ts::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start
    FROM (SELECT DISTINCT * FROM tire_telemetry)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND reading_ts IS NOT NULL AND tire_pressure_psi < 28
)
GROUP BY ALL
HAVING count(*) >= 3
