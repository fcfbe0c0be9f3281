SELECT customer_id, count(*) AS readings_estimate, (sum(count(*)) OVER ())::BIGINT AS total_readings
FROM tire_telemetry
WHERE customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY readings_estimate >= 0.002 * total_readings
