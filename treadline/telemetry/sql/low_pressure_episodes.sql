WITH neighbors AS (
    SELECT
        *,
        tire_pressure_psi < 28 AND coalesce(lag(tire_pressure_psi) OVER wheel >= 28, true) AS opens,
        lead(reading_ts) OVER wheel AS next_ts
    FROM (SELECT DISTINCT * FROM tire_telemetry)
    WHERE COLUMNS(['customer_id', 'product_id', 'location', 'reading_ts', 'tire_pressure_psi']) IS NOT NULL
    WINDOW wheel AS (PARTITION BY customer_id, product_id, location ORDER BY reading_ts, telemetry_id)
),
lows AS (
    SELECT *, last_value(CASE WHEN opens THEN telemetry_id END IGNORE NULLS) OVER wheel AS first_telemetry_id
    FROM neighbors
    WHERE tire_pressure_psi < 28
    WINDOW wheel AS (PARTITION BY customer_id, product_id, location ORDER BY reading_ts, telemetry_id)
)
SELECT
    customer_id, product_id, location, first_telemetry_id,
    min(reading_ts) AS started_ts, max(reading_ts) AS last_low_ts, count(*) AS readings,
    min(tire_pressure_psi) AS min_pressure_psi,
    last(next_ts ORDER BY reading_ts, telemetry_id) AS recovered_ts
FROM lows
GROUP BY ALL
