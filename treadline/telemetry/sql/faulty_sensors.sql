WITH flagged AS (
    SELECT
        customer_id, product_id, location,
        year(reading_ts) <= 2000 AS clock,
        miles < 0 AS distance,
        tread_depth_32nds <= 0 OR tread_depth_32nds > 20 AS depth,
        tire_pressure_psi < 5 OR tire_pressure_psi > 80 AS pressure
    FROM tire_telemetry
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND location IS NOT NULL
)
SELECT
    customer_id, product_id, location,
    count(*) AS readings,
    count(*) FILTER (clock OR distance OR depth OR pressure) AS faulty,
    count(*) FILTER (clock) AS reset_clock,
    count(*) FILTER (distance) AS negative_miles,
    count(*) FILTER (depth) AS impossible_depth,
    count(*) FILTER (pressure) AS impossible_pressure
FROM flagged
GROUP BY customer_id, product_id, location
HAVING faulty > 0
