WITH tire_sets AS (
    SELECT
        avg((tire_pressure_psi * 100)::BIGINT) AS pressure,
        (
            SELECT count(*) FROM warranty_claims AS w
            WHERE w.customer_id = t.customer_id AND w.product_id = t.product_id
        ) AS claims
    FROM tire_telemetry AS t
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND tire_pressure_psi IS NOT NULL
    GROUP BY customer_id, product_id
)
SELECT
    count(*) AS pairs,
    CASE WHEN count(DISTINCT pressure) > 1 AND count(DISTINCT claims) > 1 THEN corr(pressure, claims) END
        AS correlation
FROM tire_sets
