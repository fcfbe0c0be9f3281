WITH centered AS (
    SELECT
        telemetry_id, customer_id, product_id, tire_pressure_psi,
        quantile_disc(tire_pressure_psi, 0.5) OVER (PARTITION BY product_id) AS median_psi
    FROM (SELECT DISTINCT * FROM tire_telemetry)
    WHERE product_id IS NOT NULL AND tire_pressure_psi IS NOT NULL
)
SELECT
    *,
    (quantile_disc(abs(tire_pressure_psi - median_psi), 0.5) OVER (PARTITION BY product_id))::DECIMAL(7, 2) AS mad_psi
FROM centered
QUALIFY abs(tire_pressure_psi - median_psi) > 5 * mad_psi
