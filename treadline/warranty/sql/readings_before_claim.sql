SELECT
    claim_id,
    count(telemetry_id) AS readings,
    count(*) FILTER (tire_pressure_psi < 28) AS low_pressure_readings,
    avg(tire_pressure_psi)::DOUBLE AS avg_pressure_psi,
    last(tread_depth_32nds ORDER BY reading_ts, telemetry_id) FILTER (tread_depth_32nds IS NOT NULL)
        AS last_tread_depth_32nds
FROM warranty_claims AS w
LEFT JOIN (SELECT DISTINCT * FROM tire_telemetry) AS t
    ON t.customer_id = w.customer_id AND t.product_id = w.product_id
    AND reading_ts::DATE >= claim_date - 90 AND reading_ts::DATE < claim_date
GROUP BY claim_id
