SELECT
    customer_id, product_id, location, max(reading_ts) AS last_reading_ts,
    last(tread_depth_32nds ORDER BY reading_ts, telemetry_id) FILTER (tread_depth_32nds IS NOT NULL)
        AS tread_depth_32nds,
    last(tire_pressure_psi ORDER BY reading_ts, telemetry_id) FILTER (tire_pressure_psi IS NOT NULL)
        AS tire_pressure_psi
FROM tire_telemetry
WHERE COLUMNS(['customer_id', 'product_id', 'location', 'reading_ts']) IS NOT NULL
GROUP BY customer_id, product_id, location
