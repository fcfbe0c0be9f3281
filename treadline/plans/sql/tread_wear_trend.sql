SELECT
    model_name, category, date_trunc('month', reading_ts)::TIMESTAMP AS month,
    avg(tread_depth_32nds)::DOUBLE AS avg_tread_depth_32nds
FROM tire_telemetry
JOIN products USING (product_id)
GROUP BY ALL
