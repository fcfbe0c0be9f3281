WITH depths AS (
    SELECT *, (avg(tread_depth_32nds) OVER (PARTITION BY model_name))::DOUBLE AS model_mean
    FROM tire_telemetry
    JOIN products USING (product_id)
    WHERE reading_ts IS NOT NULL AND tread_depth_32nds IS NOT NULL
)
SELECT
    model_name, month(reading_ts)::INT AS month_of_year, count(*) AS readings,
    avg(tread_depth_32nds)::DOUBLE AS avg_tread_depth_32nds,
    any_value(model_mean) AS model_avg_32nds,
    avg_tread_depth_32nds - model_avg_32nds AS difference_32nds
FROM depths
GROUP BY model_name, month_of_year
