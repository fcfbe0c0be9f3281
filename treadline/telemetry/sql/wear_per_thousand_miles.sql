WITH changes AS (
    SELECT *, lag(tread_depth_32nds) OVER wheel - tread_depth_32nds AS loss
    FROM (SELECT DISTINCT * FROM tire_telemetry)
    WHERE COLUMNS(['customer_id', 'product_id', 'location', 'reading_ts', 'tread_depth_32nds']) IS NOT NULL
    WINDOW wheel AS (PARTITION BY customer_id, product_id, location ORDER BY reading_ts, telemetry_id)
)
SELECT
    model_name, road_condition, count(*) AS steps, sum(miles)::BIGINT AS miles,
    sum(loss)::DECIMAL(22, 2) AS tread_lost_32nds,
    1000 * sum(loss)::DOUBLE / sum(miles) AS wear_per_1000_miles
FROM changes
JOIN products USING (product_id)
WHERE miles > 0 AND loss BETWEEN -2 AND 2
GROUP BY model_name, road_condition
