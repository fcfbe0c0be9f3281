WITH points AS (
    SELECT *, reading_ts::DATE - DATE '2024-12-31' AS days
    FROM (SELECT DISTINCT * FROM tire_telemetry)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND location IS NOT NULL
        AND year(reading_ts) = 2024 AND tread_depth_32nds > 0 AND tread_depth_32nds <= 20
)
SELECT
    customer_id, product_id, location, count(*) AS readings,
    -regr_slope(tread_depth_32nds, days) AS wear_per_day,
    regr_intercept(tread_depth_32nds, days) AS depth_now_32nds,
    CASE WHEN round(wear_per_day, 6) >= 0.0001 THEN greatest((depth_now_32nds - 2) / wear_per_day, 0) END AS days_left
FROM points
GROUP BY customer_id, product_id, location
HAVING count(DISTINCT days) >= 3
