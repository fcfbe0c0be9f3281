WITH recent AS (
    SELECT product_id, tread_depth_32nds AS depth, epoch_us(reading_ts - TIMESTAMP '2024-10-03') / 86400e6 AS days
    FROM tire_telemetry
    WHERE reading_ts::DATE BETWEEN '2024-10-03' AND '2024-12-31' AND tread_depth_32nds IS NOT NULL
),
rates AS (
    SELECT
        model_name, count(depth) AS readings,
        CASE WHEN count(DISTINCT days) > 1 THEN -regr_slope(depth, days) END AS wear_per_day
    FROM products
    LEFT JOIN recent USING (product_id)
    GROUP BY model_name
),
scores AS (
    SELECT
        *,
        CASE WHEN count(DISTINCT round(wear_per_day, 10)) OVER () > 1
            THEN (wear_per_day - avg(wear_per_day) OVER ()) / stddev_samp(wear_per_day) OVER ()
        END AS z_score
    FROM rates
)
SELECT *, coalesce(z_score > 2, false) AS abnormal FROM scores
