WITH latest AS (
    SELECT * FROM tire_telemetry
    WHERE COLUMNS(['customer_id', 'product_id', 'reading_ts', 'tread_depth_32nds']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, product_id, location ORDER BY reading_ts DESC, telemetry_id DESC
    ) = 1
)
SELECT
    customer_id, product_id,
    max(tread_depth_32nds) FILTER (location = 'front_left') AS front_left,
    max(tread_depth_32nds) FILTER (location = 'front_right') AS front_right,
    max(tread_depth_32nds) FILTER (location = 'rear_left') AS rear_left,
    max(tread_depth_32nds) FILTER (location = 'rear_right') AS rear_right,
    (CASE WHEN count(*) = 4 THEN max(tread_depth_32nds) - min(tread_depth_32nds) END)::DECIMAL(7, 2) AS spread_32nds,
    (
        SELECT max(service_date) FROM service_events
        WHERE customer_id = latest.customer_id AND product_id = latest.product_id AND service_type = 'Rotation'
    ) AS last_rotation_date
FROM latest
WHERE location IN ('front_left', 'front_right', 'rear_left', 'rear_right')
GROUP BY customer_id, product_id
