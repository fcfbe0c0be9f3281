WITH readings AS (
    SELECT customer_id, product_id, location, reading_ts AS ts, arg_max(tread_depth_32nds, telemetry_id) AS depth
    FROM tire_telemetry JOIN calendar ON date_key = reading_ts::DATE
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND location IS NOT NULL
        AND tread_depth_32nds > 0 AND tread_depth_32nds <= 20
    GROUP BY ALL
),
months AS (
    SELECT
        customer_id, product_id, location,
        unnest(generate_series(date_trunc('month', min(ts))::TIMESTAMP, max(ts), INTERVAL 1 MONTH)) AS month
    FROM readings
    GROUP BY customer_id, product_id, location
)
SELECT
    m.*, b.ts AS before_ts, a.ts AS after_ts,
    CASE
        WHEN a.ts = b.ts OR a.depth > b.depth + 2 THEN b.depth::DOUBLE
        ELSE b.depth + (a.depth - b.depth) * ((epoch_us(m.month) - epoch_us(b.ts)) / (epoch_us(a.ts) - epoch_us(b.ts)))
    END AS tread_depth_32nds
FROM months AS m
ASOF JOIN readings AS b
    ON b.customer_id = m.customer_id AND b.product_id = m.product_id AND b.location = m.location AND m.month >= b.ts
ASOF JOIN readings AS a
    ON a.customer_id = m.customer_id AND a.product_id = m.product_id AND a.location = m.location AND m.month <= a.ts
