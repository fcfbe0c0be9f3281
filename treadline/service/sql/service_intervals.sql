WITH gaps AS (
    SELECT
        customer_id, service_type,
        service_date - lag(service_date) OVER (
            PARTITION BY customer_id, product_id, service_type ORDER BY service_date
        ) AS days
    FROM service_events
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND service_date IS NOT NULL
),
sorted AS (
    SELECT service_type, segment, count(*) AS intervals, avg(days) AS avg_days, list(days ORDER BY days) AS lengths
    FROM gaps
    LEFT JOIN customers USING (customer_id)
    WHERE days > 0
    GROUP BY ALL
)
SELECT
    service_type, segment, intervals, avg_days,
    lengths[(intervals + 1) // 2]::INT AS median_days,
    lengths[(intervals * 9 + 9) // 10]::INT AS p90_days
FROM sorted
