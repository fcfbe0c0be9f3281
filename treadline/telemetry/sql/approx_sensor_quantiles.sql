WITH measured AS (
    UNPIVOT (SELECT model_name, tire_pressure_psi, tread_depth_32nds FROM tire_telemetry JOIN products USING (product_id))
    ON tire_pressure_psi, tread_depth_32nds INTO NAME measure VALUE x
),
sorted AS (SELECT model_name, measure, count(*) AS readings, list(x ORDER BY x) AS xs FROM measured GROUP BY ALL)
SELECT
    model_name, measure, readings,
    xs[(readings * 5 + 99) // 100] AS p05,
    xs[(readings * 50 + 99) // 100] AS p50,
    xs[(readings * 95 + 99) // 100] AS p95
FROM sorted
