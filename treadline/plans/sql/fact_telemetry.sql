SELECT
    telemetry_id, customer_id, product_id, reading_ts, reading_ts::DATE AS reading_date,
    * EXCLUDE (telemetry_id, customer_id, product_id, reading_ts)
FROM tire_telemetry
