WITH winners AS (
    SELECT * FROM order_item_changes
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_ts DESC, change_id DESC) = 1
),
merged AS (
    SELECT order_id, line_total FROM sales_order_items ANTI JOIN winners USING (order_item_id)
    UNION ALL
    SELECT order_id, line_total FROM winners WHERE change_type <> 'delete'
),
summed AS (
    SELECT order_id, count(*) AS line_count, sum(line_total)::DECIMAL(12, 2) AS gross,
        gross - round(gross * 0.05, 2) AS net
    FROM merged
    GROUP BY order_id
),
objects AS (
    SELECT
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc,
        doc ->> 'customer_id' AS customer_id, doc ->> 'signup_date' AS signup
    FROM customer_feed
),
accounts AS (
    SELECT customer_id FROM customers
    UNION
    SELECT customer_id FROM objects
    WHERE signup IS NULL OR (signup = try_cast(signup AS DATE)::VARCHAR AND length(signup) = 10)
),
split AS (
    SELECT [nullif(field, '') FOR field IN string_split(line_text, ',')] AS f FROM telemetry_lines
),
readings AS (
    SELECT telemetry_id FROM tire_telemetry
    UNION
    SELECT f[1] FROM split
    WHERE len(f) = 11 AND f[1] <> 'telemetry_id'
        AND (f[4] IS NULL OR (f[4] = try_cast(f[4] AS TIMESTAMP)::VARCHAR AND length(f[4]) = 19))
        AND (f[5] IS NULL OR (regexp_full_match(f[5], '-?[0-9]+') AND try_cast(f[5] AS INT) IS NOT NULL))
        AND list_bool_and([
            x IS NULL OR (
                regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')
                AND coalesce(abs(try_cast(x AS DECIMAL(18, 2))) < 10000, false)
            )
            FOR x IN [f[6], f[7], f[9], f[10]]
        ])
),
totals (table_name, "rows", amount) AS (
    SELECT 'sales_orders', count(*), sum(if(line_count IS NULL, total, round(net * 1.07 + 9.99, 2)))
    FROM sales_orders LEFT JOIN summed USING (order_id)
    UNION ALL SELECT 'sales_order_items', count(*), sum(line_total) FROM merged
    UNION ALL SELECT 'customers', count(customer_id), NULL FROM accounts
    UNION ALL SELECT 'tire_telemetry', count(*), NULL FROM readings
)
SELECT table_name, "rows", amount::DECIMAL(22, 2) AS amount FROM totals
