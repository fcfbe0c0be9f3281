WITH objects AS (
    SELECT
        feed_id, changed_ts,
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc,
        doc ->> 'customer_id' AS customer_id, doc ->> 'signup_date' AS signup
    FROM customer_feed
),
states AS (
    SELECT customer_id, NULL::TIMESTAMP AS valid_from, loyalty_tier, segment, home_state FROM customers
    UNION ALL
    SELECT customer_id, changed_ts, doc ->> 'loyalty_tier', doc ->> 'segment', doc ->> 'home_state'
    FROM objects
    WHERE customer_id IS NOT NULL
        AND (signup IS NULL OR (signup = try_cast(signup AS DATE)::VARCHAR AND length(signup) = 10))
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_ts ORDER BY feed_id DESC) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY [loyalty_tier, segment, home_state] IS DISTINCT FROM
        lag([loyalty_tier, segment, home_state]) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
),
versions AS (
    SELECT
        customer_id, (row_number() OVER in_time)::INT AS version_no, loyalty_tier, segment, home_state, valid_from,
        lead(valid_from) OVER in_time AS valid_to
    FROM changes
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT v.*, coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS sales_revenue
FROM versions AS v
LEFT JOIN (FROM sales_order_items JOIN sales_orders USING (order_id)) AS s
    ON s.customer_id = v.customer_id
    AND order_date >= coalesce(valid_from, '-infinity') AND order_date < coalesce(valid_to, 'infinity')
GROUP BY ALL
