WITH objects AS (
    SELECT DISTINCT
        feed_id, changed_ts,
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM customer_feed
),
records AS (
    SELECT
        feed_id, changed_ts,
        CASE
            WHEN doc IS NULL THEN 'malformed'
            WHEN (doc ->> 'customer_id') IS NULL THEN 'missing_key'
            WHEN (doc ->> 'signup_date') IS DISTINCT FROM try_cast(doc ->> 'signup_date' AS DATE)::VARCHAR
                OR length(doc ->> 'signup_date') <> 10 THEN 'bad_value'
            ELSE 'accepted'
        END AS outcome,
        doc ->> 'customer_id' AS customer_id,
        doc ->> 'first_name' AS first_name,
        doc ->> 'last_name' AS last_name,
        doc ->> 'email' AS email,
        doc ->> 'phone' AS phone,
        doc ->> 'loyalty_tier' AS loyalty_tier,
        doc ->> 'segment' AS segment,
        doc ->> 'home_zip' AS home_zip,
        doc ->> 'home_state' AS home_state,
        if(json_exists(doc, 'home_country'), doc ->> 'home_country', 'US') AS home_country,
        try_cast(doc ->> 'signup_date' AS DATE) AS signup_date
    FROM objects
)
SELECT * EXCLUDE (changed_ts) FROM records WHERE outcome = 'accepted'
UNION ALL BY NAME
SELECT feed_id, outcome FROM records WHERE outcome <> 'accepted'
