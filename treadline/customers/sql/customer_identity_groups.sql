WITH RECURSIVE contacts AS (
    SELECT
        customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email,
        regexp_replace(phone, '[^0-9]', '', 'g') AS phone
    FROM customers
),
links (account, other) AS (
    SELECT a.customer_id, b.customer_id FROM contacts AS a JOIN contacts AS b USING (email) WHERE email <> ''
    UNION
    SELECT a.customer_id, b.customer_id FROM contacts AS a JOIN contacts AS b USING (phone) WHERE trim(phone, '0') <> ''
),
reached (customer_id, account) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT customer_id, other FROM reached JOIN links USING (account)
)
SELECT customer_id, min(account) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
