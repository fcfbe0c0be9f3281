WITH subjects AS (
    SELECT customer_id, product_id, category, min(order_date) AS started
    FROM sales_order_items
    JOIN sales_orders USING (order_id)
    JOIN products USING (product_id)
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
    HAVING started <= DATE '2024-01-01'
),
followed AS (
    SELECT
        category,
        EXISTS (
            FROM service_events
            WHERE customer_id = s.customer_id AND product_id = s.product_id
                AND service_type = 'Rotation' AND service_date - started BETWEEN 0 AND 180
        ) AS rotated,
        EXISTS (
            FROM warranty_claims
            WHERE customer_id = s.customer_id AND product_id = s.product_id
                AND claim_date - started BETWEEN 181 AND 365
        ) AS has_claimed
    FROM subjects AS s
)
SELECT
    category, rotated, count(*) AS subjects, count(*) FILTER (has_claimed) AS claimed,
    claimed / count(*) AS claim_share
FROM followed
GROUP BY category, rotated
