WITH subjects AS (
    SELECT customer_id, product_id, category, min(order_date) AS started
    FROM sales_order_items
    JOIN sales_orders USING (order_id)
    JOIN products USING (product_id)
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
    HAVING started <= DATE '2024-12-31'
),
lives AS (
    SELECT category, failed, (coalesce(failed, DATE '2024-12-31') - started)::INT AS age_days
    FROM subjects AS s, LATERAL (
        SELECT min(claim_date) AS failed FROM warranty_claims
        WHERE customer_id = s.customer_id AND product_id = s.product_id
            AND claim_date BETWEEN started AND DATE '2024-12-31'
    )
),
steps AS (
    SELECT
        category, age_days,
        (SELECT count(*) FROM lives WHERE category IS NOT DISTINCT FROM f.category AND age_days >= f.age_days)
            AS at_risk,
        count(*) AS failures
    FROM lives AS f
    WHERE failed IS NOT NULL
    GROUP BY category, age_days
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY category ORDER BY age_days) AS survival FROM steps
