WITH counted AS (
    SELECT
        product_id, model_name, category,
        (SELECT count(*) FROM warranty_claims AS w WHERE w.product_id = p.product_id) AS claim_count,
        (
            SELECT count(*) FROM sales_orders
            WHERE order_id IN (SELECT order_id FROM sales_order_items AS i WHERE i.product_id = p.product_id)
        ) AS orders
    FROM products AS p
),
rated AS (
    SELECT
        *,
        if(orders = 0, 0, (100000 * nullif(claim_count, 0) // orders + 5) // 10 * 0.01)::DECIMAL(22, 2)
            AS claim_rate_pct
    FROM counted
)
SELECT * EXCLUDE (product_id) FROM rated ORDER BY claim_rate_pct DESC NULLS LAST, product_id
