WITH winners AS (
    SELECT * FROM order_item_changes
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_ts DESC, change_id DESC) = 1
),
merged AS (
    SELECT *, NULL::BIGINT AS change_id FROM sales_order_items ANTI JOIN winners USING (order_item_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_ts, change_type) FROM winners WHERE change_type <> 'delete'
),
both_states AS (
    SELECT order_id, product_id, line_total AS earlier, NULL AS later FROM sales_order_items
    UNION ALL SELECT order_id, product_id, NULL, line_total FROM merged
)
SELECT
    year, month, category,
    coalesce(sum(earlier), 0)::DECIMAL(22, 2) AS revenue_before,
    coalesce(sum(later), 0)::DECIMAL(22, 2) AS revenue_after,
    (revenue_after - revenue_before)::DECIMAL(22, 2) AS revenue_change
FROM both_states
JOIN sales_orders USING (order_id)
JOIN products USING (product_id)
JOIN calendar ON date_key = order_date
GROUP BY year, month, category
