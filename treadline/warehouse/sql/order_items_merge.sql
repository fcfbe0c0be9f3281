WITH winners AS (
    SELECT * FROM order_item_changes
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_ts DESC, change_id DESC) = 1
),
merged AS (
    SELECT *, NULL::BIGINT AS change_id FROM sales_order_items ANTI JOIN winners USING (order_item_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_ts, change_type) FROM winners WHERE change_type <> 'delete'
)
SELECT * FROM merged
