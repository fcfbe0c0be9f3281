WITH running AS (
    SELECT
        order_item_id, order_id, product_id,
        coalesce(line_total, 0) AS amount,
        (sum(amount) OVER (PARTITION BY order_id ORDER BY order_item_id))::DECIMAL(22, 2) AS through,
        through - amount AS earlier
    FROM sales_order_items
    JOIN sales_orders USING (order_id)
)
SELECT
    order_item_id, order_id, product_id,
    (round(through * 0.05, 2) - round(earlier * 0.05, 2))::DECIMAL(12, 2) AS line_discount,
    (
        round((through - round(through * 0.05, 2)) * 0.07, 2) - round((earlier - round(earlier * 0.05, 2)) * 0.07, 2)
    )::DECIMAL(12, 2) AS line_tax,
    (amount - line_discount)::DECIMAL(12, 2) AS net_revenue
FROM running
