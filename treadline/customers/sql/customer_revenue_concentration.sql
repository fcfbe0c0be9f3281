WITH buyers AS (
    SELECT customer_id, coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS sales_revenue
    FROM sales_order_items
    JOIN sales_orders USING (order_id)
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER ranking AS position,
    (sum(sales_revenue) OVER ranking)::DECIMAL(22, 2) AS running_revenue,
    running_revenue::DOUBLE / nullif(sum(sales_revenue) OVER (), 0)::DOUBLE AS running_share
FROM buyers
WINDOW ranking AS (ORDER BY sales_revenue DESC, customer_id)
