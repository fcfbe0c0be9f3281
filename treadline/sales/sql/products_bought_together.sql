WITH members AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders
    FROM sales_order_items
    JOIN sales_orders USING (order_id)
    WHERE product_id IS NOT NULL
    GROUP BY order_id, product_id
)
SELECT
    a.product_id AS product_a, b.product_id AS product_b,
    count(*) AS orders_both, a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.orders * b.orders) AS lift
FROM members AS a
JOIN members AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 2
