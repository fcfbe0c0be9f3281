WITH placed AS (
    SELECT order_id, status, row_number() OVER (ORDER BY order_id) AS place FROM sales_orders
),
slots AS (
    SELECT order_id, unnest(range(1 + place % 6)) AS slot FROM placed WHERE status IS DISTINCT FROM 'Cancelled'
)
SELECT
    printf('ITM-%010d', row_number() OVER (ORDER BY order_id, slot)) AS order_item_id,
    order_id,
    printf('PRD-%04d', 1 + ('0x' || md5(printf('%s-%d', order_id, slot))[:15])::BIGINT % 40) AS product_id,
    (1 + ('0x' || md5(printf('%s-q-%d', order_id, slot))[:15])::BIGINT % 4)::INT AS quantity,
    (80 + ('0x' || md5(printf('%s-p-%d', order_id, slot))[:15])::BIGINT % 180)::DECIMAL(12, 2) AS unit_price,
    (quantity * unit_price)::DECIMAL(12, 2) AS line_total
FROM slots
