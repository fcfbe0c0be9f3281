SELECT claim_id, order_id, store_id, order_date, (claim_date - order_date)::INT AS days_since_purchase
FROM warranty_claims AS w
LEFT JOIN (SELECT * FROM sales_order_items JOIN sales_orders USING (order_id)) AS s
    ON s.customer_id = w.customer_id AND s.product_id = w.product_id AND order_date <= claim_date
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY order_date DESC, order_id DESC) = 1
