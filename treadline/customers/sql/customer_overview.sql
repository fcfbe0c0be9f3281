SELECT
    customer_id, segment, loyalty_tier,
    coalesce(revenue, 0)::DECIMAL(22, 2) AS sales_revenue, orders_count, first_order_date, last_order_date,
    claim_count, coalesce(paid, 0)::DECIMAL(22, 2) AS reimbursed,
    visits, last_service_date, readings, last_reading_ts
FROM
    customers AS c,
    LATERAL (
        SELECT
            sum(line_total) AS revenue, count(DISTINCT order_id) AS orders_count,
            min(order_date) AS first_order_date, max(order_date) AS last_order_date
        FROM sales_order_items JOIN sales_orders USING (order_id) WHERE customer_id = c.customer_id
    ),
    LATERAL (
        SELECT count(*) AS claim_count, sum(reimbursed_amount) AS paid
        FROM warranty_claims WHERE customer_id = c.customer_id
    ),
    LATERAL (
        SELECT count(DISTINCT service_id) AS visits, max(service_date) AS last_service_date
        FROM service_events WHERE customer_id = c.customer_id
    ),
    LATERAL (
        SELECT count(DISTINCT telemetry_id) AS readings, max(reading_ts) AS last_reading_ts
        FROM tire_telemetry WHERE customer_id = c.customer_id
    )
