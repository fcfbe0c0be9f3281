SELECT
    product_id, model_name, category,
    coalesce(revenue, 0)::DECIMAL(22, 2) AS sales_revenue, coalesce(units, 0)::BIGINT AS quantity_sold, orders_count,
    claim_count, coalesce(paid, 0)::DECIMAL(22, 2) AS reimbursed, visits, readings, avg_pressure_psi,
    reimbursed::DOUBLE / nullif(sales_revenue, 0)::DOUBLE AS warranty_cost_share
FROM
    products AS p,
    LATERAL (
        SELECT sum(line_total) AS revenue, sum(quantity) AS units, count(DISTINCT order_id) AS orders_count
        FROM sales_order_items JOIN sales_orders USING (order_id) WHERE product_id = p.product_id
    ),
    LATERAL (
        SELECT count(*) AS claim_count, sum(reimbursed_amount) AS paid
        FROM warranty_claims WHERE product_id = p.product_id
    ),
    LATERAL (SELECT count(DISTINCT service_id) AS visits FROM service_events WHERE product_id = p.product_id),
    LATERAL (
        SELECT count(*) AS readings, avg(tire_pressure_psi)::DOUBLE AS avg_pressure_psi
        FROM (SELECT DISTINCT * FROM tire_telemetry) WHERE product_id = p.product_id
    )
