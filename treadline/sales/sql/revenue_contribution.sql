WITH by_store AS (
    SELECT store_id, region, coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS revenue
    FROM sales_order_items
    JOIN sales_orders USING (order_id)
    JOIN calendar ON date_key = order_date
    LEFT JOIN stores USING (store_id)
    WHERE year = 2024
    GROUP BY ALL
),
by_region AS (SELECT region, sum(revenue)::DECIMAL(22, 2) AS revenue FROM by_store GROUP BY region)
SELECT
    store_id, s.region,
    s.revenue AS store_revenue,
    s.revenue::DOUBLE / (SELECT nullif(sum(revenue), 0)::DOUBLE FROM by_store) AS store_share,
    (SELECT 1 + count(*) FROM by_store WHERE revenue > s.revenue)::INT AS store_rank,
    r.revenue AS region_revenue,
    r.revenue::DOUBLE / (SELECT nullif(sum(revenue), 0)::DOUBLE FROM by_store) AS region_share,
    (SELECT 1 + count(*) FROM by_region WHERE revenue > r.revenue)::INT AS region_rank
FROM by_store AS s
JOIN by_region AS r ON s.region IS NOT DISTINCT FROM r.region
