WITH months AS (
    SELECT category, year, month, coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS sales_revenue
    FROM sales_order_items
    JOIN sales_orders USING (order_id)
    JOIN products USING (product_id)
    JOIN calendar ON date_key = order_date
    GROUP BY ALL
)
SELECT
    m.*,
    (sum(m.sales_revenue) OVER (PARTITION BY m.category, m.year ORDER BY m.month))::DECIMAL(22, 2) AS year_to_date,
    p.sales_revenue AS prior_year_revenue,
    (m.sales_revenue - p.sales_revenue)::DOUBLE / nullif(p.sales_revenue, 0)::DOUBLE AS growth
FROM months AS m
LEFT JOIN months AS p ON p.category IS NOT DISTINCT FROM m.category AND p.year = m.year - 1 AND p.month = m.month
