WITH sales AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM sales_order_items
    JOIN sales_orders USING (order_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
SELECT
    cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS sales_revenue
FROM sales
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
