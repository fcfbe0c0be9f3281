WITH sales AS (
    FROM sales_order_items JOIN sales_orders USING (order_id)
),
declared (name, table_name, column_name, parent_table, parent_column) AS (
    VALUES
        ('fact_sales_key', 'fact_sales', 'order_item_id', NULL, NULL),
        ('dim_product_key', 'dim_product', 'product_id', NULL, NULL),
        ('dim_store_key', 'dim_store', 'store_id', NULL, NULL),
        ('dim_date_key', 'dim_date', 'date_key', NULL, NULL),
        ('fact_to_product', 'fact_sales', 'product_id', 'dim_product', 'product_id'),
        ('fact_to_store', 'fact_sales', 'store_id', 'dim_store', 'store_id'),
        ('fact_to_date', 'fact_sales', 'order_date', 'dim_date', 'date_key')
),
cells (name, value) AS (
    SELECT 'fact_sales_key', order_item_id FROM sales
    UNION ALL SELECT 'dim_product_key', product_id FROM products
    UNION ALL SELECT 'dim_store_key', store_id FROM stores
    UNION ALL SELECT 'dim_date_key', date_key::VARCHAR FROM calendar
    UNION ALL SELECT 'fact_to_product', product_id FROM sales
    UNION ALL SELECT 'fact_to_store', store_id FROM sales
    UNION ALL SELECT 'fact_to_date', order_date::VARCHAR FROM sales
),
singles AS (
    SELECT name, value FROM cells GROUP BY ALL HAVING count(*) = 1
)
SELECT
    d.name, if(parent_table IS NULL, 'primary_key', 'many_to_one') AS kind, table_name, column_name, parent_table,
    parent_column, count(c.name) AS "rows", count(s.name) AS resolved_rows
FROM declared AS d
LEFT JOIN cells AS c ON c.name = d.name
LEFT JOIN singles AS s ON s.name = coalesce(parent_table, table_name) || '_key' AND s.value = c.value
GROUP BY ALL
