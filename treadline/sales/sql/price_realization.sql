SELECT
    model_name, store_type,
    sum(quantity)::BIGINT AS units,
    sum(quantity * msrp::DECIMAL(22, 2))::DECIMAL(22, 2) AS list_value,
    sum(quantity * unit_price::DECIMAL(22, 2))::DECIMAL(22, 2) AS charged_value,
    charged_value::DOUBLE / list_value::DOUBLE AS realization,
    sum(if(unit_price < msrp, quantity, 0))::BIGINT AS units_below_list
FROM sales_order_items
JOIN sales_orders USING (order_id)
JOIN products USING (product_id)
LEFT JOIN stores USING (store_id)
WHERE quantity > 0 AND unit_price IS NOT NULL AND msrp > 0
GROUP BY model_name, store_type
