SELECT order_id, date_key, TRY_CAST(unit_price * 1.27 AS DECIMAL(10, 2)) AS unit_price_usd,
    coalesce(discount, 0.00) AS discount, TRY_CAST(gross AS DECIMAL(14, 2)) AS gross_revenue,
    TRY_CAST(net AS DECIMAL(14, 2)) AS net_revenue,
    CASE WHEN length(order_id) > 50 OR length(status) > 50 THEN 'too_long'
         WHEN customer_sk IS NULL OR product_sk IS NULL OR warehouse_sk IS NULL THEN 'missing_key'
         WHEN date_key IS NULL THEN 'bad_date'
         WHEN unit_price_usd IS NULL OR gross_revenue IS NULL OR net_revenue IS NULL
             THEN 'overflow' END AS reject_reason
FROM current_orders LEFT JOIN customers USING (customer_id)
LEFT JOIN products USING (product_id) LEFT JOIN warehouses USING (warehouse_id)
