SELECT *, 'missing_mandatory_field' AS quarantine_reason,
    concat_ws(',',
        if(order_id IS NULL, 'order_id', NULL), if(customer_id IS NULL, 'customer_id', NULL),
        if(order_date IS NULL, 'order_date', NULL), if(product_id IS NULL, 'product_id', NULL),
        if(quantity IS NULL, 'quantity', NULL), if(unit_price IS NULL, 'unit_price', NULL)
    ) AS missing_fields,
    TIMESTAMP '2024-01-01' AS quarantine_ts
FROM order_events WHERE missing_fields <> ''
