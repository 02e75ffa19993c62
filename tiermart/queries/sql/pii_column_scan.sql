WITH texts AS (
    SELECT 'order_events' AS table_name, column_name, x FROM order_events
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (order_id, customer_id, product_id, warehouse_id,
        order_date, delivery_date, currency, order_status, order_note))
    UNION ALL
    SELECT 'crm_customers', column_name, x FROM crm_customers UNPIVOT INCLUDE NULLS
        (x FOR column_name IN (customer_id, customer_name, email, phone, city, loyalty_tier))
    UNION ALL
    SELECT 'customer_dim_stored', column_name, x FROM customer_dim_stored UNPIVOT INCLUDE NULLS
        (x FOR column_name IN (customer_id, customer_name, email, city, loyalty_tier))
    UNION ALL
    SELECT 'product_catalogue', column_name, x FROM product_catalogue UNPIVOT INCLUDE NULLS
        (x FOR column_name IN (product_id, product_name, category, sub_category))
),
searched AS (
    SELECT table_name, column_name, unnest(['email', 'phone', 'card', 'ipv4']) AS pii_type, unnest([
        regexp_matches(x, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'),
        regexp_matches(x, '(\+?[0-9]{1,3}[ .-])?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}'),
        regexp_matches(x, '[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}'),
        regexp_matches(x, '[0-9]{1,3}(\.[0-9]{1,3}){3}')]) AS matches
    FROM texts
)
SELECT table_name, column_name, pii_type, count(matches) AS values_checked,
    count(*) FILTER (matches) AS values_matched,
    values_matched / nullif(values_checked, 0) AS match_rate, values_matched > 0 AS has_pii
FROM (
    SELECT table_name, column_name, unnest(['email', 'phone', 'card', 'ipv4']) AS pii_type
    FROM information_schema.columns
    WHERE data_type = 'VARCHAR' AND table_name IN
        ('order_events', 'crm_customers', 'customer_dim_stored', 'product_catalogue')
)
LEFT JOIN searched USING (table_name, column_name, pii_type)
GROUP BY table_name, column_name, pii_type
