SELECT warehouse_sk, warehouse_id, warehouse_name, city, region, country,
    coalesce(is_active, true) AS is_active
FROM warehouses
