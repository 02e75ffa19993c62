WITH failures AS (
    SELECT count(*) AS rows_checked,
        count(*) - count(order_id) AS null_order_id,
        count(*) - count(customer_id) AS null_customer_id,
        count(*) - count(order_date) AS null_order_date,
        count(*) - count(product_id) AS null_product_id,
        count(*) - count(quantity) AS null_quantity,
        count(*) - count(unit_price) AS null_unit_price,
        count(*) FILTER (NOT valid) AS missing_mandatory_field,
        count(*) - count(discount) AS null_discount,
        count(*) - count(order_status) AS null_order_status,
        count(order_date) - count(order_day) AS bad_order_date,
        count(delivery_date) - count(delivery_day) AS bad_delivery_date
    FROM checked_events
)
SELECT rule_name, rows_checked, rows_failed, rows_failed / nullif(rows_checked, 0) AS failure_rate,
    rows_failed > 0 AS alert
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME rule_name VALUE rows_failed)
