WITH running AS (
    SELECT customer_id, order_day, sum(net) OVER w AS so_far, count(*) OVER w AS orders_so_far
    FROM dated_orders WINDOW w AS (PARTITION BY customer_id ORDER BY order_day)
)
SELECT customer_id, clv_bucket, order_day AS reached_date, CAST(so_far AS DOUBLE) AS running_value,
    orders_so_far
FROM running
JOIN (VALUES ('Silver', 1000), ('Gold', 5000), ('Platinum', 10000)) t(clv_bucket, threshold)
    ON so_far >= threshold
QUALIFY row_number() OVER (PARTITION BY customer_id, clv_bucket ORDER BY order_day) = 1
