-- Estimated: orders_estimate, customers_estimate
SELECT category, period, count(*) AS event_rows, count(DISTINCT order_id) AS orders_estimate,
    count(DISTINCT customer_id) AS customers_estimate
FROM (SELECT order_id, customer_id, product_id, unnest([order_date[:7], 'all']) AS period
      FROM checked_events WHERE valid AND order_day IS NOT NULL)
LEFT JOIN products USING (product_id) GROUP BY ALL
