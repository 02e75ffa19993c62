SELECT warehouse_id, month_start, n AS delivered_orders, list_avg(waits) AS mean_days,
    waits[(n + 1) // 2] AS median_days, waits[(95 * n + 99) // 100] AS p95_days
FROM (
    SELECT warehouse_id, month_start, count(*) AS n,
        list_sort(list(CAST(delivery_day - order_day AS INTEGER))) AS waits
    FROM dated_orders WHERE delivery_day BETWEEN order_day AND DATE '2030-12-31' GROUP BY ALL
)
