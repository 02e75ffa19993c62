WITH kept AS (
    SELECT * FROM (
        SELECT DISTINCT order_id, order_status, order_updated_at, event_id FROM order_events
        WHERE order_id IS NOT NULL AND order_status IS NOT NULL AND order_updated_at IS NOT NULL
    )
    QUALIFY order_status IS DISTINCT FROM
        lag(order_status) OVER (PARTITION BY order_id ORDER BY order_updated_at, event_id)
),
moves AS (
    SELECT order_id, order_status AS from_status, lead(order_status) OVER w AS to_status,
        (epoch_us(lead(order_updated_at) OVER w) - epoch_us(order_updated_at)) / 3.6e9 AS took
    FROM kept WINDOW w AS (PARTITION BY order_id ORDER BY order_updated_at, event_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
    avg(took) AS mean_hours, max(took) AS max_hours
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL
