WITH merged AS (
    SELECT order_id,
        arg_min(event_id, age) FILTER (landed_at < DATE '2023-12-01') AS previous_event_id,
        bool_or(landed_at >= DATE '2023-12-01') AS in_batch
    FROM ranked_events GROUP BY order_id
)
SELECT order_id, event_id, customer_id, quantity, status AS order_status, order_updated_at,
    previous_event_id,
    CASE WHEN previous_event_id IS NULL THEN 'inserted'
         WHEN previous_event_id <> event_id THEN 'updated'
         WHEN in_batch THEN 'ignored' ELSE 'untouched' END AS merge_action
FROM current_orders JOIN merged USING (order_id)
