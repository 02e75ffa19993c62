WITH ranked AS (
    SELECT *, rank() OVER (
        PARTITION BY order_id ORDER BY order_updated_at DESC NULLS LAST, event_id DESC) AS age
    FROM checked_events WHERE order_id IS NOT NULL
)
SELECT order_id, count(DISTINCT event_id) FILTER (NOT valid) AS quarantined_events,
    count(DISTINCT event_id) FILTER (valid) AS valid_events,
    arg_min(event_id, age) FILTER (valid) AS silver_event_id,
    CASE WHEN valid_events = 0 THEN 'lost' WHEN bool_or(valid AND age = 1) THEN 'recovered'
         ELSE 'stale' END AS recovery_state
FROM ranked GROUP BY order_id HAVING quarantined_events > 0
