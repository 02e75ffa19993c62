SELECT load_date, order_id, event_id, quantity, status AS order_status
FROM (VALUES (DATE '2023-12-01', DATE '2023-12-08'), (DATE '2024-01-01', DATE '2024-01-01'))
    t(load_date, cut_off)
JOIN ranked_events ON landed_at < cut_off
QUALIFY age = min(age) OVER (PARTITION BY load_date, order_id)
