SELECT date_trunc('hour', coalesce(order_updated_at, landed_at)) AS window_start,
    count(*) AS rows_seen, count(*) FILTER (NOT valid) AS rows_quarantined,
    rows_quarantined / rows_seen AS quarantine_rate, rows_quarantined > 0 AS alert
FROM checked_events GROUP BY 1
