SELECT CAST(e.landed_at AS DATE) AS landed_date, count(*) AS bronze_rows,
    count(*) FILTER (NOT e.valid) AS quarantined_rows,
    count(*) FILTER (e.valid AND nth > 1) AS duplicate_rows,
    count(*) FILTER (e.valid AND nth = 1 AND o.event_id IS NULL) AS superseded_rows,
    count(o.event_id) AS kept_rows, CAST(coalesce(sum(o.net), 0) AS DOUBLE) AS kept_net_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS nth FROM checked_events) e
LEFT JOIN current_orders o ON e.event_id = o.event_id AND nth = o.age
GROUP BY 1
