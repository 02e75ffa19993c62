WITH nights AS (
    SELECT landed_date,
        (SELECT max(order_updated_at) FROM order_events WHERE landed_at < landed_date) AS watermark
    FROM (SELECT DISTINCT CAST(landed_at AS DATE) AS landed_date FROM order_events)
)
SELECT landed_date, watermark, count(*) AS rows_landed,
    count(*) FILTER (order_updated_at IS NULL) AS rows_without_time,
    count(*) FILTER (order_updated_at <= watermark) AS rows_late,
    count(*) FILTER (order_updated_at <= watermark
        AND order_updated_at > watermark - INTERVAL 72 HOURS) AS rows_saved_by_overlap
FROM nights JOIN order_events ON CAST(landed_at AS DATE) = landed_date GROUP BY ALL
