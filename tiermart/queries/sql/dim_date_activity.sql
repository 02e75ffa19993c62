SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
    CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
    CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
    CAST(weekofyear(d) AS INTEGER) AS week, dayname(d) AS day_of_week, isodow(d) > 5 AS is_weekend,
    (SELECT count(*) FROM current_orders WHERE order_day = d) AS order_count,
    (SELECT count(*) FROM stock WHERE snapshot_date = d) AS stock_counts
FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
