WITH dated AS (
    SELECT o.*, recovered AS day,
        CASE WHEN year(recovered) BETWEEN 2020 AND 2030 THEN recovered END AS calendar_day
    FROM current_orders o JOIN recovered_dates USING (order_id) WHERE kind = 'order'
),
valued AS (
    SELECT calendar_day, product_id, quantity, coalesce(discount, 0) AS discount,
        CAST(unit_price AS DECIMAL(20, 2)) * if(currency_code = 'USD', 1, rate_to_usd)
            AS unit_price_usd
    FROM dated LEFT JOIN fx_rates r
        ON r.currency = currency_code AND rate_date <= day AND rate_to_usd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY rate_date DESC) = 1
)
SELECT CAST(year(calendar_day) AS INTEGER) AS year, CAST(month(calendar_day) AS INTEGER) AS month,
    category, CAST(sum(quantity * unit_price_usd * (1 - discount)) AS DOUBLE) AS total_net_revenue,
    CAST(sum(quantity) AS BIGINT) AS total_units_sold, count(*) AS order_count,
    count(*) - count(unit_price_usd) AS unvalued_orders
FROM valued LEFT JOIN products USING (product_id)
GROUP BY ALL
