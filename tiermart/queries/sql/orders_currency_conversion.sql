SELECT order_id, order_day AS order_date, currency_code AS currency, rate_date,
    if(currency_code = 'USD', 1.000000, r.rate_to_usd) AS rate_to_usd,
    CAST(unit_price AS DOUBLE) * if(currency_code = 'USD', 1, r.rate_to_usd) AS unit_price_usd
FROM current_orders LEFT JOIN fx_rates r
    ON r.currency = currency_code AND currency_code <> 'USD' AND rate_date <= order_day
    AND r.rate_to_usd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY rate_date DESC) = 1
