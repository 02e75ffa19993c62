WITH positions AS (
    SELECT warehouse_id, product_id, valuation_date, max(snapshot_date) AS counted_on,
        arg_max(stock_on_hand, snapshot_date) AS units
    FROM (SELECT DISTINCT snapshot_date AS valuation_date FROM stock)
    JOIN stock ON snapshot_date <= valuation_date GROUP BY ALL
)
SELECT warehouse_id, valuation_date, count(*) AS products,
    count(*) FILTER (counted_on < valuation_date) AS carried_products,
    CAST(sum(units) AS BIGINT) AS stock_units,
    CAST(sum(CAST(units AS DECIMAL(19, 0)) * coalesce(unit_price_standard, 0)) AS DOUBLE)
        AS stock_value
FROM positions LEFT JOIN products USING (product_id) GROUP BY ALL
