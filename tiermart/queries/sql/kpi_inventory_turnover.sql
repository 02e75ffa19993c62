SELECT category, CAST(sum(units_dispatched) AS BIGINT) AS total_dispatched,
    avg(stock_on_hand) AS avg_stock, total_dispatched / nullif(avg_stock, 0) AS turnover_ratio
FROM stock LEFT JOIN products USING (product_id) GROUP BY category
