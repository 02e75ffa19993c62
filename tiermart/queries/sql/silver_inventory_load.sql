SELECT * EXCLUDE (landed_at, age), DATE '2024-01-01' AS load_date FROM stock
