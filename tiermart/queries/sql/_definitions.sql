checked_events AS (
    SELECT *,
        order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
            AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AS valid,
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN TRY_CAST(order_date AS DATE) END AS order_day,
        CASE WHEN regexp_full_match(delivery_date, '\d{4}-\d\d-\d\d') AND delivery_date >= '0001'
            THEN TRY_CAST(delivery_date AS DATE) END AS delivery_day,
        CAST(strftime(order_day, '%Y%m%d') AS INTEGER) AS date_key,
        CASE WHEN year(order_day) BETWEEN 2020 AND 2030
            THEN CAST(date_trunc('month', order_day) AS DATE) END AS month_start,
        coalesce(order_status, 'UNKNOWN') AS status,
        coalesce(translate(trim(currency, ' '), 'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), 'GBP') AS currency_code,
        CAST(quantity AS DECIMAL(19, 0)) * unit_price * 1.27 AS gross,
        gross * (1 - coalesce(discount, 0)) AS net
    FROM order_events
),
ranked_events AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id ORDER BY order_updated_at DESC NULLS LAST, event_id DESC) AS age
    FROM checked_events WHERE valid
),
current_orders AS (SELECT * FROM ranked_events WHERE age = 1),
dated_orders AS (SELECT * FROM current_orders WHERE month_start IS NOT NULL),
recovered_dates AS (
    SELECT order_id, kind, trim(sent, ' ') AS x,
        try_strptime(x, ['%Y-%m-%d', '%d/%m/%Y', '%Y%m%d', '%Y-%m-%dT%H:%M:%S']) AS t,
        CASE WHEN year(t) > 0 AND x IN (strftime(t, '%Y-%m-%d'), strftime(t, '%d/%m/%Y'),
            strftime(t, '%Y%m%d'), strftime(t, '%Y-%m-%dT%H:%M:%S'))
            THEN CAST(t AS DATE) END AS recovered,
        CASE WHEN sent IS NULL THEN 'missing' WHEN standard IS NOT NULL THEN 'standard'
             WHEN recovered IS NOT NULL THEN 'repaired' ELSE 'unreadable' END AS state
    FROM (
        SELECT order_id, unnest(['order', 'delivery']) AS kind,
            unnest([order_date, delivery_date]) AS sent,
            unnest([order_day, delivery_day]) AS standard
        FROM current_orders
    )
),
ranked_stock AS (
    SELECT * REPLACE (coalesce(units_received, 0) AS units_received,
                      coalesce(units_dispatched, 0) AS units_dispatched),
        row_number() OVER (PARTITION BY product_id, warehouse_id, snapshot_date
                           ORDER BY landed_at DESC, record_id DESC) AS age
    FROM inventory_snapshots
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND snapshot_date IS NOT NULL
        AND stock_on_hand IS NOT NULL AND reorder_threshold IS NOT NULL
),
stock AS (SELECT * FROM ranked_stock WHERE age = 1),
ranked_products AS (
    SELECT *,
        row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC, record_id DESC) AS age
    FROM product_catalogue
),
products AS (
    SELECT *, row_number() OVER (ORDER BY product_id) AS product_sk
    FROM ranked_products WHERE age = 1
),
ranked_crm AS (
    SELECT *, CAST(landed_at AS DATE) AS landed_date,
        row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, record_id DESC) AS age
    FROM crm_customers
),
customers AS (
    SELECT *, row_number() OVER (ORDER BY customer_id) AS customer_sk FROM ranked_crm WHERE age = 1
),
customer_days AS (
    SELECT * FROM ranked_crm QUALIFY age = min(age) OVER (PARTITION BY customer_id, landed_date)
),
customer_versions AS (
    WITH RECURSIVE following AS (
        SELECT a.customer_id, a.landed_date, min(b.landed_date) AS next_change
        FROM customer_days a LEFT JOIN customer_days b
            ON a.customer_id = b.customer_id AND b.landed_date > a.landed_date
            AND (a.city <> b.city OR a.loyalty_tier <> b.loyalty_tier)
        GROUP BY ALL
    ),
    opened AS (
        SELECT customer_id, min(landed_date) AS landed_date, 1 AS version_no
        FROM customer_days GROUP BY customer_id
        UNION ALL
        SELECT customer_id, next_change, version_no + 1
        FROM opened JOIN following USING (customer_id, landed_date) WHERE next_change IS NOT NULL
    )
    SELECT customer_id, version_no, customer_name, email, city, loyalty_tier,
        landed_date AS start_date, next_change AS end_date, next_change IS NULL AS is_current
    FROM opened JOIN following USING (customer_id, landed_date)
    JOIN customer_days USING (customer_id, landed_date)
),
warehouses AS (
    SELECT *, dense_rank() OVER (ORDER BY warehouse_id) AS warehouse_sk FROM warehouse_sites
    QUALIFY record_id = max(record_id) OVER (PARTITION BY warehouse_id)
),
file_lines AS (
    SELECT file_id, dropped_at,
        list_filter(
            regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n'),
            lambda line: line <> '') AS lines,
        coalesce(string_split(lines[1], ','), []) AS header,
        ['product_id', 'warehouse_id', 'snapshot_date', 'stock_on_hand', 'reorder_threshold',
         'units_received', 'units_dispatched'] AS expected
    FROM inventory_drop_files
),
page_records AS (
    WITH pages AS (
        SELECT response_id,
            json_extract(CASE WHEN json_valid(body) THEN body END, '$.orders[*]') AS elements
        FROM order_api_pages WHERE http_status = 200
    ),
    records AS (
        SELECT response_id, unnest(elements) AS e FROM pages
        WHERE list_bool_and(list_transform(elements, lambda x: json_type(x) = 'OBJECT'))
    )
    SELECT response_id,
        TRY_CAST(regexp_extract(e ->> 'event_id', '^[+-]?\d+$') AS BIGINT) AS event_id,
        e ->> 'order_id' AS order_id, e ->> 'customer_id' AS customer_id,
        e ->> 'product_id' AS product_id, e ->> 'warehouse_id' AS warehouse_id,
        e ->> 'order_date' AS order_date, e ->> 'delivery_date' AS delivery_date,
        TRY_CAST(regexp_extract(e ->> 'quantity', '^[+-]?\d+$') AS INTEGER) AS quantity,
        TRY_CAST(regexp_extract(e ->> 'unit_price', '^[+-]?\d+(\.\d+)?$') AS DECIMAL(10, 2))
            AS unit_price,
        e ->> 'currency' AS currency,
        TRY_CAST(regexp_extract(e ->> 'discount', '^[+-]?\d+(\.\d+)?$') AS DECIMAL(5, 2))
            AS discount,
        e ->> 'order_status' AS order_status, e ->> 'order_note' AS order_note,
        make_timestamp(epoch_us(TRY_CAST(
            regexp_extract(e ->> 'order_updated_at', '^.{10}T.*(Z|[+-]\d\d:\d\d)$')
            AS TIMESTAMPTZ))) AS order_updated_at
    FROM records
),
file_records AS (
    WITH data_lines AS (
        SELECT file_id, line_number,
            list_transform(string_split(line, ','), lambda x: nullif(trim(x, ' '), '')) AS f
        FROM (
            SELECT file_id, unnest(lines[2:]) AS line, unnest(range(len(lines) - 1)) AS line_number
            FROM file_lines WHERE header = expected
        )
    )
    SELECT file_id, line_number, f[1] AS product_id, f[2] AS warehouse_id,
        TRY_CAST(f[3] AS DATE) AS snapshot_date,
        TRY_CAST(f[4] AS INTEGER) AS stock_on_hand, TRY_CAST(f[5] AS INTEGER) AS reorder_threshold,
        TRY_CAST(f[6] AS INTEGER) AS units_received, TRY_CAST(f[7] AS INTEGER) AS units_dispatched
    FROM data_lines
    WHERE len(f) = 7
        AND (f[3] IS NULL OR CAST(TRY_CAST(f[3] AS DATE) AS VARCHAR) = f[3] AND length(f[3]) = 10)
        AND list_bool_and(list_transform(f[4:], lambda x:
            x IS NULL OR regexp_full_match(x, '[+-]?\d+') AND TRY_CAST(x AS INTEGER) IS NOT NULL))
)
