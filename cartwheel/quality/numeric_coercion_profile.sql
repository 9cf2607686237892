WITH fields AS (
    SELECT 'events' AS dataset, unnest(['user_id', 'product_id', 'order_id']) AS column_name,
           unnest([user_id, product_id, order_id]) AS raw
    FROM event_intake
    UNION ALL
    SELECT 'orders', unnest(['user_id', 'product_id', 'order_id', 'revenue']),
           unnest([user_id, product_id, order_id, revenue])
    FROM order_intake
), read AS (
    SELECT dataset, column_name, text, 1 AS one,
           (CASE column_name WHEN 'revenue' THEN amount ELSE id END)::DECIMAL(21, 2) AS value
    FROM fields
    LEFT JOIN (FROM {text_values:event_intake} UNION FROM {text_values:order_intake}) ON text = raw
), checked AS (
    SELECT 'events' AS dataset, unnest(['user_id', 'product_id', 'order_id']) AS column_name
    UNION ALL SELECT 'orders', unnest(['user_id', 'product_id', 'order_id', 'revenue'])
)
SELECT dataset, column_name, count(one) - count(text) AS missing_rows, count(value) AS converted_rows,
       count(text) - count(value) AS lost_rows, min(value) AS lowest, max(value) AS highest
FROM checked LEFT JOIN read USING (dataset, column_name)
GROUP BY ALL
