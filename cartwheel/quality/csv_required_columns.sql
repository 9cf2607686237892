WITH files AS (
    SELECT file_name, file_name[1:6] AS dataset, coalesce(header, []) AS names,
           CASE dataset
               WHEN 'events' THEN ['datetime', 'user_id', 'event_name', 'page', 'product_id', 'order_id']
               ELSE ['datetime', 'user_id', 'product_id', 'order_id', 'revenue'] END AS needs
    FROM (SELECT DISTINCT file_name FROM inbox_lines)
    LEFT JOIN (SELECT * FROM {upload_lines:inbox_lines} WHERE is_header) USING (file_name)
    WHERE file_name[1:7] IN ('events_', 'orders_')
)
SELECT file_name, dataset,
       coalesce(array_to_string([n FOR n IN needs IF NOT list_contains(names, n)], ','), '')
           AS missing_columns,
       len([n FOR n IN names IF NOT list_contains(needs, n)])::INT AS extra_columns,
       list_has_all(names, needs) AS passed
FROM files
