WITH times AS (
    SELECT 'events' AS dataset, v.*
    FROM event_intake LEFT JOIN {text_values:event_intake} v ON text = datetime
    UNION ALL
    SELECT 'orders', v.*
    FROM order_intake LEFT JOIN {text_values:order_intake} v ON text = datetime
), sorted AS (
    SELECT dataset, readable_time, 1 AS one,
           CASE WHEN text IS NULL THEN 'missing' WHEN exact_time IS NOT NULL THEN 'exact'
                WHEN readable_time IS NOT NULL THEN 'readable' ELSE 'unreadable' END AS kind
    FROM times
), kinds AS (
    SELECT dataset, unnest(['missing', 'exact', 'readable', 'unreadable']) AS kind
    FROM (VALUES ('events'), ('orders')) datasets(dataset)
)
SELECT dataset, kind, count(one) AS row_count, min(readable_time) AS earliest,
       max(readable_time) AS latest
FROM kinds LEFT JOIN sorted USING (dataset, kind)
GROUP BY ALL
