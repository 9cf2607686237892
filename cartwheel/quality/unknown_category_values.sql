WITH found AS (
    SELECT 'event_name' AS column_name, event_name AS found_text, user_id, datetime,
           ['view', 'click', 'add', 'purchase'] AS allowed
    FROM shop_events
    UNION ALL
    SELECT 'page', page, user_id, datetime,
           ['main_page', 'search', 'catalog', 'recommendations', 'pdp', 'cart']
    FROM shop_events
), strays AS (
    SELECT *, translate(trim(found_text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                        'abcdefghijklmnopqrstuvwxyz') AS tidied
    FROM found
    WHERE NOT list_contains(allowed, found_text)
)
SELECT column_name, found_text, count(*) AS row_count, count(DISTINCT user_id) AS unique_users,
       min(datetime) AS first_seen, max(datetime) AS last_seen,
       max(tidied) FILTER (list_contains(allowed, tidied)) AS suggestion
FROM strays
GROUP BY column_name, found_text
