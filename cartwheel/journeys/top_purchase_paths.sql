WITH purchases AS (
    SELECT user_id, datetime::DATE AS day, min(datetime) AS first_purchase
    FROM shop_events WHERE event_name = 'purchase' GROUP BY ALL
), stops AS (
    SELECT p.user_id, p.day, e.datetime, e.page
    FROM purchases p JOIN shop_events e ON e.user_id = p.user_id AND e.datetime::DATE = p.day
    WHERE e.event_name = 'view' AND e.datetime <= p.first_purchase
    QUALIFY page IS DISTINCT FROM lag(page) OVER (PARTITION BY p.user_id, day ORDER BY datetime, page)
), paths AS (
    SELECT coalesce(string_agg(page, '>' ORDER BY datetime, page), '') AS page_path
    FROM purchases LEFT JOIN stops USING (user_id, day)
    GROUP BY user_id, day
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, page_path))::INT AS rank_no, page_path,
       count(*) AS journeys
FROM paths
GROUP BY page_path
QUALIFY rank_no <= 50
