WITH moves AS (
    SELECT user_id, lag(page) OVER w AS from_page, page AS to_page
    FROM shop_events
    WHERE event_name = 'view'
    WINDOW w AS (PARTITION BY user_id ORDER BY datetime, page)
    QUALIFY datetime <= lag(datetime) OVER w + INTERVAL 30 MINUTE
)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT user_id) AS unique_users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves
GROUP BY from_page, to_page
