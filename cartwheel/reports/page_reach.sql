WITH viewers AS (
    SELECT page, user_id, count(*) AS views
    FROM shop_events
    WHERE event_name = 'view'
    GROUP BY page, user_id
)
SELECT page, sum(views)::BIGINT AS page_views, count(*) AS unique_users,
       (max(views) * 20000 + sum(views)) // (2 * sum(views)) / 100 AS busiest_user_pct
FROM viewers
GROUP BY page
