SELECT 1 AS report_no, 'funnel_total' AS report, 1::BIGINT AS row_count, 8 AS column_count,
       count(DISTINCT (user_id, event_name))::DOUBLE AS total
FROM shop_events WHERE event_name IN ('view', 'click', 'add', 'purchase')
UNION ALL
SELECT 2, 'funnel_by_user', count(DISTINCT user_id), 9,
       count(*) FILTER (event_name IN ('view', 'click', 'add', 'purchase'))
FROM shop_events
UNION ALL
SELECT 3, 'weekly_revenue', count(DISTINCT strftime(e.datetime, '%Y%W')), 5, coalesce(sum(revenue), 0)
FROM shop_events e JOIN shop_orders USING (order_id) WHERE event_name = 'purchase'
UNION ALL
SELECT 4, 'page_popularity', count(DISTINCT page), 2, count(*)
FROM shop_events WHERE event_name = 'view'
