WITH credited AS (
    SELECT user_id, event_name, page FROM shop_events WHERE event_name <> 'purchase'
    UNION ALL
    SELECT p.user_id, 'purchase', coalesce(first(a.page ORDER BY a.datetime DESC, a.page), p.page)
    FROM (FROM shop_events WHERE event_name = 'purchase') p
    LEFT JOIN (FROM shop_events WHERE event_name = 'add') a
        ON a.user_id = p.user_id AND a.product_id = p.product_id
        AND a.datetime BETWEEN p.datetime - INTERVAL 7 DAY AND p.datetime
    GROUP BY p.user_id, p.product_id, p.datetime, p.page
)
SELECT *,
       (unique_clicks * 20000 + unique_views) // nullif(2 * unique_views, 0) / 100
           AS view_to_click_pct,
       (unique_adds * 20000 + unique_clicks) // nullif(2 * unique_clicks, 0) / 100
           AS click_to_add_pct,
       (unique_purchases * 20000 + unique_adds) // nullif(2 * unique_adds, 0) / 100
           AS add_to_purchase_pct,
       (unique_purchases * 20000 + unique_views) // nullif(2 * unique_views, 0) / 100
           AS view_to_purchase_pct
FROM (
    SELECT page,
           count(DISTINCT user_id) FILTER (event_name = 'view') AS unique_views,
           count(DISTINCT user_id) FILTER (event_name = 'click') AS unique_clicks,
           count(DISTINCT user_id) FILTER (event_name = 'add') AS unique_adds,
           count(DISTINCT user_id) FILTER (event_name = 'purchase') AS unique_purchases
    FROM credited
    GROUP BY page
)
