WITH actions AS (
    SELECT product_id, user_id, event_name, NULL AS revenue FROM shop_events
    UNION ALL
    SELECT product_id, user_id, NULL, revenue FROM shop_orders
), counts AS (
    SELECT product_id,
           count(DISTINCT user_id) FILTER (event_name = 'view') AS unique_views,
           count(DISTINCT user_id) FILTER (event_name = 'click') AS unique_clicks,
           count(DISTINCT user_id) FILTER (event_name = 'add') AS unique_adds,
           count(DISTINCT user_id) FILTER (event_name = 'purchase') AS unique_purchases,
           count(revenue) AS order_count,
           coalesce(sum(revenue), 0)::DOUBLE AS revenue
    FROM actions
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT * EXCLUDE (order_count, revenue),
       (unique_clicks * 20000 + unique_views) // nullif(2 * unique_views, 0) / 100
           AS view_to_click_pct,
       (unique_adds * 20000 + unique_clicks) // nullif(2 * unique_clicks, 0) / 100
           AS click_to_add_pct,
       (unique_purchases * 20000 + unique_adds) // nullif(2 * unique_adds, 0) / 100
           AS add_to_purchase_pct,
       (unique_purchases * 20000 + unique_views) // nullif(2 * unique_views, 0) / 100
           AS view_to_purchase_pct,
       order_count, revenue
FROM counts
