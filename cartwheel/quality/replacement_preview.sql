WITH both_sides AS (
    SELECT 'events' AS dataset, true AS is_stored, datetime, user_id FROM shop_events
    UNION ALL SELECT 'orders', true, datetime, user_id FROM shop_orders
    UNION ALL SELECT 'events', false, datetime, user_id FROM {typed_events:event_export}
    UNION ALL SELECT 'orders', false, datetime, user_id FROM {typed_orders:order_export}
)
SELECT dataset, strftime(datetime, '%Y-%m') AS year_month,
       count(*) FILTER (is_stored) AS stored_rows,
       count(*) FILTER (NOT is_stored) AS incoming_rows,
       count(DISTINCT user_id) FILTER (is_stored) AS stored_users,
       count(DISTINCT user_id) FILTER (NOT is_stored) AS incoming_users,
       (incoming_rows * 20000 + stored_rows) // nullif(2 * stored_rows, 0) / 100 AS incoming_pct
FROM both_sides
GROUP BY dataset, year_month
