WITH pairs AS (
    SELECT order_id, o.revenue, strftime(o.datetime, '%Y%W') AS order_week,
           strftime(e.datetime, '%Y%W') AS event_week,
           row_number() OVER (PARTITION BY order_id) AS nth
    FROM shop_orders o
    LEFT JOIN (SELECT * FROM shop_events WHERE event_name = 'purchase') e USING (order_id)
), entries AS (
    SELECT order_week AS week, 'booked' AS kind, revenue FROM pairs WHERE nth = 1
    UNION ALL SELECT order_week, 'untracked', revenue FROM pairs WHERE event_week IS NULL
    UNION ALL SELECT order_week, 'counted_again', revenue FROM pairs WHERE nth > 1
    UNION ALL SELECT order_week, 'moved_out', revenue FROM pairs WHERE event_week <> order_week
    UNION ALL SELECT event_week, 'moved_in', revenue FROM pairs WHERE event_week <> order_week
    UNION ALL SELECT event_week, 'reported', revenue FROM pairs WHERE event_week IS NOT NULL
)
SELECT week[1:4] AS year_number, week[5:6] AS week_number,
       coalesce(sum(revenue) FILTER (kind = 'booked'), 0)::DOUBLE AS booked,
       coalesce(sum(revenue) FILTER (kind = 'untracked'), 0)::DOUBLE AS untracked,
       coalesce(sum(revenue) FILTER (kind = 'counted_again'), 0)::DOUBLE AS counted_again,
       coalesce(sum(revenue) FILTER (kind = 'moved_out'), 0)::DOUBLE AS moved_out,
       coalesce(sum(revenue) FILTER (kind = 'moved_in'), 0)::DOUBLE AS moved_in,
       coalesce(sum(revenue) FILTER (kind = 'reported'), 0)::DOUBLE AS reported
FROM entries
GROUP BY week
