SELECT e.user_id, visit_no, min(e.datetime) AS started_at, max(e.datetime) AS ended_at,
       count(*) AS event_count,
       count(*) FILTER (event_name = 'view') AS views,
       count(*) FILTER (event_name = 'click') AS clicks,
       count(*) FILTER (event_name = 'add') AS adds,
       count(*) FILTER (event_name = 'purchase') AS purchases,
       coalesce(sum(o.revenue) FILTER (event_name = 'purchase'), 0)::DOUBLE AS revenue
FROM {numbered_visits:shop_events} e LEFT JOIN shop_orders o USING (order_id)
GROUP BY e.user_id, visit_no
