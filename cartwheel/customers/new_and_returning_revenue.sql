WITH pairs AS (
    SELECT e.user_id, e.datetime, o.revenue,
           strftime(e.datetime, '%Y%W')
               = strftime(min(e.datetime) OVER (PARTITION BY e.user_id), '%Y%W') AS is_new
    FROM shop_events e JOIN shop_orders o USING (order_id)
    WHERE e.event_name = 'purchase'
)
SELECT strftime(datetime, '%Y') AS year_number, strftime(datetime, '%W') AS week_number,
       count(DISTINCT user_id) FILTER (is_new) AS new_buyers,
       count(DISTINCT user_id) FILTER (NOT is_new) AS returning_buyers,
       coalesce(sum(revenue) FILTER (is_new), 0)::DOUBLE AS new_revenue,
       coalesce(sum(revenue) FILTER (NOT is_new), 0)::DOUBLE AS returning_revenue
FROM pairs
GROUP BY year_number, week_number
