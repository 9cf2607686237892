WITH pairs AS (
    SELECT e.datetime, o.revenue, greatest(e.delivered_on, o.delivered_on) AS known_on,
           date_trunc('week', e.datetime)::DATE + 6 AS sunday
    FROM shop_events e JOIN shop_orders o USING (order_id)
    WHERE e.event_name = 'purchase'
)
SELECT strftime(datetime, '%Y') AS year_number, strftime(datetime, '%W') AS week_number,
       coalesce(sum(revenue) FILTER (known_on <= sunday), 0)::DOUBLE AS on_time_revenue,
       coalesce(sum(revenue) FILTER (known_on > sunday), 0)::DOUBLE AS late_revenue,
       sum(revenue)::DOUBLE AS weekly_revenue,
       max(known_on) AS settled_on
FROM pairs
GROUP BY ALL
