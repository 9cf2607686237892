SELECT strftime(datetime, '%Y') AS year_number, strftime(datetime, '%W') AS week_number,
       count(*) AS order_count, sum(revenue)::DOUBLE AS weekly_revenue,
       (sum(sum(revenue)) OVER (ORDER BY year_number, week_number))::DOUBLE AS cumulative_revenue
FROM (
    SELECT e.datetime, o.revenue
    FROM shop_events e JOIN shop_orders o USING (order_id)
    WHERE e.event_name = 'purchase'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY e.datetime) = 1
)
GROUP BY year_number, week_number
