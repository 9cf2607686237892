SELECT month(e.datetime)::INT AS month, dayname(e.datetime) AS weekday, count(*) AS purchases,
       count(DISTINCT e.user_id) AS buyers, sum(o.revenue)::DOUBLE AS revenue,
       avg(o.monthly_mean) AS average_revenue
FROM shop_events e
JOIN (
    SELECT *, avg(revenue) OVER (PARTITION BY month(datetime)) AS monthly_mean FROM shop_orders
) o USING (order_id)
WHERE e.event_name = 'purchase'
GROUP BY ALL
