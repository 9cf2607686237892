SELECT e.user_id, date_trunc('second', e.datetime) AS visited_at, dayname(e.datetime) AS weekday,
       month(e.datetime)::INT AS month, e.event_name, e.page, o.revenue::DOUBLE AS revenue,
       o.average_revenue
FROM shop_events e
LEFT JOIN (
    SELECT *, avg(revenue) OVER (PARTITION BY month(datetime)) AS average_revenue FROM shop_orders
) o USING (order_id)
