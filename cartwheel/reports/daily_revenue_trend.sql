WITH dates AS (
    SELECT unnest(generate_series(min(datetime)::DATE, max(datetime)::DATE, INTERVAL 1 DAY))::DATE
               AS order_date
    FROM shop_orders
), daily AS (
    SELECT order_date, count(order_id) AS order_count, coalesce(sum(revenue), 0) AS amount
    FROM dates LEFT JOIN shop_orders ON datetime::DATE = order_date
    GROUP BY order_date
)
SELECT order_date, order_count, amount::DOUBLE AS revenue,
       avg(amount) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS mean_7_days,
       (sum(amount) OVER (PARTITION BY date_trunc('month', order_date) ORDER BY order_date))::DOUBLE
           AS month_to_date,
       (amount - lag(amount, 7) OVER (ORDER BY order_date))::DOUBLE AS change_from_week_before
FROM daily
