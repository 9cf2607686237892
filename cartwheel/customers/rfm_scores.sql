WITH buyers AS (
    SELECT user_id, ((SELECT max(datetime) FROM shop_orders)::DATE - max(datetime)::DATE)::INT
               AS recency_days,
           count(*) AS order_count, sum(revenue) AS amount, count(*) OVER () AS n
    FROM shop_orders
    GROUP BY user_id
)
SELECT user_id, recency_days, order_count, amount::DOUBLE AS revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // n)::INT AS monetary_score
FROM buyers
