WITH ranked AS (
    SELECT date_trunc('month', datetime) AS first_day, product_id, sum(revenue) AS amount,
           count(*) AS order_count, count(DISTINCT user_id) AS buyers,
           (row_number() OVER (PARTITION BY first_day ORDER BY amount DESC, product_id))::INT AS rank_no
    FROM shop_orders
    GROUP BY first_day, product_id
)
SELECT strftime(r.first_day, '%Y-%m') AS year_month, r.rank_no, r.product_id,
       r.amount::DOUBLE AS revenue, r.order_count, r.buyers, p.rank_no AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.product_id = r.product_id AND p.first_day = r.first_day - INTERVAL 1 MONTH
WHERE r.rank_no <= 10
