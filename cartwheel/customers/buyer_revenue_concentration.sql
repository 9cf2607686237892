SELECT user_id, amount::DOUBLE AS revenue, row_number() OVER w AS rank_no,
       (sum(amount) OVER w)::DOUBLE AS cumulative_revenue,
       cumulative_revenue / nullif(sum(amount) OVER (), 0)::DOUBLE AS cumulative_share
FROM (SELECT user_id, sum(revenue) AS amount FROM shop_orders GROUP BY user_id)
WINDOW w AS (ORDER BY amount DESC, user_id)
