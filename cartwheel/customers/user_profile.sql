WITH presence AS (
    SELECT user_id, min(datetime) AS first_seen, max(datetime) AS last_seen,
           count(DISTINCT datetime::DATE) AS days
    FROM shop_events GROUP BY user_id
), top_page AS (
    SELECT user_id, page FROM shop_events WHERE event_name = 'view' GROUP BY user_id, page
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, page) = 1
), buying AS (
    SELECT user_id, count(*) AS n, sum(revenue) AS amount, min(datetime) AS first_order_at
    FROM shop_orders GROUP BY user_id
), top_product AS (
    SELECT user_id, product_id FROM shop_orders GROUP BY user_id, product_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product_id) = 1
)
SELECT user_id, first_seen, last_seen, coalesce(days, 0) AS active_days, page AS favourite_page,
       coalesce(n, 0) AS order_count, coalesce(amount, 0)::DOUBLE AS revenue, first_order_at,
       product_id AS favourite_product
FROM presence FULL JOIN buying USING (user_id)
LEFT JOIN top_page USING (user_id)
LEFT JOIN top_product USING (user_id)
