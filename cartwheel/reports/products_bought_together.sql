WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding
    FROM (SELECT DISTINCT user_id, datetime::DATE AS day, product_id FROM shop_orders)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       count(*) / a.holding AS confidence_a_to_b, count(*) / b.holding AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT (user_id, day)) FROM items) / (a.holding * b.holding) AS lift
FROM items a JOIN items b USING (user_id, day)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
