-- Raw orders with typed fields, and the outcome of screening them.
WITH v AS {text_values:{source}}
SELECT r.line_no, d.exact_time AS datetime, u.id AS user_id, p.id AS product_id, o.id AS order_id,
       a.amount AS revenue,
       CASE WHEN d.exact_time IS NULL THEN 'bad_datetime'
            WHEN u.id IS NULL THEN 'bad_user_id'
            WHEN p.id IS NULL THEN 'bad_product_id'
            WHEN o.id IS NULL THEN 'bad_order_id'
            WHEN a.amount IS NULL THEN 'bad_revenue'
            ELSE 'loaded' END AS outcome
FROM {source} r
LEFT JOIN v d ON d.text = r.datetime
LEFT JOIN v u ON u.text = r.user_id
LEFT JOIN v p ON p.text = r.product_id
LEFT JOIN v o ON o.text = r.order_id
LEFT JOIN v a ON a.text = r.revenue
