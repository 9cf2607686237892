SELECT order_id, e.datetime AS event_at, o.datetime AS order_at, e.user_id AS event_user_id,
       o.user_id AS order_user_id, e.product_id AS event_product_id, o.product_id AS order_product_id,
       concat_ws(',', CASE WHEN e.user_id <> o.user_id THEN 'user' END,
                      CASE WHEN e.product_id IS DISTINCT FROM o.product_id THEN 'product' END,
                      CASE WHEN e.datetime::DATE <> o.datetime::DATE THEN 'date' END) AS differences
FROM shop_events e JOIN shop_orders o USING (order_id)
WHERE e.event_name = 'purchase' AND differences <> ''
