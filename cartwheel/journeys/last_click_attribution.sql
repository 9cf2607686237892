SELECT o.order_id, o.revenue::DOUBLE AS revenue, c.page, c.datetime AS clicked_at
FROM shop_orders o
LEFT JOIN (SELECT * FROM shop_events WHERE event_name = 'click') c
    ON c.user_id = o.user_id AND c.product_id = o.product_id
   AND c.datetime BETWEEN o.datetime - INTERVAL 7 DAY AND o.datetime
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY c.datetime DESC, c.page) = 1
