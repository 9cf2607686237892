SELECT datetime, user_id, event_name, page, product_id, order_id, count(*) AS copies,
       min(delivered_on) AS first_delivered, max(delivered_on) AS last_delivered
FROM shop_events
GROUP BY ALL
HAVING count(*) > 1
