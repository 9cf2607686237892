WITH purchased AS (SELECT order_id FROM {typed_events:event_export} WHERE event_name = 'purchase'),
     booked AS (SELECT order_id FROM {typed_orders:order_export})
SELECT order_id, problem, count(*) AS row_count
FROM (
    SELECT order_id, 'order_without_purchase' AS problem FROM booked ANTI JOIN purchased USING (order_id)
    UNION ALL
    SELECT order_id, 'purchase_without_order' FROM purchased ANTI JOIN booked USING (order_id)
)
WHERE order_id IS NOT NULL
GROUP BY ALL
