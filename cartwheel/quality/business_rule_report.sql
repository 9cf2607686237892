WITH purchased AS (
    SELECT order_id FROM {typed_events:event_intake} WHERE event_name = 'purchase'
), booked AS (
    SELECT order_id FROM {typed_orders:order_intake}
), checks AS (
    SELECT rule, broken FROM {event_rule_checks:event_intake}
    UNION ALL SELECT rule, broken FROM {order_rule_checks:order_intake}
    UNION ALL
    SELECT 'purchase_without_order', order_id IS NOT NULL FROM (FROM purchased EXCEPT FROM booked)
    UNION ALL
    SELECT 'order_without_purchase', order_id IS NOT NULL FROM (FROM booked EXCEPT FROM purchased)
), rules AS (
    SELECT 'events' AS dataset,
           unnest(['datetime_format', 'user_id_range', 'product_id_range', 'event_name_allowed',
                   'page_allowed', 'order_id_only_on_purchase', 'purchase_without_order']) AS rule
    UNION ALL
    SELECT 'orders', unnest(['datetime_present', 'revenue_range', 'order_without_purchase'])
)
SELECT dataset, rule, 'warn' AS severity, count(*) FILTER (broken) AS violations,
       violations = 0 AS passed
FROM rules LEFT JOIN checks USING (rule)
GROUP BY dataset, rule
